"""Parquet tables with atomic commits, for jobs that update previously written data.

Data is written to a new directory (a segment) and becomes visible once a journal entry listing the
live segments is committed. Readers always see a consistent snapshot, and a job that fails
mid-write leaves the table unchanged. A table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.storage.journal import Journal
from rowtide.storage.paths import ManagedFolder, SharedPath

MergeFunction = Callable[[DataFrame], DataFrame]

# Tiered compaction: this many segments of one generation are merged into one segment of the next, so
# after n appends a table has O(log n) segments and each row has been rewritten O(log n) times.
SEGMENTS_PER_GENERATION = 8


class _Segment(NamedTuple):
    folder: str
    generation: int = 0
    partitions: list[str] | None = None


class VersionedTable:
    """A Parquet table with atomic appends and overwrites.

    Passing a merge function as `fold` turns appends into merge-on-read upserts: it merges rows with the
    same key across segments when the table is read or compacted. It must be associative and preserve the
    schema, and appended rows must already be merged. The cost of an append then scales with the new rows only.
    If `sorted_by` is set, files are sorted by that column to enable data skipping when filtering on it.
    Compaction also range-partitions the files by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: MergeFunction | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.fold = fold
        self._sorted_by = sorted_by
        self._journal = Journal(spark, f"{path}/_versions")
        self._own_folders: list[ManagedFolder] = []

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return len(self._journal)

    def exists(self) -> bool:
        return self.version > 0

    def get_property(self, name: str, default: Any = None) -> Any:
        """Return the most recently committed value of a table property."""
        return self._journal.newest().get("properties", {}).get(name, default)

    def set_properties(self, **properties: Any) -> None:
        manifest = self._journal.newest()
        self._journal.add(
            {**manifest, "properties": {**manifest["properties"], **properties}}
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this `batch_id` or a later one has been committed."""
        return self.get_property("batch_id", -1) >= batch_id

    def read(self, or_empty_like: DataFrame | None = None) -> DataFrame:
        """Read the current version. If there is none, return an empty DataFrame with `or_empty_like`'s schema."""
        if manifest := self._journal.newest():
            return self._read(
                _parse_segments(manifest), StructType.fromJson(manifest["schema"])
            )
        if or_empty_like is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return or_empty_like.limit(0)

    def append(self, rows: DataFrame, **properties: Any) -> DataFrame:
        """Append `rows` and return a DataFrame that reads the newly written segment."""
        manifest = self._journal.newest()
        new_segment = self._write(rows)
        segments = [*_parse_segments(manifest), new_segment]
        while (
            len(to_compact := _get_latest_generation(segments))
            >= SEGMENTS_PER_GENERATION
        ):
            compacted = self._write(
                self._clustered(self._read(to_compact, rows.schema))
            )
            segments[-len(to_compact) :] = [
                _Segment(compacted.folder, to_compact[0].generation + 1)
            ]
        self._commit(manifest, segments, rows.schema, properties)
        return self._read([new_segment], rows.schema)

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the table. `check` validates the written rows first and can raise to abort the commit."""
        manifest = self._journal.newest()
        new_segment = self._write(rows)
        if check:
            check(self._read([new_segment], rows.schema))
        self._commit(manifest, [new_segment], rows.schema, properties)

    def replace_partitions(self, rows: DataFrame, partition_column: str) -> None:
        """Overwrite only the partitions present in `rows`, with one directory per `partition_column` value."""
        manifest = self._journal.newest()
        if manifest and self.get_property("partitioned_by") != partition_column:
            raise ValueError(f"{self.path} is not laid out by {partition_column}")
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        new_segment = self._write(
            rows.hint("rebalance", partition_column), partition_column
        )
        names = SharedPath(self.spark, f"{self.path}/{new_segment.folder}").names()
        new_partitions = {
            name for name in names if name.startswith(f"{partition_column}=")
        }
        retained_segments = [
            segment._replace(partitions=sorted(remaining))
            for segment in _parse_segments(manifest)
            if (remaining := set(segment.partitions or []) - new_partitions)
        ]
        segments = [
            *retained_segments,
            new_segment._replace(partitions=sorted(new_partitions)),
        ]
        self._commit(
            manifest, segments, rows.schema, {"partitioned_by": partition_column}
        )

    def discard_own_superseded(self, keep_versions: int = 1) -> None:
        """Delete segments written by this instance that the last `keep_versions` versions do not reference."""
        unreferenced = self._own_folders
        for version in range(self.version, 0, -1)[:keep_versions]:
            if unreferenced:
                live_dirs = {
                    segment.folder
                    for segment in _parse_segments(self._journal.entry(version))
                }
                unreferenced = [
                    segment_dir
                    for segment_dir in unreferenced
                    if segment_dir.name not in live_dirs
                ]
        for segment_dir in unreferenced:
            segment_dir.remove()
        self._own_folders = [
            segment_dir
            for segment_dir in self._own_folders
            if segment_dir not in unreferenced
        ]

    def superseded_folders(self) -> list[str]:
        """Return segment paths that the current version does not reference. Cleanup is left to the owner."""
        live_dirs = {
            segment.folder for segment in _parse_segments(self._journal.newest())
        }
        names = SharedPath(self.spark, self.path).names()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("segment-") and n not in live_dirs
        ]

    def _clustered(self, rows: DataFrame) -> DataFrame:
        if not self._sorted_by:
            return rows.hint("rebalance")
        # Salt with a row hash so that a heavily skewed value can span multiple files.
        return rows.repartitionByRange(self._sorted_by, F.xxhash64(*rows.columns))

    def _write(self, rows: DataFrame, *partition_by: str) -> _Segment:
        segment_dir = ManagedFolder(self.spark, self.path, "segment")
        self._own_folders.append(segment_dir)
        rows = rows.sortWithinPartitions(self._sorted_by) if self._sorted_by else rows
        rows.write.partitionBy(*partition_by).parquet(str(segment_dir))
        return _Segment(segment_dir.name)

    def _read(self, segments: list[_Segment], schema: StructType) -> DataFrame:
        unpartitioned_paths = [
            f"{self.path}/{segment.folder}"
            for segment in segments
            if not segment.partitions
        ]
        dfs = (
            [self.spark.read.schema(schema).parquet(*unpartitioned_paths)]
            if unpartitioned_paths
            else []
        )
        for segment in segments:
            if segment.partitions:
                base_path = f"{self.path}/{segment.folder}"
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                dfs.append(
                    reader.parquet(
                        *(f"{base_path}/{name}" for name in segment.partitions)
                    )
                )
        df = reduce(lambda left, right: left.unionByName(right), dfs)
        return self.fold(df) if self.fold and len(segments) > 1 else df

    def _commit(
        self,
        base_manifest: dict[str, Any],
        segments: list[_Segment],
        schema: StructType,
        properties: dict,
    ) -> None:
        properties = {
            **base_manifest.get("properties", {}),
            "partitioned_by": None,
            **properties,
        }
        self._journal.add(
            {
                "segments": segments,
                "schema": schema.jsonValue(),
                "properties": properties,
            }
        )


def _parse_segments(manifest: dict[str, Any]) -> list[_Segment]:
    return [_Segment(*segment) for segment in manifest.get("segments", [])]


def _get_latest_generation(segments: list[_Segment]) -> list[_Segment]:
    return [
        segment for segment in segments if segment.generation == segments[-1].generation
    ]
