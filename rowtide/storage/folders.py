"""Plain Parquet directories that support appends and partition overwrites and are readable by any engine."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.functions.times import floor_div
from rowtide.storage.journal import Journal
from rowtide.storage.parquet import empty_dataframe
from rowtide.storage.paths import ManagedFolder, SharedPath

# Ranges are assigned round-robin to at most this many buckets, which bounds the size of any bucket list.
MAX_BUCKETS = 4096
IDS_PER_BUCKET = 2**20


def range_bucket(value: str, width: int) -> str:
    """Return SQL that buckets an integer by ranges of size `width`, so nearby values share a bucket."""
    return f"CAST(coalesce(pmod({floor_div(value, width)}, {MAX_BUCKETS}), 0) AS INT)"


def id_bucket(key: str = "id") -> str:
    """Return SQL for the `bucket` column of a table partitioned by key range."""
    return f"{range_bucket(key, IDS_PER_BUCKET)} AS bucket"


def distinct_buckets(rows: DataFrame) -> list[int]:
    """Collect the distinct values of the `bucket` column (at most `MAX_BUCKETS`)."""
    return rows.selectExpr("collect_set(bucket)").first()[0]


class BatchFolder:
    """A Parquet directory with exactly-once appends, keyed by batch ID.

    Each batch is written to a hidden staging directory and committed with one small journal entry. Its
    files are then moved into place one at a time, and the next writer completes any interrupted move.
    This needs no atomic directory rename, and readers never see duplicate or uncommitted rows.
    """

    def __init__(self, spark: SparkSession, path: str, *partition_by: str):
        self.path = path
        self._spark = spark
        self._partition_by = partition_by
        self._journal = Journal(spark, f"{path}/_batches")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1. Also publishes any of its files that are still staged."""
        if not (entry := self._journal.newest()):
            return -1
        self._move_into_view(entry["staged"])
        return entry["properties"]["batch_id"]

    def has_batch(self, batch_id: int) -> bool:
        return self.last_batch() >= batch_id

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has_batch(batch_id):
            self.commit(self.stage(rows), rows.schema, batch_id)

    def stage(self, rows: DataFrame) -> ManagedFolder:
        staging_dir = ManagedFolder(self._spark, self.path, "_staged")
        rows.write.partitionBy(*self._partition_by).parquet(str(staging_dir))
        return staging_dir

    def commit(
        self, staging_dir: ManagedFolder, schema: StructType, batch_id: int
    ) -> None:
        self._journal.add(
            {
                "staged": staging_dir.name,
                "schema": schema.jsonValue(),
                "properties": {"batch_id": batch_id},
            }
        )
        self._move_into_view(staging_dir.name)
        staging_dir.remove()

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read all rows, or prune to the given values of the first partition column before listing files."""
        if not (entry := self._journal.newest()):
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema = StructType.fromJson(entry["schema"])
        paths = [self.path]
        if partitions is not None:
            selected = {f"{self._partition_by[0]}={value}" for value in partitions}
            paths = [
                f"{self.path}/{name}"
                for name in SharedPath(self._spark, self.path).names()
                if name in selected
            ]
        if not paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _move_into_view(self, staging_name: str) -> None:
        table_dir = SharedPath(self._spark, self.path)
        _move_files(table_dir / staging_name, table_dir)


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in `rows` and return the full table.

    No data is deleted: replaced partitions move to `_replaced`, which readers skip and the owner may clean up.
    """
    spark = rows.sparkSession
    table_dir = SharedPath(spark, path)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    writer = rows.hint("rebalance", partition_column).write.partitionBy(
        partition_column
    )
    if existing_names := set(table_dir.names()):
        staging_dir = ManagedFolder(spark, path, "_staged")
        backup_dir = ManagedFolder(spark, f"{path}/_replaced", "run")
        writer.parquet(str(staging_dir))
        backup_dir.make_folder()
        for name in (
            name
            for name in staging_dir.names()
            if name.startswith(f"{partition_column}=")
        ):
            if name in existing_names:
                (table_dir / name).publish_as(backup_dir / name)
            (staging_dir / name).publish_as(table_dir / name)
        staging_dir.remove()
    else:
        writer.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _move_files(source: SharedPath, target: SharedPath) -> None:
    for name in source.names():
        if "=" in name:
            (target / name).make_folder()
            _move_files(source / name, target / name)
        elif name.endswith(".parquet") and not (target / name).exists():
            (source / name).publish_as(target / name)
