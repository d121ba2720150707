"""Bronze maintenance jobs: compaction, retention, backfill, replay, redrive and data erasure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.bronze import (
    IS_ALL_NULL,
    find_deleted_ids,
    drop_resent,
    erase_images,
    find_missing_events,
    trim_history,
)
from rowtide.operators.events import ParsedRecords, rejected_records, to_bronze
from rowtide.operators.records import repair_rejects
from rowtide.operators.skew import SizedDataFrame, lookup_join
from rowtide.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, POSITION_COLUMNS
from rowtide.sources.bronze import read_bronze
from rowtide.storage.parquet import append_parquet, read_parquet, write_parquet
from rowtide.storage.paths import SharedPath
from rowtide.storage.scratch import materialize, short_lived_checkpoints
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.archive import read_archive

log = logging.getLogger(__name__)


class IncompleteErasureError(RuntimeError):
    """Raised when folders from earlier runs still contain row images that must be erased."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"erased images remain until these folders are dropped: {', '.join(folders)}"
        )
        self.folders = folders


class TrimResult(NamedTuple):
    rows: DataFrame
    kept: int
    expired: int


def compact_bronze(bronze: DataFrame, target: VersionedTable) -> None:
    """Compact bronze into few files, dropping redelivered and all-null rows. Commit only if row counts reconcile."""
    expected_count = bronze.where(f"NOT ({IS_ALL_NULL})").count()

    def check_row_count(compacted: DataFrame) -> None:
        actual_count = compacted.selectExpr("coalesce(sum(copies), 0)").first()[0]
        if actual_count != expected_count:
            raise RuntimeError(
                f"the compacted table stands for {actual_count} rows instead of {expected_count}"
            )

    target.replace(drop_resent(bronze).hint("rebalance"), check=check_row_count)


def trim_bronze(bronze: DataFrame, cutoff: datetime, output: str) -> TrimResult:
    """Write bronze without its expired history to a new folder."""
    retained = write_parquet(trim_history(bronze, cutoff), output)
    retained_count = retained.count()
    result = TrimResult(retained, retained_count, bronze.count() - retained_count)
    log.info(
        "kept %d rows and expired %d from before %s",
        result.kept,
        result.expired,
        cutoff,
    )
    return result


def backfill_bronze(
    folder: str, records: DataFrame, other_folders: Sequence[str] = ()
) -> DataFrame:
    """Append topic events missing from bronze to `folder`, and return them with their positions.

    If a table's history spans several folders, pass the remaining ones as `other_folders`.
    """
    spark = records.sparkSession
    existing = read_parquet(spark, folder, BRONZE_SCHEMA)
    if other_folders:
        existing = existing.unionByName(read_bronze(spark, *other_folders))
    missing = materialize(find_missing_events(existing, records))
    if not (missing.isEmpty() and SharedPath(spark, folder).exists()):
        append_parquet(missing.select(*BRONZE_COLUMNS), folder)
    return missing


def replay_archive(
    spark: SparkSession, archive: str, output: str, rejects: str
) -> DataFrame:
    """Rebuild bronze in a new folder from archived text with one message value per line.

    Lines that are not valid events are written to `rejects` with the reason and source file name.
    Each line is parsed once for both outputs.
    """
    with short_lived_checkpoints():
        parsed = ParsedRecords.of(
            read_archive(spark, archive).selectExpr(
                "CAST(line AS BINARY) AS msg_value", "file_name"
            )
        )
        rejected = rejected_records(parsed).selectExpr(
            "CAST(msg_value AS STRING) AS line", "file_name", "reason"
        )
        write_parquet(rejected, rejects)
        return write_parquet(to_bronze(parsed), output)


def redrive_rejects(
    rejects: DataFrame, bronze: VersionedTable, quarantine: VersionedTable
) -> None:
    """Append repairable rejected records to `bronze` and overwrite `quarantine` with the rest.

    `rejects` may come from an ingest job or from `quarantine` itself. Repaired rows keep their
    position, so a rerun skips those already in bronze, even after a crash between the two commits.
    """
    repaired = materialize(repair_rejects(rejects))
    existing_positions = bronze.read(or_empty_like=repaired).select(*POSITION_COLUMNS)
    bronze.append(repaired.join(existing_positions, POSITION_COLUMNS, "left_anti"))
    quarantine.replace(
        rejects.join(repaired, POSITION_COLUMNS, "left_anti").select(*rejects.columns)
    )


def erase_deleted(bronze: VersionedTable, audit: VersionedTable) -> None:
    """Redact the bronze images of deleted rows to just their key, and record per-id counts in `audit`.

    Superseded files written by this `bronze` instance are then removed. Files from earlier runs must be
    dropped by their owner, so this raises `IncompleteErasureError` while any contain an unerased image.
    """
    df = bronze.read()
    deleted_ids = SizedDataFrame.of(find_deleted_ids(df))
    erased = erase_images(df, deleted_ids)
    if "erased" not in df.columns or not erased.where("changed").isEmpty():
        bronze.replace(erased.drop("changed"))
    if audit.get_property("bronze_version") != bronze.version:
        counts = (
            bronze.read()
            .where("erased")
            .groupBy("id")
            .agg(F.expr("count(*) AS erased_rows"))
        )
        audit.replace(counts, bronze_version=bronze.version)
    bronze.discard_own_superseded()
    if unerased_folders := _find_unerased_folders(
        bronze.spark, bronze.superseded_folders(), deleted_ids
    ):
        raise IncompleteErasureError(unerased_folders)


def _find_unerased_folders(
    spark: SparkSession, folders: list[str], ids: SizedDataFrame
) -> list[str]:
    """Return the bronze `folders` where any of `ids` still has a row image containing more than its key."""
    if not folders:
        return []
    df = spark.read.schema(BRONZE_SCHEMA).parquet(*folders)
    df = df.selectExpr("*", "element_at(split(_metadata.file_path, '/'), -2) AS folder")
    key_only = """concat('{"id":', id, '}')"""
    unerased = df.where(f"before_json <> {key_only} OR after_json <> {key_only}")
    names = {
        row.folder
        for row in lookup_join(unerased, ids, ["id"], "left_semi")
        .select("folder")
        .distinct()
        .collect()
    }
    return [folder for folder in folders if folder.rpartition("/")[2] in names]
