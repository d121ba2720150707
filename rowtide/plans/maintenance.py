"""Maintenance plans for bronze storage and topics. Tables in the data directory are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.text import lenient_text
from rowtide.functions.times import utc_datetime
from rowtide.jobs import maintenance
from rowtide.operators.bronze import list_hour_folders, sample_by_id, with_hour_folder
from rowtide.operators.events import rejected_records
from rowtide.operators.records import latest_by_key
from rowtide.plans import inputs
from rowtide.schemas import CUSTOMERS_TOPIC, POSITION_COLUMNS
from rowtide.sources.tables import load_table
from rowtide.storage.folders import replace_partitions
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.archive import start_archive


def bronze_hourly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition bronze by connector processing hour and return statistics for each partition.

    This enables partition pruning for time-range queries. Rows with a missing or out-of-range timestamp
    go to the `unknown` partition.
    """
    df = with_hour_folder(inputs.bronze(spark, data_dir))
    return list_hour_folders(
        replace_partitions(df, new_scratch_path(spark, "hourly"), "hour_folder")
    )


def bronze_dedupe_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into fewer files, removing duplicate events and all-null rows.

    Ingestion writes a small file every few seconds, and connectors redeliver events after a restart.
    Returns the earliest occurrence of each event and its occurrence count.
    """
    compacted_table = VersionedTable(spark, new_scratch_path(spark, "compacted"))
    maintenance.compact_bronze(inputs.bronze(spark, data_dir), compacted_table)
    return compacted_table.read()


def bronze_retention_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire history from before 10 March 2025, except for the rows needed to rebuild later state.

    The last change before the cutoff is retained as a baseline for each id. This includes deletes, so
    that a late event cannot restore a deleted row. Returns the retained rows.
    """
    bronze_df = inputs.bronze(spark, data_dir)
    return maintenance.trim_bronze(
        bronze_df, utc_datetime(2025, 3, 10), new_scratch_path(spark, "trimmed")
    ).rows


def bronze_backfill_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of bronze from the customers topic's retained records and return the added events.

    This fills gaps left by an ingestion outage. Events are deduplicated by id and log sequence number
    (LSN), so none is inserted twice.
    """
    bronze_path = new_scratch_path(spark, "backfilled")
    write_parquet(inputs.bronze(spark, data_dir), bronze_path)
    return maintenance.backfill_bronze(
        bronze_path, inputs.records(spark, data_dir, CUSTOMERS_TOPIC)
    )


def archive_replay_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the customers topic as text, then rebuild bronze from the archive alone.

    This is the recovery path once the topic's records have expired. Each line is parsed as one value,
    so the lines of a multiline event are rejected.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "archive")
    source = inputs.topic_source(data_dir)
    start_archive(
        spark, source, [CUSTOMERS_TOPIC], f"{work_dir}/archive", checkpoint
    ).wait()
    return maintenance.replay_archive(
        spark, f"{work_dir}/archive", f"{work_dir}/bronze", f"{work_dir}/rejects"
    )


def rejected_events_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair Latin-1 and double-encoded rejected records and write them to bronze.

    Returns the repaired events with their topic, partition, offset and repair type. Records that cannot
    be repaired unambiguously stay in quarantine.
    """
    work_dir = new_scratch_path(spark, "redrive")
    quarantine, bronze = (
        VersionedTable(spark, f"{work_dir}/{name}") for name in ("quarantine", "bronze")
    )
    quarantine.append(rejected_records(inputs.records(spark, data_dir)))
    maintenance.redrive_rejects(quarantine.read(), bronze, quarantine)
    return bronze.read()


def bronze_erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' before and after images from a copy of bronze, retaining the events.

    A delete at the source leaves personal data in the append-only history. Returns all rows, with
    erased images reduced to the id.
    """
    work_dir = new_scratch_path(spark, "erasure")
    bronze, audit = (
        VersionedTable(spark, f"{work_dir}/{name}") for name in ("bronze", "audit")
    )
    bronze.append(inputs.bronze(spark, data_dir))
    maintenance.erase_deleted(bronze, audit)
    return bronze.read()


def change_log_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of customers with their full histories to build a change log for testing consumers.

    Row-level sampling would leave updates without their inserts. Sampling is deterministic by id, even
    after bronze has grown.
    """
    sample_df = sample_by_id(
        load_table(spark, data_dir, "bronze_history"), share=0.1, seed=42
    )
    return write_parquet(sample_df, new_scratch_path(spark, "sample"))


def topic_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topics to the latest value per key for bootstrapping new consumers.

    Keys whose latest record is a tombstone are dropped. Values are not parsed, and `superseded` counts
    the earlier records that a consumer no longer has to read.
    """
    latest_df = latest_by_key(load_table(spark, data_dir, "topic_records"))
    return write_parquet(
        latest_df, new_scratch_path(spark, "compacted_topics")
    ).selectExpr(
        *POSITION_COLUMNS,
        f"{lenient_text('msg_key')} AS key_text",
        f"{lenient_text('msg_value')} AS value_text",
        "superseded",
    )
