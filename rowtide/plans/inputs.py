"""Shared helpers for loading plan inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import utc_datetime
from rowtide.operators.capture import TableName
from rowtide.sources.replay import Replay
from rowtide.sources.tables import load_table, table_path
from rowtide.sources.topics import FolderSource
from rowtide.storage.scratch import new_scratch_path
from rowtide.streaming.runner import Checkpoint

CUSTOMERS_TABLE = TableName("sales", "public", "customers")

# Export timestamps of the `customers_old` and `customers_new` snapshots.
OLD_EXPORT_TIME = utc_datetime(2025, 3, 16)
NEW_EXPORT_TIME = utc_datetime(2025, 3, 24)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bronze_history")


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "health_probes")


def records(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Load the retained records for the given topics, or for all topics if none are given."""
    df = load_table(spark, data_dir, "topic_records")
    return df.where(F.col("topic").isin(*topics)) if topics else df


def topic_source(data_dir: str) -> FolderSource:
    return FolderSource(table_path(data_dir, "topic_records"))


def record_replay(spark: SparkSession, data_dir: str, *topics: str) -> Replay:
    """Create a replay of the retained records in three batches, ordered by producer timestamp."""
    return Replay.in_time_order(
        records(spark, data_dir, *topics), "record_ts", lane="partition_no"
    )


def work_folder(spark: SparkSession, purpose: str) -> tuple[str, Checkpoint]:
    """Return a new working directory and a checkpoint in it, set to process all available input and stop."""
    work_dir = new_scratch_path(spark, purpose)
    return work_dir, Checkpoint(f"{work_dir}/checkpoint", drain=True)
