"""Change data capture plans: turn source tables and the database log into change events and topics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.documents import integer, text, with_json_fields
from rowtide.jobs.capture import (
    CaptureSettings,
    SourceDatabase,
    run_capture,
    run_capture_and_ingest,
)
from rowtide.operators import capture, routing, transactions
from rowtide.operators.events import Envelope
from rowtide.plans import inputs
from rowtide.schemas import POSITION_COLUMNS
from rowtide.sinks.topics import FolderLog
from rowtide.sources.replay import Replay
from rowtide.sources.tables import load_table
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path
from rowtide.streaming.capture import ContinuousCapture, InitialSnapshot

_CUSTOMERS = CaptureSettings(
    database="sales",
    table_include_list="public.customers",
    topic_prefix="sales",
    timed_source=False,
)


def capture_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the customers table, tail its log, and publish both to a partitioned topic.

    Returns the records read back from the topic. Each key stays in one partition, in log order, and a
    tombstone follows each delete.
    """
    work_dir = new_scratch_path(spark, "capture")
    topic = FolderLog(f"{work_dir}/topic")
    run_capture(
        _CUSTOMERS, _source_database(spark, data_dir), topic, f"{work_dir}/progress"
    )
    return topic.read(spark).selectExpr(
        *POSITION_COLUMNS,
        "STRING(msg_key) AS msg_key",
        "STRING(msg_value) AS msg_value",
        "lsn",
    )


def capture_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the source table and log through the change topic into bronze.

    Returns bronze, after verifying that every published record was either ingested or is a tombstone.
    """
    settings = replace(_CUSTOMERS, envelope=Envelope.WRAPPED)
    source = _source_database(spark, data_dir)
    bronze, _ = run_capture_and_ingest(
        settings, source, new_scratch_path(spark, "system")
    )
    return bronze


def continuous_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each connector's tables and stream the log, while ingesting the events into bronze.

    The log arrives in two batches, and capture and ingest both restart between them. Returns bronze with
    each row's topic and source; connectors that share a topic each contribute their rows.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "relay")
    exports = {inputs.CUSTOMERS_TABLE: load_table(spark, data_dir, "customers_new")}
    snapshot = InitialSnapshot(exports, inputs.NEW_EXPORT_TIME, others_are_empty=True)
    log_replay = Replay.in_time_order(
        load_table(spark, data_dir, "wal_changes"), "commit_ts", count=2
    )
    job = ContinuousCapture(spark, work_dir)
    for _ in log_replay.deliveries():
        job.start(
            load_table(spark, data_dir, "connectors"),
            snapshot,
            log_replay.inbox,
            checkpoint,
        ).wait()
    source_fields = {
        "db_name": text("db"),
        "lsn": integer("lsn"),
        "commit_ms": integer("ts_ms"),
    }
    bronze = with_json_fields(job.ingest.bronze(spark), "source_json", **source_fields)
    return bronze.select(
        "topic", *source_fields, "op", "id", "before_json", "after_json"
    )


def initial_snapshot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a bronze history with one snapshot event per row of the older customers export.

    The log only contains rows that change; the snapshot provides an initial event for all the others.
    """
    export = load_table(spark, data_dir, "customers_old")
    changes = capture.snapshot_to_changes(
        export, inputs.CUSTOMERS_TABLE, inputs.OLD_EXPORT_TIME
    )
    return write_parquet(
        capture.changes_to_bronze(changes, timed_source=False),
        new_scratch_path(spark, "snapshot"),
    )


def capture_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture inserts, updates and deletes by comparing the two customers exports.

    This works for databases whose log cannot be read, but detects only net changes. Returns one row per
    changed id, with the before and after images and the changed columns.
    """
    old_df, new_df = (
        load_table(spark, data_dir, name) for name in ("customers_old", "customers_new")
    )
    changes = capture.with_json_images(capture.diff_tables(old_df, new_df))
    return changes.select("id", "op", "before_json", "after_json", "changed_columns")


def route_changes_by_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log by each connector's include list, and assign a topic to each matching change.

    Returns one row per connector and LSN. Entries must match a table exactly, so a change may
    be routed to several connectors or to none.
    """
    log = load_table(spark, data_dir, "wal_changes")
    return routing.route_by_connector(log, load_table(spark, data_dir, "connectors"))


def capture_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged tables that no connector captures, or that multiple connectors publish to the same topic.

    Neither misconfiguration makes a connector fail, so health checks miss both. Returns one row per
    logged table, with a finding.
    """
    log = load_table(spark, data_dir, "wal_changes")
    return routing.capture_coverage(log, load_table(spark, data_dir, "connectors"))


def encode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the log of all tables as wrapped, keyed records, splitting primary key updates.

    An update that changes a row's id becomes a delete, a tombstone and an insert; otherwise
    consumers would keep the old row. `seq` numbers the records within a change.
    """
    changes = capture.log_to_changes(load_table(spark, data_dir, "wal_changes")).where(
        "op IS NOT NULL"
    )
    records = capture.to_records(
        routing.route_topics(changes), split_key_changes=True, timed_source=False
    )
    return records.select("lsn", "seq", "topic", "msg_key", "msg_value")


def topic_append_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a stored copy of the topics, continuing from each partition's last offset.

    Returns the position of each new record. Existing offset gaps are not filled, since consumers may
    already have read past them.
    """
    topics = FolderLog(new_scratch_path(spark, "topics"))
    write_parquet(
        load_table(spark, data_dir, "topic_records"), f"{topics.path}/retained"
    )
    changes = capture.log_to_changes(load_table(spark, data_dir, "wal_changes"))
    topics.publish(capture.to_records(routing.route_topics(changes)))
    appended = topics.read(spark).where("lsn IS NOT NULL")
    return appended.selectExpr(
        *POSITION_COLUMNS, "lsn", "id", "msg_value IS NULL AS is_tombstone"
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct transactions from the log to find bulk and multi-table operations.

    Returns one row per transaction with its LSN range, change counts by kind, and the number of tables
    and rows affected.
    """
    return transactions.transaction_summary(load_table(spark, data_dir, "wal_changes"))


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into groups of transactions that can be applied to a target in parallel.

    Transactions that share a row, or a table that one of them truncates, must be applied in order. Returns
    each transaction's group and its replay position in that group.
    """
    return transactions.replay_groups(load_table(spark, data_dir, "wal_changes"))


def _source_database(spark: SparkSession, data_dir: str) -> SourceDatabase:
    return SourceDatabase(
        tables={"public.customers": load_table(spark, data_dir, "customers_new")},
        taken_at=inputs.NEW_EXPORT_TIME,
        log=load_table(spark, data_dir, "wal_changes"),
    )
