"""Plans that ingest, archive and inspect the CDC topics."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import lenient_text
from rowtide.functions.times import timestamp_literal, utc_datetime
from rowtide.operators.events import Envelope, to_bronze
from rowtide.plans import inputs
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC, POSITION_COLUMNS
from rowtide.sources.replay import Replay
from rowtide.sources.tables import load_table
from rowtide.sources.topics import FolderSource
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.archive import read_archive, start_archive
from rowtide.streaming.console import labelled_lines, start_console_sink, value_lines
from rowtide.streaming.consumers import Consumer
from rowtide.streaming.ingest import BronzeIngest


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wrapped events from the customers topic into an append-only bronze table.

    Topic retention is one week, so bronze is the durable copy from which all tables are rebuilt.
    Returns one row per accepted record. Malformed records are quarantined, and flat events produce
    all-null rows.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "ingest")
    ingest = BronzeIngest(
        inputs.topic_source(data_dir),
        [CUSTOMERS_TOPIC],
        output=f"{work_dir}/bronze",
        quarantine=f"{work_dir}/quarantine",
        envelope=Envelope.WRAPPED,
    )
    ingest.start(spark, checkpoint).wait()
    return ingest.bronze(spark)


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each record exactly once across three runs on one checkpoint, tagging it with its run number.

    The first run reads records from before 19 March 2025, the second reads the rest, and the third has
    no new input. Rows include their partition and offset so that data loss or duplicates can be detected.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "restart")
    batch_expr = f"IF(record_ts < {timestamp_literal(utc_datetime(2025, 3, 19))}, 0, 1)"
    replay = Replay(
        inputs.records(spark, data_dir, CUSTOMERS_TOPIC),
        batch_expr,
        count=3,
        lane="partition_no",
    )
    ingest = BronzeIngest(
        FolderSource(replay.inbox), [CUSTOMERS_TOPIC], f"{work_dir}/bronze"
    )
    for run_no in replay.deliveries():
        ingest = replace(
            ingest, extra_columns=["partition_no", "log_offset", f"{run_no} AS run_no"]
        )
        ingest.start(spark, checkpoint).wait()
    bronze_df = ingest.bronze(spark)
    return bronze_df.select(*bronze_df.drop("run_no").columns, "run_no")


def bronze_from_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customers topic into bronze rows, treating every event as flat.

    Connectors emit this format when schemas are disabled. Returns one row per accepted record, with
    its partition and offset. Any `payload` field is ignored.
    """
    records = inputs.records(spark, data_dir, CUSTOMERS_TOPIC)
    return to_bronze(records, "partition_no", "log_offset", envelope=Envelope.FLAT)


def bronze_from_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest wrapped and flat events from all topics in one job, partitioning bronze by topic.

    Newly captured tables therefore need no additional job. Returns one row per well-formed event, with
    its topic, partition, offset and envelope format.
    """
    return _ingest_all_topics(spark, data_dir).bronze(spark)


def rejected_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed records quarantined during ingestion, after verifying that no records were lost.

    Each row holds a rejected record's topic, partition, offset, rejection reason, size and text. The
    quarantine itself stores the original bytes so that records can be repaired later.
    """
    ingest = _ingest_all_topics(spark, data_dir)
    ingest.check_balance(spark)
    return ingest.rejects(spark).selectExpr(
        *POSITION_COLUMNS,
        "reason",
        "BIGINT(octet_length(msg_value)) AS value_bytes",
        f"{lenient_text('msg_value')} AS value_text",
    )


def ingest_error_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion with default settings across a restart and return the log of dropped records.

    Tombstones are logged at INFO level. Any other value that produces no bronze row is logged at ERROR
    level, with the error and the full message text.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "ingest")
    records = inputs.records(spark, data_dir, CUSTOMERS_TOPIC)
    replay = Replay.in_time_order(records, "record_ts", count=2, lane="partition_no")
    ingest = BronzeIngest(
        FolderSource(replay.inbox), [CUSTOMERS_TOPIC], f"{work_dir}/bronze"
    )
    for _ in replay.deliveries():
        ingest.start(spark, checkpoint).wait()
    return ingest.error_log(spark).drop("topic")


def raw_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every value in the customers topic as text and return the archived lines.

    Values are not parsed, so the archive includes records that ingestion rejects. A value containing
    line feeds produces multiple lines.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "archive")
    source = inputs.topic_source(data_dir)
    start_archive(
        spark, source, [CUSTOMERS_TOPIC], f"{work_dir}/archive", checkpoint
    ).wait()
    return read_archive(spark, f"{work_dir}/archive").select("line")


def print_values_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic to the console, skipping tombstones, and return all lines.

    This is the quickest way to check that events are arriving. Each micro-batch prints a few values
    without truncation, with invalid bytes replaced.
    """
    records = inputs.topic_source(data_dir).stream(spark, [CUSTOMERS_TOPIC])
    return _print(spark, value_lines(records))


def print_labelled_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic to the console, labelling tombstones, and return all lines.

    Empty values and tombstones look the same as text, but only a tombstone lets log compaction remove
    the key.
    """
    records = inputs.topic_source(data_dir).stream(spark, [CUSTOMERS_TOPIC])
    return _print(spark, labelled_lines(records))


def independent_consumers_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the customers topic with three independent consumers and compare their counts and offsets.

    Each consumer has its own checkpoint and output. All must read the same records, even though the
    third starts late. Returns the read and delivered counts and offset range per consumer and partition.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "consumers")
    records = inputs.topic_source(data_dir).stream(spark, [CUSTOMERS_TOPIC])
    transforms = {
        "bronze": _positioned_bronze,
        "archive": value_lines,
        "inspect": labelled_lines,
    }
    consumers = {
        name: Consumer(spark, f"{work_dir}/{name}", transform)
        for name, transform in transforms.items()
    }
    bronze_job = consumers["bronze"].start(records, checkpoint / "bronze")
    (bronze_job + consumers["archive"].start(records, checkpoint / "archive")).wait()
    consumers["inspect"].start(records, checkpoint / "inspect").wait()
    stats_dfs = (
        c.ledger().select(F.lit(name).alias("consumer"), "*")
        for name, c in consumers.items()
    )
    return reduce(lambda left, right: left.union(right), stats_dfs).drop("topic")


def resume_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take over the group `bronze-writer`, and ingest only what it has not read yet.

    This replaces a running consumer without a gap or a replay. Partitions for which the group never
    committed are read from their start.
    """
    work_dir, checkpoint = inputs.work_folder(spark, "takeover")
    consumer = Consumer(spark, f"{work_dir}/bronze", _positioned_bronze)
    consumer.take_over(load_table(spark, data_dir, "consumer_offsets"), "bronze-writer")
    records = inputs.topic_source(data_dir).stream(
        spark, [CUSTOMERS_TOPIC, ORDERS_TOPIC]
    )
    consumer.start(records, checkpoint).wait()
    return consumer.delivered()


def _positioned_bronze(records: DataFrame) -> DataFrame:
    return to_bronze(records, *POSITION_COLUMNS)


def _ingest_all_topics(spark: SparkSession, data_dir: str) -> BronzeIngest:
    work_dir, checkpoint = inputs.work_folder(spark, "ingest")
    ingest = BronzeIngest(
        inputs.topic_source(data_dir),
        topics=[],
        output=f"{work_dir}/bronze",
        quarantine=f"{work_dir}/quarantine",
        extra_columns=[*POSITION_COLUMNS, "envelope"],
        partition_by=["topic"],
    )
    ingest.start(spark, checkpoint).wait()
    return ingest


def _print(spark: SparkSession, lines: DataFrame) -> DataFrame:
    work_dir, checkpoint = inputs.work_folder(spark, "console")
    output_table = VersionedTable(spark, f"{work_dir}/transcript")
    start_console_sink(lines, checkpoint, output_table).wait()
    return output_table.read().drop("topic")
