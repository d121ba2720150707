"""Ingest, archive and consumer jobs process each record exactly once across restarts and failures.

All records are synthetic, and the malformed ones are intentionally corrupted.
"""

import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.operators.events import to_bronze
from rowtide.schemas import (
    BRONZE_COLUMNS,
    CUSTOMERS_TOPIC,
    ORDERS_TOPIC,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
)
from rowtide.sinks.bronze import RecordCounts
from rowtide.sources import topics
from rowtide.sources.topics import (
    FolderSource,
    KafkaSource,
    from_kafka_columns,
    open_source,
)
from rowtide.storage.journal import Journal
from rowtide.storage.parquet import empty_dataframe
from rowtide.streaming.archive import read_archive, start_archive
from rowtide.streaming.console import labelled_lines, start_console_sink
from rowtide.streaming.consumers import Consumer
from rowtide.streaming.ingest import BronzeIngest
from rowtide.streaming.runner import Checkpoint
from tests.builders import (
    COMMITS_SCHEMA,
    START,
    bag,
    collect_sorted_column,
    write_stream_file,
    event,
    make_df,
    record,
)


@pytest.fixture
def source(tmp_path):
    return FolderSource(f"{tmp_path}/topic")


@pytest.fixture
def ingest(source, tmp_path):
    return BronzeIngest(
        source, [CUSTOMERS_TOPIC], f"{tmp_path}/bronze", f"{tmp_path}/quarantine"
    )


def test_restart_is_incremental_and_keeps_late_and_duplicate_events(
    spark, source, ingest, checkpoint
):
    write_stream_file(
        source.path,
        [record(5, event(1, 50), minute=900), record(6, b"cut {"), record(7, None)],
    )
    ingest.start(spark, checkpoint).wait()
    write_stream_file(
        source.path,
        [
            record(0, event(2, 1)),
            record(8, event(1, 50)),
            record(0, event(3, 2), topic=ORDERS_TOPIC),
        ],
    )
    for _ in range(2):
        ingest.start(spark, checkpoint).wait()
    assert collect_sorted_column(ingest.bronze(spark), "id") == [1, 1, 2]
    assert bag(ingest.rejects(spark), "log_offset", "msg_value", "reason") == {
        (6, b"cut {", "invalid_json"): 1
    }
    assert ingest.check_balance(spark) == RecordCounts(
        records=5, tombstones=1, accepted=3, rejected=1
    )

    write_stream_file(source.path, [record(9, event(4, 60))])
    with pytest.raises(RuntimeError, match="unaccounted"):
        ingest.check_balance(spark)


def test_mid_write_failure_exposes_no_partial_batch(spark, source, ingest, checkpoint):
    healthy_ingest = replace(ingest, extra_columns=["log_offset"])
    failing_ingest = replace(
        ingest,
        extra_columns=[
            "IF(log_offset = 4, raise_error('lost'), log_offset) AS log_offset"
        ],
    )
    write_stream_file(source.path, [record(0, event(0, 0))])
    healthy_ingest.start(spark, checkpoint).wait()
    for offset in range(1, 5):
        write_stream_file(
            source.path,
            [record(offset, event(offset, offset)), record(10 + offset, b"{")],
        )
    with pytest.raises(StreamingQueryException):
        failing_ingest.start(spark, checkpoint).wait()
    assert collect_sorted_column(healthy_ingest.bronze(spark), "id") == [0]
    assert healthy_ingest.rejects(spark).isEmpty()
    healthy_ingest.start(spark, checkpoint).wait()
    assert collect_sorted_column(healthy_ingest.bronze(spark), "id") == [0, 1, 2, 3, 4]
    assert collect_sorted_column(healthy_ingest.rejects(spark), "log_offset") == [
        11,
        12,
        13,
        14,
    ]


def test_crash_after_either_commit_creates_no_duplicates(
    spark, source, ingest, checkpoint, monkeypatch
):
    def commit_and_crash(journal, entry, commit=Journal.add):
        commit(journal, entry)
        raise OSError("lost")

    write_stream_file(source.path, [record(0, event(1, 1)), record(1, b"{")])
    monkeypatch.setattr(Journal, "add", commit_and_crash)
    for _ in ("quarantine", "bronze"):
        with pytest.raises(StreamingQueryException):
            ingest.start(spark, checkpoint).wait()
    ingest.start(spark, checkpoint).wait()
    assert ingest.check_balance(spark) == RecordCounts(
        records=2, tombstones=0, accepted=1, rejected=1
    )


def test_default_ingest_reads_backlog_once_in_batches_and_logs_dropped_records(
    spark, source, checkpoint, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    write_stream_file(source.path, [record(0, event(1, 1)), record(1, None)])
    write_stream_file(source.path, [record(2, b""), record(3, b"\xff")])
    ingest = BronzeIngest(source, [CUSTOMERS_TOPIC], f"{source.path}-bronze")
    job = ingest.start(spark, checkpoint)
    job.wait()
    (query,) = job.queries
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2]
    assert job.balance == RecordCounts(records=4, tombstones=1, accepted=1, rejected=2)
    error_log_df = ingest.error_log(spark).selectExpr(
        "log_offset", "level", "left(error_text, 12)", "message_text"
    )
    expected = {
        (1, "INFO", None, None),
        (2, "ERROR", "invalid_json", ""),
        (3, "ERROR", "invalid_utf8", "\ufffd"),
    }
    assert bag(error_log_df) == dict.fromkeys(expected, 1)
    assert spark.read.parquet(ingest.output).columns == BRONZE_COLUMNS


def test_single_file_can_be_parsed_by_multiple_tasks(spark, source, ingest, checkpoint):
    write_stream_file(
        source.path,
        [*(record(offset, event(7, offset)) for offset in range(40)), record(40, b"{")],
    )
    replace(ingest, parse_tasks=4).start(spark, checkpoint).wait()
    assert len(ingest.bronze(spark).inputFiles()) == 4
    assert ingest.check_balance(spark) == RecordCounts(
        records=41, tombstones=0, accepted=40, rejected=1
    )


def test_ingests_file_with_old_modification_time(spark, source, ingest, checkpoint):
    write_stream_file(source.path, [record(0, event(1, 1))])
    ingest.start(spark, checkpoint).wait()
    write_stream_file(f"{source.path}/restored", [record(1, event(2, 2))])
    os.utime(
        next(Path(source.path, "restored").iterdir()), (time.time() - 30 * 86_400,) * 2
    )
    ingest.start(spark, checkpoint).wait()
    assert collect_sorted_column(ingest.bronze(spark), "id") == [1, 2]


def test_rejects_mismatched_checkpoint_and_output(
    spark, source, ingest, checkpoint, tmp_path
):
    write_stream_file(source.path, [record(0, event(1, 1))])
    ingest.start(spark, checkpoint).wait()
    with pytest.raises(ValueError, match="was not written under"):
        ingest.start(spark, Checkpoint(f"{tmp_path}/new", drain=True))
    with pytest.raises(ValueError, match="another output"):
        replace(ingest, output=f"{tmp_path}/elsewhere").start(spark, checkpoint)
    assert not spark.streams.active


def test_running_job_picks_up_new_topics_and_json_fields(
    spark, source, ingest, tmp_path
):
    ingest = replace(ingest, topics=[], extra_columns=["topic"], partition_by=["topic"])
    write_stream_file(source.path, [record(0, event(1, 1))])
    job = ingest.start(
        spark, Checkpoint(f"{tmp_path}/checkpoint", interval="200 milliseconds")
    )
    try:
        job.queries[0].processAllAvailable()
        write_stream_file(
            source.path, [record(0, event(2, 2, novel=True), topic="other")]
        )
        deadline = time.monotonic() + 60
        while ingest.bronze(spark).count() < 2 and time.monotonic() < deadline:
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    expected = {(CUSTOMERS_TOPIC, '{"id":1}'), ("other", '{"id":2,"novel":true}')}
    assert set(bag(ingest.bronze(spark), "topic", "after_json")) == expected
    assert Path(ingest.output, "topic=other").is_dir()


def test_archive_stores_malformed_values_line_by_line(
    spark, source, checkpoint, tmp_path
):
    for values in ([b"a\r\nb", None], [b"", b"\xff"], []):
        write_stream_file(
            source.path, [record(offset, value) for offset, value in enumerate(values)]
        )
        start_archive(
            spark, source, [CUSTOMERS_TOPIC], f"{tmp_path}/archive", checkpoint
        ).wait()
    assert collect_sorted_column(
        read_archive(spark, f"{tmp_path}/archive"), "line"
    ) == ["", "a\r", "b", "\ufffd"]


def test_archive_preserves_byte_order_marks_at_file_start(
    spark, source, checkpoint, tmp_path
):
    files = [
        ["\ufeffa", "\ufeffa", "a"],
        ["b", "\ufeffb"],
        ["\ufeff"],
        ["\ufeff\ufeffc"],
    ]
    for lines in files:
        write_stream_file(
            source.path,
            [record(offset, line.encode()) for offset, line in enumerate(lines)],
        )
    rate_limited_source = replace(source, options={"maxFilesPerTrigger": "1"})
    start_archive(
        spark, rate_limited_source, [CUSTOMERS_TOPIC], f"{tmp_path}/archive", checkpoint
    ).wait()
    assert collect_sorted_column(
        read_archive(spark, f"{tmp_path}/archive"), "line"
    ) == sorted(sum(files, []))


def test_console_sink_does_not_truncate_values(spark, source, checkpoint, capsys):
    write_stream_file(source.path, [record(0, b"x" * 5000), record(1, None)])
    start_console_sink(labelled_lines(source.stream(spark)), checkpoint).wait()
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        f"{CUSTOMERS_TOPIC}[0]@0 VALUE: {'x' * 5000}",
        f"{CUSTOMERS_TOPIC}[0]@1 TOMBSTONE",
    ]


def test_consumer_resumes_from_group_offsets_and_tracks_progress(
    spark, source, checkpoint, tmp_path
):
    write_stream_file(
        source.path,
        [
            record(offset, event(offset, 1), partition=offset // 3)
            for offset in range(5)
        ],
    )
    write_stream_file(source.path, [record(9, None)])
    commits = [
        ("old", CUSTOMERS_TOPIC, 0, 2),
        ("old", CUSTOMERS_TOPIC, 2, 77),
        ("other", CUSTOMERS_TOPIC, 1, 99),
    ]
    commits = make_df(
        spark,
        COMMITS_SCHEMA,
        (dict(zip(COMMITS_SCHEMA.names, [*commit, START])) for commit in commits),
    )
    for _ in range(2):
        consumer = Consumer(
            spark, f"{tmp_path}/consumer", lambda df: to_bronze(df, *POSITION_COLUMNS)
        )
        consumer.take_over(commits, "old")
        consumer.start(source.stream(spark), checkpoint).wait()
    assert collect_sorted_column(consumer.delivered(), "id") == [2, 3, 4]
    assert collect_sorted_column(
        spark.read.parquet(f"{tmp_path}/consumer/output"), "id"
    ) == [2, 3, 4]
    assert set(bag(consumer.positions(), "partition_no", "next_offset")) == {
        (0, 10),
        (1, 5),
        (2, 77),
    }
    assert set(
        bag(consumer.ledger(), "partition_no", "records_read", "records_delivered")
    ) == {(0, 2, 1), (1, 2, 2)}


def test_kafka_source_starts_at_earliest_offset_and_matches_record_schema(spark):
    source = open_source("kafka://broker.invalid:9092")
    assert source == KafkaSource("broker.invalid:9092")
    options = source.reader_options(spark, ["a", "b"])
    assert (options["startingOffsets"], options["subscribe"]) == ("earliest", "a,b")
    assert int(source.stream_options(spark, ["a"])["maxOffsetsPerTrigger"]) > 0
    kafka_schema = """key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
        timestamp TIMESTAMP, timestampType INT"""
    assert (
        from_kafka_columns(empty_dataframe(spark, kafka_schema)).dtypes
        == empty_dataframe(spark, RECORD_SCHEMA).dtypes
    )
