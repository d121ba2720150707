"""CDC capture job: snapshot the included tables once, then publish log changes from the last published LSN."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.capture import (
    ROW_CHANGE_KINDS,
    TableName,
    log_to_changes,
    snapshot_to_changes,
    to_records,
)
from rowtide.operators.events import Envelope
from rowtide.operators.routing import include_tables, route_topics
from rowtide.sinks.bronze import RecordCounts
from rowtide.sinks.topics import FolderLog, TopicTarget
from rowtide.sources.topics import FolderSource
from rowtide.storage.journal import Journal
from rowtide.streaming.ingest import BronzeIngest
from rowtide.streaming.runner import Checkpoint

# Approximate number of changes per published batch. Bounds the load on the producer of any single key.
CHANGES_PER_BATCH = 10_000_000


@dataclass(frozen=True)
class CaptureSettings:
    """Capture configuration. `table_include_list` is a comma-separated list of `schema.table` names.

    A backlog is published in batches of about `changes_per_step` changes, each spanning at most
    `max_lsn_span` LSNs. If `timed_source` is false, an event's `source` has only its table and LSN.
    """

    database: str
    table_include_list: str
    topic_prefix: str
    envelope: Envelope = Envelope.FLAT
    key: str = "id"
    max_lsn_span: int | None = None
    timed_source: bool = True
    changes_per_step: int = CHANGES_PER_BATCH

    def __post_init__(self) -> None:
        for name in ("database", "table_include_list", "topic_prefix", "key"):
            if not (getattr(self, name) or "").strip(" ,"):
                raise ValueError(f"the capture setting {name} is missing or empty")
        for table in self.tables:
            if not all(table.partition(".")):
                raise ValueError(
                    f"the included table {table!r} is not named as schema.table"
                )
        for name in ("max_lsn_span", "changes_per_step"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"the capture setting {name} must be positive")

    @property
    def tables(self) -> list[str]:
        entries = (entry.strip(" ") for entry in self.table_include_list.split(","))
        return list(dict.fromkeys(entry for entry in entries if entry))

    @property
    def topics(self) -> list[str]:
        return [f"{self.topic_prefix}.{table}" for table in self.tables]


@dataclass(frozen=True)
class SourceDatabase:
    """Table snapshots as of `taken_at`, keyed by `schema.table`, and the decoded change log since then.

    `empty_tables` lists tables known to have been empty, which need no export.
    """

    tables: Mapping[str, DataFrame]
    taken_at: datetime
    log: DataFrame
    empty_tables: Collection[str] = ()


def run_capture(
    settings: CaptureSettings,
    source: SourceDatabase,
    target: TopicTarget,
    progress_folder: str,
) -> None:
    """Publish pending snapshots and log changes, recording progress after each batch."""
    if target is None or not progress_folder:
        raise ValueError("capture needs a target and a folder for its progress")
    journal = Journal(source.log.sparkSession, progress_folder)
    progress = {"snapshots": [], "last_lsn": None, **journal.newest()}

    def publish(changes: DataFrame, snapshot: bool, **progress_updates: object) -> None:
        routed = route_topics(changes, settings.topic_prefix)
        records = to_records(
            routed, settings.envelope, settings.key, timed_source=settings.timed_source
        )
        target.publish(records, snapshot)
        progress.update(progress_updates)
        journal.add(dict(progress))

    pending = [table for table in settings.tables if table not in progress["snapshots"]]
    if missing := [
        table
        for table in pending
        if table not in source.tables and table not in source.empty_tables
    ]:
        raise ValueError(
            f"the included tables {missing} have no export and are not declared empty"
        )
    if pending and progress["last_lsn"] is not None:
        raise ValueError(
            f"the log has been followed without {pending}; capture them under a new progress folder"
        )
    for table in pending:
        progress["snapshots"] = [*progress["snapshots"], table]
        if table in source.tables:
            table_name = TableName(settings.database, *table.split(".", 1))
            publish(
                snapshot_to_changes(source.tables[table], table_name, source.taken_at),
                snapshot=True,
            )

    log = include_tables(source.log, settings.database, settings.tables)
    log = log.where(F.col("change_kind").isin(*ROW_CHANGE_KINDS))

    def get_unpublished() -> DataFrame:
        return (
            log
            if progress["last_lsn"] is None
            else log.where(f"lsn > {progress['last_lsn']}L")
        )

    for end_lsn in _get_batch_end_lsns(get_unpublished(), settings.changes_per_step):
        while progress["last_lsn"] != end_lsn:
            last_lsn = end_lsn
            if settings.max_lsn_span is not None:
                last_lsn = min(
                    end_lsn,
                    get_unpublished().selectExpr("min(lsn)").first()[0]
                    + settings.max_lsn_span
                    - 1,
                )
            publish(
                log_to_changes(get_unpublished().where(f"lsn <= {last_lsn}L")),
                snapshot=False,
                last_lsn=last_lsn,
            )


def _get_batch_end_lsns(log: DataFrame, batch_size: int) -> list[int]:
    """Return the end LSNs that split a backlog into batches of roughly equal size."""
    count, max_lsn = log.selectExpr("count(*)", "max(lsn)").first()
    if (num_batches := math.ceil(count / batch_size)) <= 1:
        return [max_lsn] * num_batches
    boundaries = F.percentile_approx(
        "lsn", [i / num_batches for i in range(1, num_batches)], 100 * num_batches
    )
    return sorted({*log.select(boundaries).first()[0], max_lsn})


def run_capture_and_ingest(
    settings: CaptureSettings, source: SourceDatabase, folder: str
) -> tuple[DataFrame, RecordCounts]:
    """Run the pipeline end to end under `folder`: capture to a file-based topic, then ingest it into bronze.

    Returns bronze and the record counts, after checking that every record is in bronze or is a tombstone.
    """
    spark = source.log.sparkSession
    topic = FolderLog(f"{folder}/topic")
    run_capture(settings, source, topic, f"{folder}/capture_progress")
    topic.create(spark)
    reader = FolderSource(topic.path)
    ingest = BronzeIngest(
        reader,
        settings.topics,
        f"{folder}/bronze",
        envelope=settings.envelope,
        key=settings.key,
    )
    ingest.start(spark, Checkpoint(f"{folder}/checkpoint", drain=True)).wait()
    return ingest.bronze(spark), ingest.check_balance(spark)
