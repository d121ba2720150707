"""Main ingestion job: append a topic's change events to bronze and quarantine all other records.

The job is stateless and has no watermark, so late and duplicate events are all written. Each batch is
fetched and parsed once, by default without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.text import lenient_text
from rowtide.functions.times import format_hour
from rowtide.operators.events import TOMBSTONE, Envelope, parse_records, to_bronze
from rowtide.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from rowtide.session import prepare
from rowtide.sinks.bronze import RecordCounts, BronzeSink
from rowtide.sources.topics import TopicSource
from rowtide.storage.parquet import empty_dataframe, read_parquet
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, reason STRING"

ERROR_MESSAGES = {
    "invalid_utf8": "the value is not valid UTF-8",
    "invalid_json": "the value is not exactly one standard JSON value",
    "invalid_envelope": "the envelope or one of its members has the wrong JSON type",
}

# Optional partition column. Unlike the event hour, the ingest hour puts each batch in a single partition.
INGEST_HOUR_EXPR = f"{format_hour('unix_millis(current_timestamp())')} AS ingest_hour"


def read_rejects(spark: SparkSession, quarantine_folder: str) -> DataFrame:
    """Read the malformed records from a quarantine folder, excluding tombstones."""
    return read_parquet(spark, quarantine_folder, QUARANTINE_SCHEMA).where(
        f"reason <> '{TOMBSTONE}'"
    )


@dataclass(frozen=True)
class IngestRun(StreamJob):
    """A running ingestion job, with record counts for each committed batch."""

    batches: list[RecordCounts]

    @property
    def balance(self) -> RecordCounts:
        return reduce(RecordCounts.plus, self.batches, RecordCounts())


@dataclass(frozen=True)
class BronzeIngest:
    """Ingests `topics` (all topics if empty) into a plain Parquet folder.

    Records that produce no bronze row go to `quarantine` (default: `<output>_rejects`) with their
    original bytes and a reason. `extra_columns` are SQL expressions over the record, such as
    `log_offset`, stored before the bronze columns; `partition_by` selects which are partition columns.

    A Parquet row group is read by one task. If batches have far fewer row groups than there are cores,
    set `parse_tasks` to repartition each batch across that many tasks, at the cost of a shuffle.
    """

    source: TopicSource
    topics: Sequence[str]
    output: str
    quarantine: str | None = None
    envelope: Envelope = Envelope.AUTO
    key: str = "id"
    extra_columns: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    parse_tasks: int | None = None

    @property
    def quarantine_folder(self) -> str:
        return self.quarantine or f"{self.output.rstrip('/')}_rejects"

    def start(self, spark: SparkSession, checkpoint: Checkpoint) -> IngestRun:
        sink = BronzeSink(spark, self.output, self.quarantine_folder, self.partition_by)
        batch_counts = []

        def write_batch(records: DataFrame, batch_id: int) -> None:
            batch_counts.append(
                sink.write(
                    parse_records(records, self.envelope, self.key),
                    batch_id,
                    self.extra_columns,
                )
            )

        records = self.source.stream(spark, self.topics)
        if self.parse_tasks:
            records = records.repartition(self.parse_tasks, *POSITION_COLUMNS)
        job = start_applying(
            records, write_batch, [sink.bronze, sink.quarantine], checkpoint / "bronze"
        )
        return IngestRun(job.queries, batch_counts)

    def bronze(self, spark: SparkSession) -> DataFrame:
        """Read the bronze rows committed so far."""
        schema = self._to_bronze(empty_dataframe(prepare(spark), RECORD_SCHEMA)).schema
        return read_parquet(spark, self.output, schema).select(*schema.names)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_rejects(spark, self.quarantine_folder)

    def error_log(self, spark: SparkSession) -> DataFrame:
        """Return each quarantined record's position, `level` (INFO for tombstones), `error_text` and `message_text`."""
        when_clauses = " ".join(
            f"WHEN '{reason}' THEN '{reason}: {message}'"
            for reason, message in ERROR_MESSAGES.items()
        )
        return read_parquet(
            spark, self.quarantine_folder, QUARANTINE_SCHEMA
        ).selectExpr(
            *POSITION_COLUMNS,
            f"IF(reason = '{TOMBSTONE}', 'INFO', 'ERROR') AS level",
            f"CASE reason {when_clauses} END AS error_text",
            f"{lenient_text('msg_value')} AS message_text",
        )

    def check_balance(self, spark: SparkSession) -> RecordCounts:
        """Reconcile the source record count with bronze rows, rejects and tombstones, raising on a mismatch.

        The check is only valid once the job has caught up and while the topic still retains all its records.
        """
        record_count, tombstone_count = (
            self.source.read(spark, self.topics)
            .selectExpr("count(*)", "count_if(msg_value IS NULL)")
            .first()
        )
        counts = RecordCounts(
            record_count,
            tombstone_count,
            self.bronze(spark).count(),
            self.rejects(spark).count(),
        )
        if counts.records != counts.tombstones + counts.accepted + counts.rejected:
            raise RuntimeError(f"records are unaccounted for: {counts}")
        return counts

    def _to_bronze(self, records: DataFrame) -> DataFrame:
        return to_bronze(
            records, *self.extra_columns, envelope=self.envelope, key=self.key
        )
