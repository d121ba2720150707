"""Streaming counts per topic and time window, updated when late records arrive.

These aggregations have no watermark. Their state is one row per topic and window,
so it grows with time rather than record volume. Each batch upserts the windows that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import valid_epoch_or_null
from rowtide.operators.events import COMMIT_MS, accepted_events, classify_records
from rowtide.operators.records import drop_tombstones
from rowtide.operators.skew import last_per_key
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

COUNTED_OPS = {"snapshots": "r", "inserts": "c", "updates": "u", "deletes": "d"}

# Alert when a window has at least ALERT_MIN_REJECTS rejects and a reject rate above 1 / ALERT_RATE_DENOMINATOR.
ALERT_MIN_REJECTS = 3
ALERT_RATE_DENOMINATOR = 20


def change_counts(records: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Count events by op per topic and commit-time window, using the record timestamp as a fallback."""
    events = accepted_events(records, commit_ms=COMMIT_MS).selectExpr(
        "topic",
        "op",
        f"coalesce(timestamp_millis({valid_epoch_or_null('commit_ms')}), record_ts) AS happened_at",
    )
    known_ops = ", ".join(f"'{op}'" for op in COUNTED_OPS.values())
    return events.groupBy("topic", F.window("happened_at", length)).agg(
        F.expr("count(*) AS event_count"),
        *(
            F.expr(f"count_if(op = '{op}') AS {name}")
            for name, op in COUNTED_OPS.items()
        ),
        F.expr(f"count_if(op IS NULL OR op NOT IN ({known_ops})) AS others"),
    )


def reject_rates(
    records: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute the malformed-value rate and an alert flag per topic over sliding windows of record time."""
    counts = (
        classify_records(drop_tombstones(records))
        .groupBy("topic", F.window("record_ts", length, slide))
        .agg(F.expr("count(*) AS value_count"), F.expr("count(reason) AS rejected"))
    )
    return counts.selectExpr(
        "*",
        "rejected / value_count AS reject_rate",
        f"rejected >= {ALERT_MIN_REJECTS} AND {ALERT_RATE_DENOMINATOR} * rejected > value_count AS alert",
    )


class WindowTable:
    """Stores the latest results of a streaming aggregation by `topic` and `window`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            folder,
            fold=lambda df: last_per_key(df, ["topic", "window_start"], ["batch_id"]),
        )

    def start(self, counts: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        value_columns = counts.drop("topic", "window").columns
        window_counts = counts.selectExpr(
            "topic", "window.start AS window_start", *value_columns
        )
        return start_applying(
            window_counts, self._upsert, [self._table], checkpoint, output_mode="update"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        # Don't skip a replayed batch: Spark only updates the aggregation state if the batch is executed.
        # The totals are the same, so the write is idempotent.
        self._table.append(
            batch.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id=batch_id
        )
