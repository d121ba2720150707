"""Sessionize stream activity and detect the gaps between sessions.

Spark's streaming session windows require a watermark and would drop a late record that bridges two
sessions. Instead, each micro-batch stores its own sessions, and sessions within the gap duration of
each other are merged whenever the table is read or compacted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import lenient_text
from rowtide.functions.times import floor_div, seconds_between
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_upserting

BURST_GAP = timedelta(minutes=10)
SILENCE_GAP = timedelta(minutes=30)

_SESSION_AGGREGATES = [
    "min(first_ts) AS first_ts",
    "max(last_ts) AS last_ts",
    "sum(records) AS records",
    "sum(tombstones) AS tombstones",
]


class _SessionWindows:
    """Session windows grouped by `keys`, in which consecutive records are at most `gap` apart."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], gap: timedelta
    ):
        self._keys = keys
        self._gap_us = gap // timedelta(microseconds=1)
        self._table = VersionedTable(spark, path, fold=self._merge)

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        events_df = records.selectExpr(
            *self._keys,
            "record_ts AS first_ts",
            "record_ts AS last_ts",
            "1L AS records",
            "IF(msg_value IS NULL, 1L, 0L) AS tombstones",
        )
        return start_upserting(events_df, self._table, checkpoint, self._from_moments)

    def read(self) -> DataFrame:
        return self._table.read()

    def _from_moments(self, events_df: DataFrame) -> DataFrame:
        # Records in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
        # before the shuffle leaves only a few rows per hour to sort, even for a hot key.
        time_bucket = F.expr(
            f"{floor_div('unix_micros(first_ts)', self._gap_us)} AS slot"
        )
        return self._merge(
            events_df.groupBy(*self._keys, time_bucket).agg(
                *map(F.expr, _SESSION_AGGREGATES)
            )
        )

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        duration_us = f"unix_micros(last_ts) - unix_micros(first_ts) + {self._gap_us}L"
        window_duration = F.expr(
            f"make_interval(0, 0, 0, 0, 0, 0, ({duration_us}) * 0.000001)"
        )
        grouped = sessions_df.groupBy(
            *self._keys, F.session_window("first_ts", window_duration)
        )
        return grouped.agg(*map(F.expr, _SESSION_AGGREGATES)).drop("session_window")


class KeyBursts(_SessionWindows):
    """Track bursts of records per topic and key to identify frequently updated rows."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = BURST_GAP):
        super().__init__(spark, path, ["topic", "key_text"], gap)

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        keyed_df = records.where("msg_key IS NOT NULL")
        return super().start(
            keyed_df.selectExpr("*", f"{lenient_text('msg_key')} AS key_text"),
            checkpoint,
        )


class TopicGaps(_SessionWindows):
    """Track intervals in which a topic received no records to detect stalled capture."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SILENCE_GAP):
        super().__init__(spark, path, ["topic"], gap)

    def read(self) -> DataFrame:
        """Return the gaps per topic. An ongoing gap is measured up to the latest record across all topics."""
        sessions_df = super().read()
        latest_ts = f"timestamp_micros({sessions_df.selectExpr('max(unix_micros(last_ts))').first()[0] or 0}L)"
        gaps_df = sessions_df.selectExpr(
            "topic",
            "last_ts AS silent_from",
            "lead(first_ts) OVER (PARTITION BY topic ORDER BY first_ts) AS silent_until",
        )
        gap_end = f"coalesce(silent_until, {latest_ts})"
        return gaps_df.where(
            f"unix_micros({gap_end}) - unix_micros(silent_from) > {self._gap_us}L"
        ).selectExpr(
            "*", f"{seconds_between('silent_from', gap_end)} AS silent_seconds"
        )
