"""Detect the hot keys in each topic using bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import lenient_text
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying

COUNTERS_PER_TOPIC = 799


class HeavyHitters:
    """A Misra-Gries summary per topic, merged batch by batch (Agarwal et al., PODS 2012).

    With k counters and n records, counts are never overestimated and are underestimated by at most
    n / (k + 1), regardless of arrival order. The row with a null key holds n.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_counters: int = COUNTERS_PER_TOPIC
    ):
        self._counters = num_counters
        self._table = VersionedTable(spark, folder)

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        keys = records.where("msg_key IS NOT NULL").selectExpr(
            "topic",
            f"explode(array({lenient_text('msg_key')}, NULL)) AS key_text",
            "1L AS records",
        )
        return start_applying(keys, self._merge, [self._table], checkpoint)

    def summary(self) -> DataFrame:
        return self._table.read()

    def read(self, min_share: float = 0.01) -> DataFrame:
        """Return every key above `min_share` of its topic's keyed records. Keys just below it may be included."""
        totals = self.summary().selectExpr(
            "topic",
            "key_text",
            "records AS estimated_records",
            "max(records) OVER (PARTITION BY topic) AS keyed_records",
        )
        adjusted_threshold = min_share - 1 / (self._counters + 1)
        return totals.where(
            f"key_text IS NOT NULL AND estimated_records >= {adjusted_threshold} * keyed_records"
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        grouped = batch.unionByName(self._table.read(or_empty_like=batch)).groupBy(
            "topic", "key_text"
        )
        # Keep the total row, the top k keys and the first evicted key. Spark applies this limit in
        # every task before the shuffle, so no task receives all of a topic's keys.
        max_rank = self._counters + 2
        ranked = (
            grouped.agg(F.expr("sum(records) AS records"))
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY topic ORDER BY records DESC, key_text) AS place",
            )
            .where(f"place <= {max_rank}")
        )
        decrement_expr = (
            f"max(IF(place = {max_rank}, records, 0)) OVER (PARTITION BY topic)"
        )
        summary = ranked.selectExpr(
            "topic",
            "key_text",
            f"records - IF(key_text IS NULL, 0, {decrement_expr}) AS records",
        )
        self._table.replace(summary.where("records > 0"), batch_id=batch_id)
