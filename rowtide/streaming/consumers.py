"""Consumers that track offsets and read/delivered record counts in a per-partition ledger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.consumers import group_positions, skip_consumed
from rowtide.schemas import PARTITION_COLUMNS
from rowtide.storage.folders import BatchFolder
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying


class Consumer:
    """Writes each batch after applying `transform`, which returns at most one row per record, with its position.

    The `output` subfolder is plain Parquet. The ledger is committed after the output, so it never
    overcounts deliveries. Consumers share no state and can be added or stopped independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._deliver = transform
        self._output = BatchFolder(spark, f"{folder}/output", "batch_id")
        self._ledger = VersionedTable(
            spark, f"{folder}/ledger", fold=_aggregate_partition_totals
        )
        self._inherited = VersionedTable(spark, f"{folder}/inherited_positions")

    def take_over(self, commits: DataFrame, group: str) -> None:
        """Resume from another consumer group's committed offsets. Subsequent calls are no-ops."""
        if not self._inherited.exists():
            offsets = group_positions(commits.where(F.col("group_name") == group))
            self._inherited.replace(offsets.drop("group_name"))

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        if self._inherited.exists():
            records = skip_consumed(records, self._inherited.read())
        return start_applying(
            records, self._consume, [self._output, self._ledger], checkpoint
        )

    def delivered(self) -> DataFrame:
        return self._output.read().drop("batch_id")

    def ledger(self) -> DataFrame:
        """Return `records_read`, `records_delivered`, `first_offset` and `last_offset` for each partition."""
        return self._ledger.read()

    def positions(self) -> DataFrame:
        """Return the `next_offset` from which a replacement consumer should resume each partition."""
        next_offsets = self.ledger().selectExpr(
            *PARTITION_COLUMNS, "last_offset + 1 AS next_offset"
        )
        all_offsets = next_offsets.unionByName(
            self._inherited.read(or_empty_like=next_offsets)
        )
        return all_offsets.groupBy(*PARTITION_COLUMNS).agg(
            F.expr("max(next_offset) AS next_offset")
        )

    def _consume(self, batch: DataFrame, batch_id: int) -> None:
        if self._ledger.has_batch(batch_id):
            return
        self._output.append(
            self._deliver(batch).selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )
        delivered = self._output.read([batch_id])
        read_entries = batch.selectExpr(
            *PARTITION_COLUMNS,
            "1L AS records_read",
            "log_offset AS first_offset",
            "log_offset AS last_offset",
        )
        entries = read_entries.unionByName(
            delivered.selectExpr(*PARTITION_COLUMNS, "1L AS records_delivered"), True
        )
        self._ledger.append(_aggregate_partition_totals(entries), batch_id=batch_id)


def _aggregate_partition_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("sum(records_read) AS records_read"),
        F.expr("coalesce(sum(records_delivered), 0) AS records_delivered"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
    )
