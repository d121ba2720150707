"""Tables maintained from a change stream whose events may arrive out of order.

Deleted rows are retained as soft-delete markers. Without them, an older event arriving late would be
indistinguishable from a new insert and would restore the deleted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.documents import integer, text
from rowtide.operators.events import LOG_ORDER, row_changes
from rowtide.operators.skew import SizedDataFrame, last_per_key
from rowtide.storage.folders import distinct_buckets, id_bucket
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import (
    Checkpoint,
    StreamJob,
    start_applying,
    start_upserting,
)


class Replica:
    """Maintains the latest row image for each key in every keyed topic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            folder,
            fold=lambda rows: last_per_key(rows, ["topic", "id"], LOG_ORDER),
        )

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        changes = row_changes(records).selectExpr(
            "topic", "id", *LOG_ORDER, "op", "after_json AS row_json"
        )
        return start_upserting(changes, self._table, checkpoint)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .where("op <> 'd'")
            .select("topic", "id", "lsn", "op", "row_json")
        )


class SegmentBalances:
    """Maintains customer counts and balances per segment, bootstrapped from a table export.

    Each batch updates the summary with the delta between its customers' new and stored states.
    Stored state is used rather than the events' before images, which are often missing.
    """

    def __init__(self, spark: SparkSession, folder: str, export: DataFrame):
        self._export = export
        self._customers = VersionedTable(
            spark, f"{folder}/customers", fold=_get_latest_customers, sorted_by="bucket"
        )
        self._summary = VersionedTable(spark, f"{folder}/summary")

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        """Start consuming records from the customers topic."""
        tables = [self._customers, self._summary]
        checkpoint.claim(records.sparkSession, *(table.path for table in tables))
        self._load_export()
        changes = row_changes(
            records,
            segment=text("after.segment"),
            status=text("after.status"),
            balance_cents=integer("after.balance_cents"),
        ).selectExpr(
            "id", id_bucket(), *LOG_ORDER, _build_customer_state_expr(alive="op <> 'd'")
        )
        return start_applying(changes, self._apply, tables, checkpoint)

    def read(self) -> DataFrame:
        return self._summary.read()

    def _load_export(self) -> None:
        if not self._customers.exists():
            null_position_exprs = [
                "BIGINT(NULL) AS lsn",
                "INT(NULL) AS partition_no",
                "BIGINT(NULL) AS log_offset",
            ]
            self._customers.append(
                self._export.selectExpr(
                    "id",
                    id_bucket(),
                    *null_position_exprs,
                    _build_customer_state_expr("true"),
                )
            )
        if not self._summary.exists():
            self._summary.replace(
                _aggregate_segment_totals(
                    _compute_segment_deltas(
                        self._customers.read().selectExpr("state", "1 AS sign")
                    )
                )
            )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the summary first so that a retry can still read the customer states this batch replaces.
        if self._customers.has_batch(batch_id):
            return
        updates = SizedDataFrame.of(_get_latest_customers(batch))
        if not self._summary.has_batch(batch_id):
            position_expr = f"struct({', '.join(LOG_ORDER)})"
            existing = self._customers.read().where(
                F.col("bucket").isin(distinct_buckets(updates.rows))
            )
            existing = existing.join(updates.for_join().select("id"), "id", "left_semi")
            existing = existing.selectExpr(
                "id", f"{position_expr} AS known_position", "state AS known_state"
            )
            signed_states = (
                updates.rows.join(existing, "id", "left")
                .where(f"known_position IS NULL OR known_position < {position_expr}")
                .selectExpr(
                    "inline(array(struct(state, 1 AS sign), struct(known_state AS state, -1 AS sign)))"
                )
            )
            updated_summary = _aggregate_segment_totals(
                _compute_segment_deltas(signed_states).unionByName(self._summary.read())
            )
            self._summary.replace(updated_summary, batch_id=batch_id)
        self._customers.append(updates.rows, batch_id=batch_id)


def _get_latest_customers(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, ["id", "bucket"], LOG_ORDER)


def _build_customer_state_expr(alive: str) -> str:
    fields = "segment, status <=> 'active' AS active, coalesce(balance_cents, 0) AS balance_cents"
    return f"IF({alive}, struct({fields}), NULL) AS state"


def _compute_segment_deltas(signed_states: DataFrame) -> DataFrame:
    return signed_states.where("state IS NOT NULL").selectExpr(
        "state.segment",
        "sign AS customers",
        "IF(state.active, sign, 0) AS active_customers",
        "sign * CAST(state.balance_cents AS DECIMAL(20, 0)) AS balance_cents",
    )


def _aggregate_segment_totals(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("segment").agg(
        F.expr("sum(customers) AS customers"),
        F.expr("sum(active_customers) AS active_customers"),
        F.expr("CAST(sum(balance_cents) AS DECIMAL(38, 0)) AS balance_cents"),
    )
    return totals.where("customers > 0")
