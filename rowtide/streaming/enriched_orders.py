"""A materialized join of orders and customers, updated incrementally when either side changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.sales import SALES_TOPICS, SalesTables
from rowtide.operators.events import to_bronze
from rowtide.operators.skew import SizedDataFrame, last_per_key, lookup_join
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC, POSITION_COLUMNS
from rowtide.storage.folders import distinct_buckets, id_bucket
from rowtide.storage.scratch import materialize
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.runner import Checkpoint, StreamJob, start_applying


class EnrichedOrders:
    """Enriches non-deleted orders with current customer details. Customers are bootstrapped from `export`.

    Each batch recomputes the join only for changed orders and the orders of changed customers, and
    upserts them in one commit, so readers never see a partial batch. An index maps each customer to every
    order they have ever had, and table reads are pruned to the buckets of the requested ids.
    """

    def __init__(self, spark: SparkSession, folder: str, export: DataFrame):
        self._export = export
        self._sides = SalesTables(spark, folder)
        self._index = VersionedTable(
            spark, f"{folder}/orders_by_customer", fold=_deduplicate, sorted_by="bucket"
        )
        self._joined = VersionedTable(
            spark,
            f"{folder}/joined",
            fold=lambda rows: last_per_key(rows, ["order_id"], ["batch_id"]),
        )

    def start(self, records: DataFrame, checkpoint: Checkpoint) -> StreamJob:
        tables = [self._sides.customers, self._sides.orders, self._index, self._joined]
        checkpoint.claim(records.sparkSession, *(table.path for table in tables))
        self._sides.load_export(self._export)
        events = to_bronze(
            records.where(F.col("topic").isin(SALES_TOPICS)), *POSITION_COLUMNS
        )
        return start_applying(
            events.drop("before_json"), self._apply, tables, checkpoint
        )

    def read(self) -> DataFrame:
        return self._joined.read().where("NOT deleted").drop("deleted", "batch_id")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._joined.has_batch(batch_id):
            return
        changed_keys = self._sides.apply(batch, batch_id)
        affected_order_ids = changed_order_ids = changed_keys.where(
            F.col("topic") == ORDERS_TOPIC
        ).select("id")
        if self._index.exists():
            customer_orders = _lookup_by_ids(
                self._index, changed_keys.where(F.col("topic") == CUSTOMERS_TOPIC)
            )
            affected_order_ids = changed_order_ids.union(
                customer_orders.select("order_id")
            )
        orders = materialize(_lookup_by_ids(self._sides.orders, affected_order_ids))
        if not self._index.has_batch(batch_id):
            orders_to_index = lookup_join(
                orders.where("customer_id IS NOT NULL"),
                changed_order_ids,
                ["id"],
                "left_semi",
            )
            index_entries = orders_to_index.selectExpr(
                "customer_id AS id", id_bucket("customer_id"), "id AS order_id"
            )
            self._index.append(index_entries, batch_id=batch_id)
        self._joined.append(
            self._with_customers(orders).selectExpr("*", f"{batch_id}L AS batch_id"),
            batch_id=batch_id,
        )

    def _with_customers(self, orders: DataFrame) -> DataFrame:
        orders = orders.selectExpr(
            "id AS order_id",
            "lsn AS order_lsn",
            "status AS order_status",
            "total_cents",
            "customer_id",
            "deleted",
        )
        customers = _lookup_by_ids(
            self._sides.customers, orders.selectExpr("customer_id AS id")
        ).where("NOT deleted")
        customer_columns = [
            "lsn AS customer_lsn",
            "full_name",
            "email",
            "segment",
            "status AS customer_status",
        ]
        customers = customers.selectExpr(
            "id AS customer_id", "true AS customer_found", *customer_columns
        )
        joined = lookup_join(orders, customers, ["customer_id"]).fillna(
            {"customer_found": False}
        )
        return joined.select(*orders.columns, *customers.columns[1:])


def _lookup_by_ids(table: VersionedTable, ids: DataFrame) -> DataFrame:
    """Return the rows matching `ids`, pruning buckets and filtering by id before merging row versions."""
    lookup_keys = SizedDataFrame.of(ids.selectExpr("id", id_bucket()).distinct())
    versions = (
        VersionedTable(table.spark, table.path)
        .read()
        .where(F.col("bucket").isin(distinct_buckets(lookup_keys.rows)))
    )
    return table.fold(lookup_join(versions, lookup_keys, ["id"], "left_semi"))


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
