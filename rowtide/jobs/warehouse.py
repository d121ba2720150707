"""An incrementally loaded sales warehouse: raw layer, typed tables, data tests and a daily mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import millis_to_date
from rowtide.jobs.sales import SALES_TOPICS, SalesTables
from rowtide.operators.events import parse_records
from rowtide.schemas import POSITION_COLUMNS
from rowtide.sinks.bronze import BronzeSink
from rowtide.storage.folders import BatchFolder
from rowtide.storage.tables import VersionedTable

_CENTS = "sum(CAST(coalesce(total_cents, 0) AS DECIMAL(38, 0)))"


class DataTestError(RuntimeError):
    """Raised when a load fails a data test, which prevents its mart from being published."""


class SalesWarehouse:
    """Warehouse layers stored under one folder. Customers are initialized from `export`; orders start empty."""

    def __init__(self, spark: SparkSession, folder: str, export: DataFrame):
        self._export = export
        self.raw = BronzeSink(
            spark, f"{folder}/bronze", f"{folder}/rejects", ["load_no", "topic"]
        )
        self.tables = SalesTables(spark, folder)
        self.test_results = BatchFolder(spark, f"{folder}/test_results", "load_no")
        self.mart = VersionedTable(spark, f"{folder}/daily_sales")

    def load(self, records: DataFrame, load_no: int) -> None:
        """Refresh all layers from the next load of topic records. Load numbers increase from 0.

        Each layer tracks its last committed load, so rerunning a completed load is a no-op and an interrupted
        one resumes. If a data test fails, raises `DataTestError` and keeps the previous mart.
        """
        self.raw.write(
            parse_records(records),
            load_no,
            [f"{load_no} AS load_no", *POSITION_COLUMNS],
        )
        if self.mart.has_batch(load_no):
            return
        self.tables.load_export(self._export)
        self.tables.apply(
            self.raw.bronze.read([load_no]).where(F.col("topic").isin(SALES_TOPICS)),
            load_no,
        )
        customers, orders = (
            table.read().where("NOT deleted")
            for table in (self.tables.customers, self.tables.orders)
        )

        def validate_mart(mart: DataFrame) -> None:
            results = run_data_tests(customers, orders, mart).selectExpr(
                "*", f"{load_no} AS load_no"
            )
            self.test_results.append(results, load_no)
            if (
                failed := self.test_results.read([load_no])
                .where("NOT passed")
                .collect()
            ):
                raise DataTestError(
                    f"load {load_no} fails {sorted(row.test_name for row in failed)}"
                )

        self.mart.replace(
            daily_sales(customers, orders), check=validate_mart, batch_id=load_no
        )


def daily_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and cents by date of first change, order status, and current segment and country.

    Orders are pre-aggregated to one row per customer, day and status to limit skew in the join.
    """
    order_day = F.expr(f"{millis_to_date('first_ms')} AS order_day")
    per_buyer = orders.groupBy(
        order_day, F.col("status").alias("order_status"), "customer_id"
    ).agg(F.expr("count(*) AS order_count"), F.expr(f"{_CENTS} AS total_cents"))
    enriched = per_buyer.join(
        customers.selectExpr("id AS customer_id", "segment", "country"),
        "customer_id",
        "left",
    )
    return enriched.groupBy("order_day", "order_status", "segment", "country").agg(
        F.expr("sum(order_count) AS order_count"),
        F.expr("count(customer_id) AS buyers"),
        F.expr(f"{_CENTS} AS total_cents"),
    )


def run_data_tests(
    customers: DataFrame, orders: DataFrame, mart: DataFrame
) -> DataFrame:
    """Run not-null, uniqueness and reconciliation tests, returning `test_name`, `deviation` and `passed` for each."""
    results = [
        df.groupBy("id")
        .count()
        .selectExpr(
            "sum(IF(id IS NULL, count, 0)) AS nulls",
            "sum(IF(id IS NULL, 0, count - 1)) AS repeats",
        )
        .selectExpr(
            f"stack(2, '{name}_id_not_null', nulls, '{name}_id_unique', repeats) AS (test_name, deviation)"
        )
        for name, df in (("customers", customers), ("orders", orders))
    ]
    totals = mart.select("order_count", "total_cents").union(
        orders.selectExpr("-count(*)", f"-{_CENTS}")
    )
    differences = totals.selectExpr(
        "CAST(sum(order_count) AS DECIMAL(38, 0)) AS orders", f"{_CENTS} AS cents"
    )
    results.append(
        differences.selectExpr(
            "stack(2, 'mart_has_all_orders', orders, 'mart_has_all_cents', cents)"
        )
    )
    deviations = reduce(lambda left, right: left.union(right), results).fillna(0)
    return deviations.selectExpr("*", "deviation = 0 AS passed")
