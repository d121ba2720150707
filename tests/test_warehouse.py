"""Warehouse loads are idempotent, and the mart is published only if the data tests pass."""

import pytest

from rowtide.jobs import warehouse
from rowtide.schemas import ORDERS_TOPIC
from tests.builders import (
    CUSTOMERS_SCHEMA,
    RECORDS_SCHEMA,
    bag,
    collect_sorted_column,
    event,
    make_df,
    record,
)


def make_order_load(spark, order_id, total_cents):
    """Build a load with one valid order and one deliberately truncated record."""
    order_event = event(order_id, order_id, "c", customer_id=1, total_cents=total_cents)
    return make_df(
        spark,
        RECORDS_SCHEMA,
        [record(order_id, order_event, topic=ORDERS_TOPIC), record(order_id, b"{")],
    )


def test_load_is_idempotent_and_failed_load_leaves_mart_unchanged(
    spark, tmp_path, monkeypatch
):
    sales = warehouse.SalesWarehouse(
        spark,
        str(tmp_path),
        make_df(spark, CUSTOMERS_SCHEMA, [{"id": 1, "segment": "retail"}]),
    )
    sales.load(make_order_load(spark, 1, 100), 0)
    files_before = set(tmp_path.rglob("*"))
    sales.load(make_order_load(spark, 1, 100), 0)
    assert set(tmp_path.rglob("*")) == files_before

    def build_incomplete_daily_sales(
        customers, orders, original_daily_sales=warehouse.daily_sales
    ):
        return original_daily_sales(customers, orders.where("id = 1"))

    monkeypatch.setattr(warehouse, "daily_sales", build_incomplete_daily_sales)
    with pytest.raises(warehouse.DataTestError):
        sales.load(make_order_load(spark, 2, 50), 1)
    assert set(bag(sales.mart.read(), "segment", "order_count", "total_cents")) == {
        ("retail", 1, 100)
    }
    failed_tests_df = (
        sales.test_results.read()
        .where("NOT passed")
        .select("load_no", "test_name", "deviation")
    )
    assert set(bag(failed_tests_df)) == {
        (1, "mart_has_all_orders", -1),
        (1, "mart_has_all_cents", -50),
    }
    assert sales.mart.version == 1
    assert collect_sorted_column(sales.raw.quarantine.read(), "log_offset") == [1, 2]
