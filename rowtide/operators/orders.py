"""Order lifecycles and joins between the orders and customers topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import JsonField, integer, text
from rowtide.functions.times import HOUR_MS, floor_div, valid_epoch_or_null
from rowtide.operators.events import (
    COMMIT_MS,
    LOG_ORDER,
    accepted_events,
    may_have_op,
    row_changes,
)
from rowtide.operators.sequences import Sequences, last_before
from rowtide.operators.skew import first_per_key, last_per_key, lookup_join
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC
from rowtide.storage.scratch import materialize

ORDER_MILESTONES = ("placed", "paid", "shipped", "cancelled")

_ORDER_FIELDS = {
    "customer_id": integer("after.customer_id"),
    "total_cents": integer("after.total_cents"),
}


def _order_changes(records: DataFrame, **fields: JsonField) -> DataFrame:
    events = row_changes(
        records.where(F.col("topic") == ORDERS_TOPIC), **_ORDER_FIELDS, **fields
    )
    return events.selectExpr(
        "id AS order_id", "op", *LOG_ORDER, *_ORDER_FIELDS, *fields
    )


def order_lifecycles(
    records: DataFrame, milestones: Sequence[str] = ORDER_MILESTONES
) -> DataFrame:
    """Return one row per order with its latest values and the time it first reached each milestone.

    Deleted orders retain their last values and are flagged with `is_deleted`.
    """
    events = _order_changes(records, status=text("after.status"), commit_ms=COMMIT_MS)
    log_position = f"struct({', '.join(LOG_ORDER)})"
    committed_at = F.expr(f"timestamp_millis({valid_epoch_or_null('commit_ms')})")
    lifecycles = events.groupBy("order_id").agg(
        F.expr(
            f"max_by(struct(customer_id, total_cents, status), IF(op = 'd', NULL, {log_position})) AS stored"
        ),
        F.expr(f"max_by(op = 'd', {log_position}) AS is_deleted"),
        *(
            F.min(F.when(F.col("status") == name, committed_at)).alias(f"{name}_at")
            for name in milestones
        ),
    )
    return lifecycles.select(
        "order_id", "stored.*", *lifecycles.drop("order_id", "stored").columns
    )


def orders_with_customer_as_of(
    records: DataFrame, exported_customers: DataFrame
) -> DataFrame:
    """Enrich each new order with its customer's segment and status as of just before the order's LSN.

    The as-of join unions orders and customer changes into one sequence per customer, so each order
    matches at most one change. Exported rows sort before all changes.
    """
    inserts = _order_changes(records.where(may_have_op("c"))).where("op = 'c'")
    first_inserts = first_per_key(inserts, ["order_id"], LOG_ORDER)
    orders = first_inserts.select("customer_id", "lsn", "order_id", "total_cents")

    customer_changes = row_changes(
        records.where(F.col("topic") == CUSTOMERS_TOPIC),
        segment=text("after.segment"),
        status=text("after.status"),
    ).select("id", "op", *LOG_ORDER, "segment", "status")
    customer_versions = last_per_key(
        customer_changes, ["id", "lsn"], LOG_ORDER
    ).selectExpr(
        "id AS customer_id",
        "lsn",
        """IF(op = 'd', named_struct('found_in', 'deleted', 'segment', NULL, 'status', NULL),
            struct('log' AS found_in, segment, status)) AS customer""",
    )
    exported = exported_customers.selectExpr(
        "id AS customer_id", "struct('export' AS found_in, segment, status) AS customer"
    )
    combined = orders.unionByName(customer_versions, True).unionByName(exported, True)
    # Orders sort before customer changes at the same LSN, so they match only strictly earlier changes.
    combined = combined.selectExpr("*", "order_id IS NULL AS is_customer")
    return (
        Sequences.of(combined, ["customer_id"], ["lsn", "is_customer", "order_id"])
        .scan(known=last_before("customer"))
        .rows.where("NOT is_customer")
        .selectExpr(
            "order_id",
            "lsn AS order_lsn",
            "customer_id",
            "total_cents",
            "coalesce(known.found_in, 'none') AS found_in",
            "known.segment AS customer_segment",
            "known.status AS customer_status",
        )
    )


def orphan_orders(records: DataFrame, exported_customers: DataFrame) -> DataFrame:
    """Return non-deleted orders whose `customer_id` is null or references an unknown or deleted customer."""
    orders = last_per_key(_order_changes(records), ["order_id"], LOG_ORDER).where(
        "op <> 'd'"
    )
    orders = materialize(orders.select("order_id", *_ORDER_FIELDS))
    customer_changes = row_changes(records.where(F.col("topic") == CUSTOMERS_TOPIC))
    customer_changes = customer_changes.selectExpr(
        "id AS customer_id", "op = 'd' AS deleted", *LOG_ORDER
    )
    exported = exported_customers.selectExpr("id AS customer_id", "false AS deleted")
    customers = last_per_key(
        customer_changes.unionByName(exported, True), ["customer_id"], LOG_ORDER
    )
    return (
        lookup_join(orders, customers.select("customer_id", "deleted"), ["customer_id"])
        .where("deleted IS NULL OR deleted")
        .selectExpr(
            "order_id",
            "customer_id",
            "total_cents",
            """CASE WHEN customer_id IS NULL THEN 'no_customer_id' WHEN deleted THEN 'customer_deleted'
                ELSE 'customer_unknown' END AS problem""",
        )
    )


def customer_activity(records: DataFrame) -> DataFrame:
    """Return status changes and new orders as `customer_id`, `at_ms` and either `new_status` or `order_id`."""
    events = accepted_events(
        records.where(F.col("topic").isin(CUSTOMERS_TOPIC, ORDERS_TOPIC)),
        at_ms=COMMIT_MS,
        old_status=text("before.status"),
        new_status=text("after.status"),
        buyer=integer("after.customer_id"),
    )
    is_order = f"topic = '{ORDERS_TOPIC}'"
    is_activity = f"IF({is_order}, op = 'c' AND buyer IS NOT NULL, op = 'u' AND old_status <> new_status)"
    return events.where(
        f"id IS NOT NULL AND at_ms IS NOT NULL AND {is_activity}"
    ).selectExpr(
        f"IF({is_order}, buyer, id) AS customer_id",
        "at_ms",
        f"IF({is_order}, NULL, new_status) AS new_status",
        f"IF({is_order}, id, NULL) AS order_id",
    )


def orders_after_changes(
    changes: DataFrame, orders: DataFrame, within_ms: int = HOUR_MS
) -> DataFrame:
    """Join each status change to the customer's orders placed up to `within_ms` later.

    Both inputs come from `customer_activity`. The join key is customer and time bucket, so an order is
    compared only with changes in the same or previous bucket. Orders in skewed buckets are salted
    across tasks.
    """
    time_bucket = floor_div("at_ms", within_ms)
    changes = changes.where("order_id IS NULL").selectExpr(
        "customer_id",
        "at_ms AS changed_ms",
        "new_status",
        f"explode(array({time_bucket}, {time_bucket} + 1)) AS slot",
    )
    orders = orders.where("order_id IS NOT NULL").selectExpr(
        "customer_id", "order_id", "at_ms AS ordered_ms", f"{time_bucket} AS slot"
    )
    return (
        lookup_join(orders, changes, ["customer_id", "slot"], "inner")
        .where(f"try_subtract(ordered_ms, changed_ms) BETWEEN 0 AND {within_ms}")
        .select("customer_id", "changed_ms", "new_status", "order_id", "ordered_ms")
    )
