"""Typed customer and order tables, updated from batches of changes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.documents import integer, text, with_json_fields
from rowtide.functions.times import valid_epoch_or_null
from rowtide.operators.changes import CUSTOMER_FIELDS, get_changes_with_lsn
from rowtide.operators.events import LOG_ORDER
from rowtide.operators.skew import last_per_key
from rowtide.schemas import CUSTOMERS_TOPIC, ORDERS_TOPIC
from rowtide.storage.folders import id_bucket
from rowtide.storage.scratch import materialize
from rowtide.storage.tables import VersionedTable

SALES_TOPICS = [CUSTOMERS_TOPIC, ORDERS_TOPIC]
ORDER_FIELDS = {
    "customer_id": integer("customer_id"),
    "status": text("status"),
    "total_cents": integer("total_cents"),
}


class SalesTables:
    """Customer and order tables. Each row has its `id`, the log position of its latest change, `deleted`,
    `first_ms` (its earliest commit time) and its typed fields. Deletes are soft, so a late event cannot
    restore a deleted row. Files are sorted by id `bucket` to enable data skipping when reading a few ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.customers = VersionedTable(
            spark, f"{folder}/customers", fold=_get_latest_records, sorted_by="bucket"
        )
        self.orders = VersionedTable(
            spark, f"{folder}/orders", fold=_get_latest_records, sorted_by="bucket"
        )

    def load_export(self, customers: DataFrame) -> None:
        """Initialize the customers table from an export if it does not exist yet."""
        if not self.customers.exists():
            null_position = [
                "BIGINT(NULL) AS lsn",
                "INT(NULL) AS partition_no",
                "BIGINT(NULL) AS log_offset",
            ]
            initial_state = [
                *null_position,
                "false AS deleted",
                "BIGINT(NULL) AS first_ms",
            ]
            self.customers.append(
                customers.selectExpr(
                    "id", id_bucket(), *initial_state, *CUSTOMER_FIELDS
                )
            )

    def apply(self, bronze: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of bronze rows with positions. Idempotent per `batch_id`.

        Only the latest image of each row in the batch is parsed. Returns each row's `topic`, `id` and `bucket`.
        """
        state_exprs = [
            "op = 'd' AS deleted",
            f"{valid_epoch_or_null('commit_ms')} AS first_ms",
            "after_json",
        ]
        changes = get_changes_with_lsn(bronze).selectExpr(
            "topic", "id", id_bucket(), *LOG_ORDER, *state_exprs
        )
        latest_changes = materialize(_get_latest_records(changes, "topic"))
        targets = [
            (self.customers, CUSTOMERS_TOPIC, CUSTOMER_FIELDS),
            (self.orders, ORDERS_TOPIC, ORDER_FIELDS),
        ]
        for table, topic, fields in targets:
            if not table.has_batch(batch_id):
                parsed = with_json_fields(
                    latest_changes.where(F.col("topic") == topic),
                    "after_json",
                    **fields,
                )
                table.append(parsed.drop("topic", "after_json"), batch_id=batch_id)
        return latest_changes.select("topic", "id", "bucket")


def _get_latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    return last_per_key(
        rows, [*keys, "id", "bucket"], LOG_ORDER, "min(first_ms) AS first_ms"
    )
