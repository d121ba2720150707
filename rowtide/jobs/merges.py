"""Idempotently merge batches of change events into stored tables.

Tables are partitioned into id-range buckets, and each batch reads and rewrites only the buckets it affects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.documents import JsonField
from rowtide.operators.changes import CUSTOMER_FIELDS, get_changes
from rowtide.operators.events import LOG_ORDER, row_changes
from rowtide.operators.history import extend_ranges, build_lsn_ranges
from rowtide.operators.skew import last_per_key, split_by_key
from rowtide.storage.folders import id_bucket
from rowtide.storage.scratch import materialize_with_metrics
from rowtide.storage.tables import VersionedTable


class MergedTable:
    """A table initialized from an export and maintained by CDC upserts and deletes (last write wins).

    Each row stores the log position of its latest change, and deletes are soft, so batches may
    overlap and arrive out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Mapping[str, JsonField] = CUSTOMER_FIELDS,
    ):
        self._fields = fields
        self._table = VersionedTable(spark, folder)

    def load_export(self, export: DataFrame) -> None:
        """Initialize the table from an export if it does not exist yet."""
        if not self._table.exists():
            null_position = [
                "BIGINT(NULL) AS lsn",
                "INT(NULL) AS partition_no",
                "BIGINT(NULL) AS log_offset",
            ]
            flags = ["false AS deleted", "true AS exported"]
            df = export.selectExpr(
                "id", *self._fields, *null_position, *flags, id_bucket()
            )
            self._table.replace_partitions(df, "bucket")

    def merge(self, records: DataFrame) -> None:
        """Apply the change events in the topic records. Rows with no matching event are unchanged."""
        after_fields = {
            name: field._replace(path=f"after.{field.path}")
            for name, field in self._fields.items()
        }
        events = row_changes(records, **after_fields).selectExpr(
            "id", *self._fields, *LOG_ORDER, "op = 'd' AS deleted", "false AS exported"
        )
        existing, batch = _read_affected_buckets(
            self._table, last_per_key(events, ["id"], LOG_ORDER)
        )
        matched, unmatched = split_by_key(existing, batch, "id")
        merged = last_per_key(
            matched.unionByName(batch),
            ["id"],
            LOG_ORDER,
            "bool_or(exported) AS exported",
        )
        self._table.replace_partitions(unmatched.unionByName(merged), "bucket")

    def read(self) -> DataFrame:
        """Return the non-deleted rows. `merge_action` gives each row's status relative to the export."""
        action = "CASE WHEN lsn IS NULL THEN 'kept' WHEN exported THEN 'updated' ELSE 'inserted' END"
        df = self._table.read().where("NOT deleted")
        return df.selectExpr("id", *self._fields, "lsn", f"{action} AS merge_action")


class VersionedHistory:
    """SCD Type 2 history: every version of every row, with the LSN range in which it was current.

    A late-arriving event splits the version whose range contains it. If bronze and a topic both
    have an event at the same LSN, bronze takes precedence.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder)

    def merge_bronze(self, bronze: DataFrame) -> None:
        self._merge(
            get_changes(bronze).selectExpr("*", "'bronze' AS origin", "0 AS rank")
        )

    def merge_topic(self, records: DataFrame) -> None:
        changes = row_changes(records).select("id", "lsn", "op", "after_json")
        self._merge(changes.selectExpr("*", "'topic' AS origin", "1 AS rank"))

    def read(self) -> DataFrame:
        versions = self._table.read().where("op <> 'd'")
        return versions.selectExpr(
            "id",
            "lsn AS from_lsn",
            "to_lsn",
            "to_lsn IS NULL AS is_current",
            "after_json",
            "origin",
        )

    def _merge(self, batch: DataFrame) -> None:
        if self._table.exists():
            versions = extend_ranges(*_read_affected_buckets(self._table, batch))
        else:
            versions = build_lsn_ranges(batch.selectExpr("*", id_bucket()))
        self._table.replace_partitions(versions, "bucket")


def _read_affected_buckets(
    table: VersionedTable, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing rows in the buckets a batch affects, and the batch with a `bucket` column added."""
    batch, metrics = materialize_with_metrics(
        batch.selectExpr("*", id_bucket()), buckets="collect_set(bucket)"
    )
    return (
        table.read(or_empty_like=batch).where(F.col("bucket").isin(metrics["buckets"])),
        batch,
    )
