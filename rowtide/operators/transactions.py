"""Reconstruct transactions from the row changes in a database log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.capture import OP_CODES, TABLE_COLUMNS
from rowtide.operators.graphs import connected_components
from rowtide.operators.sequences import Sequences, sum_before
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize


def _explode_affected_rows(log: DataFrame) -> DataFrame:
    """Deduplicate log entries and emit one row per affected id, or one with a null `id` if there is none."""
    entries = log.selectExpr(
        "lsn",
        "tx_id",
        "commit_ts",
        *TABLE_COLUMNS,
        "change_kind",
        "old_row.id AS old_id",
        "new_row.id AS new_id",
    ).distinct()
    return entries.selectExpr(
        "*",
        "posexplode(IF(old_id <> new_id, array(old_id, new_id), array(coalesce(new_id, old_id)))) AS (place, id)",
    )


def transaction_summary(log: DataFrame) -> DataFrame:
    """Summarize each transaction's LSN range, change counts by kind, and affected tables and rows.

    Aggregating by row, then table, then transaction gives both distinct counts without duplicating
    input rows, and distributes a bulk transaction across tasks.
    """
    count_conditions = {"change_count": "true"} | {
        f"{kind}s": f"change_kind = '{kind}'" for kind in OP_CODES
    }
    agg_exprs = [
        "min(first_lsn) AS first_lsn",
        "max(last_lsn) AS last_lsn",
        "max(commit_ts) AS commit_ts",
        *(f"sum({name}) AS {name}" for name in count_conditions),
    ]
    changes = _explode_affected_rows(log).selectExpr(
        "tx_id",
        *TABLE_COLUMNS,
        "id",
        "lsn AS first_lsn",
        "lsn AS last_lsn",
        "commit_ts",
        *(
            f"IF(place = 0 AND {condition}, 1, 0) AS {name}"
            for name, condition in count_conditions.items()
        ),
    )
    per_row = changes.groupBy("tx_id", *TABLE_COLUMNS, "id").agg(
        *map(F.expr, agg_exprs)
    )
    per_table = per_row.groupBy("tx_id", *TABLE_COLUMNS).agg(
        *map(F.expr, [*agg_exprs, "count(id) AS ids"])
    )
    return per_table.groupBy("tx_id").agg(
        *map(
            F.expr, [*agg_exprs, "count(*) AS table_count", "sum(ids) AS rows_touched"]
        )
    )


def replay_groups(log: DataFrame) -> DataFrame:
    """Group transactions so that different groups share no row and can be applied in parallel.

    A truncate conflicts with every transaction that changes its table. Transactions that share a row or
    a truncated table link to their lowest `tx_id`, so a hot key yields a star graph instead of all pairs.
    """
    affected_rows = materialize(
        _explode_affected_rows(log).select(
            "tx_id", "lsn", *TABLE_COLUMNS, "id", "change_kind"
        )
    )
    truncates_by_table = affected_rows.where("change_kind = 'truncate'").groupBy(
        *TABLE_COLUMNS
    )
    with_truncate_tx = lookup_join(
        affected_rows, truncates_by_table.agg(F.expr("min(tx_id) AS b")), TABLE_COLUMNS
    )
    table_edges = with_truncate_tx.where("b IS NOT NULL").selectExpr("tx_id AS a", "b")

    row_key = [*TABLE_COLUMNS, "id"]
    row_changes = with_truncate_tx.where("b IS NULL AND id IS NOT NULL").select(
        "tx_id", *row_key
    )
    tx_id_bounds = row_changes.groupBy(*row_key).agg(
        F.expr("min(tx_id) AS b"), F.expr("max(tx_id) AS other")
    )
    row_edges = lookup_join(
        row_changes, tx_id_bounds.where("b <> other").drop("other"), row_key, "inner"
    )

    transactions = affected_rows.groupBy(F.col("tx_id").alias("node")).agg(
        F.expr("max(lsn) AS last_lsn")
    )
    groups = connected_components(
        transactions, table_edges.union(row_edges.selectExpr("tx_id AS a", "b"))
    )
    ordered = Sequences.of(groups, ["group_id"], ["last_lsn"]).scan(
        earlier=sum_before("1")
    )
    return ordered.rows.selectExpr(
        "node AS tx_id", "group_id", "group_size", "earlier + 1 AS replay_position"
    )
