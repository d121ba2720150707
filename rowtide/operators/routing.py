"""Table include-list filtering and topic routing for captured changes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import quote
from rowtide.operators.capture import TABLE_COLUMNS
from rowtide.operators.skew import lookup_join

QUALIFIED_TABLE = "concat(schema_name, '.', table_name)"


def include_tables(
    changes: DataFrame, db_name: str, tables: Iterable[str]
) -> DataFrame:
    """Filter changes to the given `schema.table` names in one database. Matching is case-sensitive.

    Schema and table names are also filtered separately, since only those predicates are pushed down to the scan.
    """
    parts = [
        (name[:i], name[i + 1 :])
        for name in tables
        for i, char in enumerate(name)
        if char == "."
    ]
    return changes.where(
        (F.col("db_name") == db_name)
        & F.col("schema_name").isin([schema for schema, _ in parts])
        & F.col("table_name").isin([table for _, table in parts])
        & F.expr(QUALIFIED_TABLE).isin([".".join(name) for name in parts])
    )


def route_topics(changes: DataFrame, prefix: str | None = None) -> DataFrame:
    """Add a `topic` column of the form `prefix.schema.table`. The prefix defaults to the database name."""
    prefix_col = F.col("db_name") if prefix is None else F.lit(prefix)
    return changes.withColumn(
        "topic", F.concat_ws(".", prefix_col, "schema_name", "table_name")
    )


def included_tables(connectors: DataFrame) -> DataFrame:
    """Explode each connector's include list into one row per distinct entry (`qualified_table`)."""
    entries = "transform(split(table_include_list, ','), entry -> trim(entry))"
    return connectors.selectExpr(
        "connector",
        "db_name",
        "topic_prefix",
        f"explode(array_remove(array_distinct({entries}), '')) AS qualified_table",
    )


def route_by_connector(
    log: DataFrame, connectors: DataFrame, key: str = "id"
) -> DataFrame:
    """Return one row per connector and log entry matching its include list, with the destination topic."""
    entries = log.selectExpr(
        "lsn",
        "db_name",
        f"{QUALIFIED_TABLE} AS qualified_table",
        "change_kind",
        f"coalesce(new_row.{quote(key)}, old_row.{quote(key)}) AS id",
    ).distinct()
    routed = lookup_join(
        entries, included_tables(connectors), ["db_name", "qualified_table"], "inner"
    )
    return routed.selectExpr(
        "connector",
        "lsn",
        "concat(topic_prefix, '.', qualified_table) AS topic",
        "change_kind",
        "id",
    )


def capture_coverage(log: DataFrame, connectors: DataFrame) -> DataFrame:
    """Count the capturing connectors and destination topics for each table in the log, and add a `finding`.

    A connector reports no error for a table missing from its include list, so `not_captured` and
    `wrong_case` (an entry differs only in case) indicate silent data loss. `published_twice` means
    that connectors sharing a prefix write the same changes to the same topic.
    """
    change_counts = log.groupBy(*TABLE_COLUMNS).agg(
        F.expr("count(DISTINCT lsn) AS change_count")
    )
    included = included_tables(connectors).groupBy("db_name", "qualified_table")
    included = included.agg(
        F.expr("count(*) AS connectors"),
        F.expr("count(DISTINCT topic_prefix) AS topics"),
    )
    joined = change_counts.withColumn("folded", F.lower(F.expr(QUALIFIED_TABLE))).join(
        included.withColumn("folded", F.lower("qualified_table")),
        ["db_name", "folded"],
        "left",
    )
    exact_match = f"qualified_table = {QUALIFIED_TABLE}"
    coverage = joined.groupBy(*TABLE_COLUMNS, "change_count").agg(
        F.expr(f"sum(IF({exact_match}, connectors, 0)) AS connector_count"),
        F.expr(f"sum(IF({exact_match}, topics, 0)) AS topic_count"),
        F.expr(f"sum(IF(NOT {exact_match}, connectors, 0)) AS miscased_entries"),
    )
    return coverage.selectExpr(
        "*",
        """CASE WHEN connector_count > topic_count THEN 'published_twice'
            WHEN connector_count > 0 THEN 'captured'
            WHEN miscased_entries > 0 THEN 'wrong_case' ELSE 'not_captured' END AS finding""",
    )
