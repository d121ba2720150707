"""Reconstruct the current or point-in-time state of a table from its change events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import (
    JsonField,
    array_length,
    integer,
    quote,
    text,
    with_json_fields,
)
from rowtide.functions.times import epoch_millis, ceil_epoch_millis, valid_epoch_or_null
from rowtide.operators.capture import TABLE_COLUMNS, TableName
from rowtide.operators.changes import (
    CHANGE_ORDER,
    CUSTOMER_FIELDS,
    TIMED_CHANGE_ORDER,
    get_changes,
    get_changes_with_commit_date,
    get_changes_with_commit_time,
)
from rowtide.operators.skew import last_per_key, lookup_join
from rowtide.storage.scratch import materialize_with_metrics


def current_rows(bronze: DataFrame, **fields: JsonField) -> DataFrame:
    """Return `id`, `lsn` and the typed `fields` of every row whose latest change is not a delete.

    Only the latest after images of those rows are parsed.
    """
    current = last_per_key(get_changes(bronze), ["id"], CHANGE_ORDER).where("op <> 'd'")
    return with_json_fields(current, "after_json", **fields).select(
        "id", "lsn", *fields
    )


def current_customers(bronze: DataFrame) -> DataFrame:
    """Return the current customers with typed columns."""
    customers = current_rows(
        bronze,
        **CUSTOMER_FIELDS,
        city=text("address.city"),
        postcode=text("address.postcode"),
        tag_count=array_length("tags"),
        updated_at=integer("updated_at"),
    )
    return customers.withColumn(
        "updated_at",
        F.expr(
            f"timestamp_micros({valid_epoch_or_null('updated_at', units_per_ms=1000)})"
        ),
    )


def rows_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return the state of each row after all changes committed at or before `as_of`."""
    committed = get_changes_with_commit_time(bronze).where(
        f"commit_ms <= {epoch_millis(as_of)}L"
    )
    latest = last_per_key(committed, ["id"], TIMED_CHANGE_ORDER)
    return latest.where("op <> 'd'").select("id", "lsn", "commit_ms", "after_json")


def daily_status_totals(bronze: DataFrame) -> DataFrame:
    """Compute the end-of-day customer count and total balance per status for every day.

    No daily snapshots are built. Each customer's daily change retracts the previous state and adds
    the new one, and the totals are running sums of those deltas. After the first aggregation, a
    window partition has at most one row per day, however many changes the customer has.
    """
    daily = last_per_key(
        get_changes_with_commit_date(bronze), ["id", "day"], TIMED_CHANGE_ORDER
    )
    daily = with_json_fields(
        daily, "after_json", status=text("status"), balance=integer("balance_cents")
    )
    # Use the running maximum rather than the day's own change, since a later day can have a lower LSN.
    latest = "max(struct(lsn, commit_ms, op, status, balance)) OVER (PARTITION BY id ORDER BY day"
    states = daily.selectExpr(
        "unix_date(day) AS day",
        f"{latest} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entering",
        f"{latest} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leaving",
    )
    deltas = (
        states.selectExpr("day", "stack(2, entering, 1, leaving, -1) AS (state, sign)")
        .selectExpr(
            "day",
            "state.status",
            "state.balance",
            "IF(state.op <> 'd', sign, 0) AS sign",
        )
        .groupBy("status", "day")
        .agg(
            F.expr("sum(sign) AS customers"),
            F.expr(
                "sum(sign * CAST(coalesce(balance, 0) AS DECIMAL(20, 0))) AS balance_cents"
            ),
        )
    )
    deltas, metrics = materialize_with_metrics(deltas, last_day="max(day)")
    status_window = "OVER (PARTITION BY status ORDER BY day)"
    running_totals = deltas.selectExpr(
        "status",
        "day",
        f"coalesce(lead(day) {status_window} - 1, {metrics['last_day'] or 0}) AS until",
        f"sum(customers) {status_window} AS customers",
        f"CAST(sum(balance_cents) {status_window} AS DECIMAL(38, 0)) AS balance_cents",
    )
    return running_totals.where("customers > 0").selectExpr(
        "explode(transform(sequence(day, until), day -> date_from_unix_date(day))) AS census_day",
        "status",
        "customers",
        "balance_cents",
    )


def net_changes_per_day(bronze: DataFrame) -> DataFrame:
    """Return one net change per id and commit day, omitting rows created and deleted on the same day."""
    daily = last_per_key(
        get_changes_with_commit_date(bronze).distinct(),
        ["id", "day"],
        TIMED_CHANGE_ORDER,
        "min(struct(lsn, commit_ms, op)).op AS first_op",
        "count(*) AS change_count",
    )
    return daily.where("NOT (first_op = 'c' AND op = 'd')").selectExpr(
        "day AS change_day",
        "id",
        "CASE WHEN op = 'd' THEN 'd' WHEN first_op = 'c' THEN 'c' ELSE 'u' END AS net_op",
        "lsn",
        "IF(op = 'd', NULL, after_json) AS after_json",
        "change_count",
    )


def reconcile(
    bronze: DataFrame,
    export: DataFrame,
    exported_at: datetime,
    fields: Mapping[str, JsonField] = CUSTOMER_FIELDS,
) -> DataFrame:
    """Return the ids whose rows differ between an export and the state replayed from bronze up to `exported_at`."""
    committed = get_changes_with_commit_time(bronze).where(
        f"commit_ms < {ceil_epoch_millis(exported_at)}L"
    )
    latest = with_json_fields(
        last_per_key(committed, ["id"], TIMED_CHANGE_ORDER), "after_json", **fields
    )
    values = f"struct({', '.join(fields)})"
    replica = latest.selectExpr(
        "id", "lsn AS last_lsn", f"IF(op = 'd', NULL, {values}) AS replayed"
    )
    joined = replica.join(
        export.selectExpr("id", f"{values} AS exported"), "id", "full"
    )
    diff_columns = ", ".join(
        f"IF(replayed.{name} <=> exported.{name}, NULL, '{name}')" for name in fields
    )
    return joined.where("NOT (replayed <=> exported)").selectExpr(
        "id",
        """CASE WHEN replayed IS NULL THEN 'missing' WHEN exported IS NULL THEN 'extra'
            ELSE 'different' END AS problem""",
        f"IF(replayed IS NULL OR exported IS NULL, NULL, concat_ws(',', {diff_columns})) AS differing_columns",
        "last_lsn",
    )


def replay_log(
    log: DataFrame, exports: Mapping[TableName, DataFrame], key: str = "id"
) -> DataFrame:
    """Apply the change log to the table exports and return the resulting rows of all tables.

    Tables without an export start empty. `last_lsn` is null for rows with no changes in the log.
    Changes are not applied sequentially: a row exists if the latest operation on its key was an
    upsert and its table was not truncated afterwards.
    """
    key = quote(key)
    delete_sql = f"IF(change_kind IN ('update', 'delete'), old_row.{key}, NULL), NULL"
    upsert_sql = (
        f"IF(change_kind IN ('insert', 'update'), new_row.{key}, NULL), new_row"
    )
    operations = log.selectExpr(
        *TABLE_COLUMNS,
        "lsn AS last_lsn",
        f"stack(2, {delete_sql}, {upsert_sql}) AS (_key, _row)",
    ).where("_key IS NOT NULL")
    for table, export in exports.items():
        exported = export.selectExpr(f"{key} AS _key", "struct(*) AS _row")
        operations = operations.unionByName(
            exported.withColumns(table.as_columns()), allowMissingColumns=True
        )
    latest = last_per_key(
        operations, [*TABLE_COLUMNS, "_key"], ["last_lsn", "_row IS NOT NULL"]
    )
    truncates = log.where("change_kind = 'truncate'").groupBy(*TABLE_COLUMNS)
    truncates = truncates.agg(F.expr("max(lsn) AS _emptied_at"))
    return (
        lookup_join(latest.where("_row IS NOT NULL"), truncates, TABLE_COLUMNS)
        .where("_emptied_at IS NULL OR last_lsn > _emptied_at")
        .select(*TABLE_COLUMNS, "_row.*", "last_lsn")
    )
