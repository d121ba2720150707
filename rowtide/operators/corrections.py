"""Generate corrective changes: normalized changelogs, rollbacks and repairs for replica drift."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import (
    normalize_json_escapes,
    quote,
    value_at,
    with_parsed_json,
)
from rowtide.functions.times import epoch_millis, timestamp_literal
from rowtide.operators.capture import TableName, changes_to_bronze
from rowtide.operators.changes import (
    CHANGE_ORDER,
    TIMED_CHANGE_ORDER,
    get_changes,
    get_changes_with_commit_time,
)
from rowtide.operators.sequences import Sequences, last_before
from rowtide.operators.skew import last_per_key, lookup_join
from rowtide.operators.state import reconcile
from rowtide.schemas import UNAVAILABLE_VALUE
from rowtide.storage.scratch import materialize


def normalize_changes(bronze: DataFrame, long_field: str = "notes") -> DataFrame:
    """Build a changelog that consumers can apply directly: retract `before_json`, then add `after_json`.

    Bronze contains duplicates, gaps, key-only before images and placeholders for `long_field`. Each
    image is forward-filled from the row's earlier images, but never across a delete. Each change is
    then recomputed against the previous state, and no-op changes are dropped. `complete` is false
    where an image could not be fully reconstructed from history.
    """
    updates = _with_row_updates(
        last_per_key(get_changes(bronze), ["id", "lsn"], CHANGE_ORDER), long_field
    ).drop("after_json")
    state_expr = _state(
        "op",
        "coalesce(image, last_image).json",
        "coalesce(content, last_content).json",
        long_field,
    )
    states = (
        Sequences.of(updates, ["id"], ["lsn"])
        .scan(last_image=last_before("image"), last_content=last_before("content"))
        .scan(old=last_before(state_expr))
        .rows.selectExpr("id", "lsn", "old", f"{state_expr} AS new")
    )
    before_complete, after_complete = (
        _is_complete_image(image, long_field) for image in ("before_json", "after_json")
    )
    is_complete = f"(op = 'c' OR {before_complete}) AND (op = 'd' OR {after_complete})"
    return _transitions(states, "id", "lsn").selectExpr(
        "*", f"{is_complete} AS complete"
    )


def rollback_changes(
    bronze: DataFrame, as_of: datetime, long_field: str = "notes"
) -> DataFrame:
    """Return one compensating change for each row that differs from its state at `as_of`.

    Both states are forward-filled as in `normalize_changes` before they are compared. A change is not
    `restorable`, and must not be applied, if its image is unknown or still contains the placeholder.
    """
    order_by = ", ".join(TIMED_CHANGE_ORDER)

    def build_state(condition: str) -> str:
        def last_non_null(column: str) -> str:
            return f"max_by({column}, IF({condition} AND {column} IS NOT NULL, struct({order_by}), NULL))"

        return _state(
            last_non_null("op"),
            f"{last_non_null('image')}.json",
            f"{last_non_null('content')}.json",
            long_field,
        )

    states = _with_row_updates(
        get_changes_with_commit_time(bronze), long_field
    ).groupBy("id")
    states = states.agg(
        F.expr(f"{build_state('true')} AS old"),
        F.expr(f"{build_state(f'commit_ms <= {epoch_millis(as_of)}L')} AS new"),
    )
    return _transitions(states, "id").selectExpr(
        "*", f"op = 'd' OR {_is_complete_image('after_json', long_field)} AS restorable"
    )


def repair_events(
    bronze: DataFrame, export: DataFrame, table: TableName, exported_at: datetime
) -> DataFrame:
    """Generate rows to append to bronze so that its replayed state matches an export.

    Each repair is timestamped one millisecond before the export and uses the LSN just after the stale
    change it overrides. If a real change already has that LSN, it reuses the stale change's LSN. The
    repair therefore sorts strictly before any later real change, which always takes precedence.
    """
    drifted = materialize(reconcile(bronze, export, exported_at))
    next_lsns = lookup_join(
        get_changes(bronze).select("id", "lsn"),
        drifted.select("id", "last_lsn"),
        ["id"],
        "inner",
    )
    next_lsns = (
        next_lsns.where("last_lsn IS NULL OR lsn > last_lsn")
        .groupBy("id")
        .agg(F.expr("min(lsn) AS next_lsn"))
    )
    drifted = drifted.join(next_lsns, "id", "left").join(export, "id", "left")
    row_struct = f"struct({', '.join(map(quote, export.columns))})"
    repairs = drifted.selectExpr(
        "least(coalesce(try_add(last_lsn, 1), last_lsn, 0), try_subtract(next_lsn, 1)) AS lsn",
        f"{timestamp_literal(exported_at - timedelta(milliseconds=1))} AS commit_ts",
        "CASE problem WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op",
        f"IF(problem = 'extra', {row_struct}, NULL) AS before",
        f"IF(problem = 'extra', NULL, {row_struct}) AS after",
    )
    return changes_to_bronze(repairs.withColumns(table.as_columns()))


def _with_row_updates(changes: DataFrame, long_field: str) -> DataFrame:
    """Add each change's after image as `image` and its `long_field` value as `content`.

    Each is a struct with a `json` field, or null if the change does not provide the value. Deletes
    reset both by setting `json` to null.
    """
    has_fields = f"size({value_at('document', data_type='MAP<STRING, VARIANT>')}) > 0"
    parsed = with_parsed_json(changes, "after_json", "document").selectExpr(
        *changes.columns,
        f"{has_fields} AS has_members",
        f"to_json({value_at('document', long_field)}) AS member",
    )

    def build_update(has_value: str, json_expr: str) -> str:
        return f"CASE WHEN op = 'd' OR {has_value} THEN struct(IF(op = 'd', NULL, {json_expr}) AS json) END"

    is_available = f"""member <> '"{UNAVAILABLE_VALUE}"'"""
    return parsed.selectExpr(
        *changes.columns,
        f"{build_update('has_members', 'after_json')} AS image",
        f"{build_update(is_available, normalize_json_escapes('member'))} AS content",
    )


def _placeholder(long_field: str) -> str:
    return f"""'"{long_field}":"{UNAVAILABLE_VALUE}"'"""


def _state(op: str, image: str, field_value: str, long_field: str) -> str:
    filled_image = f"""replace({image}, {_placeholder(long_field)}, concat('"{long_field}":', {field_value}))"""
    return f"struct({op} AS op, coalesce({filled_image}, {image}) AS after_json)"


def _is_complete_image(image: str, long_field: str) -> str:
    return f"coalesce(NOT contains({image}, {_placeholder(long_field)}), false)"


def _transitions(states: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the change from the `old` state to the `new` state for rows where they differ.

    A state is a struct with `op` and `after_json`. A null state or a delete means the row does not exist.
    """
    existed, exists = (
        f"coalesce({state}.op <> 'd', false)" for state in ("old", "new")
    )
    has_changed = (
        f"{existed} <> {exists} OR ({exists} AND NOT old.after_json <=> new.after_json)"
    )
    return states.where(has_changed).selectExpr(
        *passthrough_columns,
        f"CASE WHEN NOT {exists} THEN 'd' WHEN {existed} THEN 'u' ELSE 'c' END AS op",
        f"IF({existed}, old.after_json, NULL) AS before_json",
        f"IF({exists}, new.after_json, NULL) AS after_json",
    )
