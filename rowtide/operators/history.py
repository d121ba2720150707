"""Row-level change history: versions, field changes, status transitions and recovered values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import (
    with_column_evaluated_once,
    is_object,
    normalize_json_escapes,
    text,
    value_at,
    with_parsed_json,
)
from rowtide.functions.tokens import mask_tokens, mask_marker, unmask_tokens
from rowtide.operators.changes import (
    NARROW_ORDER,
    NARROW_TIMED_ORDER,
    get_changes,
    get_changes_with_lsn,
    get_changes_with_commit_time,
    with_log_position,
    project_image_fields,
)
from rowtide.operators.sequences import Sequences, first_after, last_before, sum_before
from rowtide.operators.skew import first_per_key, split_by_key
from rowtide.schemas import UNAVAILABLE_VALUE


def version_history(
    bronze: DataFrame, tracked_fields: Sequence[str] = ("status", "segment", "country")
) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever a text value in `tracked_fields` changes.

    A delete closes the current version, and a reinsert opens a new one.
    """
    parsed = project_image_fields(
        get_changes_with_commit_time(bronze),
        **{name: text(name) for name in tracked_fields},
    )
    state = f"struct(op = 'd' AS deleted, {', '.join(tracked_fields)})"
    boundaries = (
        Sequences.of(parsed, ["id"], NARROW_TIMED_ORDER)
        .scan(previous=last_before(state))
        .where(f"op = 'd' OR NOT (previous <=> {state})")
        .scan(
            closing=first_after("struct(commit_ms, op)"),
            earlier=sum_before("IF(op = 'd', 0, 1)"),
        )
    )
    return boundaries.rows.where("op <> 'd'").selectExpr(
        "id",
        "earlier + 1 AS version_no",
        *tracked_fields,
        "commit_ms AS valid_from_ms",
        "closing.commit_ms AS valid_to_ms",
        "CASE WHEN closing.op = 'd' THEN 'delete' WHEN closing.op <> 'd' THEN 'change' END AS closed_by",
    )


def status_transitions(bronze: DataFrame) -> DataFrame:
    """Count transitions between each pair of statuses, with the mean time spent in the previous status."""
    parsed = project_image_fields(
        get_changes_with_commit_time(bronze), status=text("status")
    )
    states = parsed.selectExpr(
        "id",
        *NARROW_TIMED_ORDER,
        "IF(op = 'd', '(deleted)', coalesce(status, '(none)')) AS to_state",
    )
    transitions = (
        Sequences.of(states, ["id"], NARROW_TIMED_ORDER)
        .scan(from_state=last_before("to_state"))
        .where("NOT (from_state <=> to_state)")
        .scan(since_ms=last_before("commit_ms"))
        .rows.where("from_state IS NOT NULL")
    )
    total_duration = "sum(CAST(commit_ms AS DECIMAL(20, 0)) - since_ms)"
    return transitions.groupBy("from_state", "to_state").agg(
        F.expr("count(*) AS transitions"),
        F.expr("count(DISTINCT id) AS customers"),
        F.expr(f"CAST({total_duration} AS DOUBLE) / count(*) AS mean_stay_ms"),
    )


def field_changes(bronze: DataFrame) -> DataFrame:
    """Return one row per changed top-level field in each update, for images with any schema.

    Strings are returned unquoted and other values as compact JSON. Fields that are missing from
    either image or unavailable in the log cannot be compared and are skipped.
    """
    updates = with_log_position(
        bronze.where("op = 'u' AND id IS NOT NULL AND before_json <> after_json")
    )
    updates = updates.where("lsn IS NOT NULL").select(
        "id", "lsn", "before_json", "after_json"
    )
    return edited_fields(updates.distinct(), "id", "lsn")


def edited_fields(updates: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `passthrough_columns` with `field_name`, `old_value` and `new_value`; see `field_changes`."""
    for image in ("before", "after"):
        updates = with_parsed_json(updates, f"{image}_json", f"{image}_document")
        updates = with_column_evaluated_once(
            updates, f"{image}_mark", mask_marker(f"{image}_json")
        )
        field_map = f"from_json({mask_tokens(f'{image}_json', f'{image}_mark')}, 'MAP<STRING, STRING>')"
        updates = with_column_evaluated_once(
            updates.where(is_object(f"{image}_document")), f"{image}_members", field_map
        )
    # Reverse the arrays so a duplicate key resolves to its last occurrence.
    field_arrays = updates.selectExpr(
        *passthrough_columns,
        "before_document",
        "after_document",
        "before_mark",
        "after_mark",
        *(
            f"reverse(map_{part}({image}_members)) AS {image}_{part}"
            for image in ("before", "after")
            for part in ("keys", "values")
        ),
    )
    exploded = field_arrays.selectExpr(
        "*", "explode(array_intersect(before_keys, after_keys)) AS field_name"
    )
    raw_changes = exploded.selectExpr(
        *passthrough_columns,
        "field_name",
        "before_document",
        "after_document",
        *(f"{_field_value(image)} AS {image}_value" for image in ("before", "after")),
    ).where("NOT (before_value <=> after_value)")
    return raw_changes.selectExpr(
        *passthrough_columns,
        "field_name",
        f"{_field_text('before')} AS old_value",
        f"{_field_text('after')} AS new_value",
    ).where(
        f"""NOT (old_value <=> new_value
            OR old_value <=> '{UNAVAILABLE_VALUE}' OR new_value <=> '{UNAVAILABLE_VALUE}')"""
    )


def _field_value(image: str) -> str:
    return unmask_tokens(
        f"{image}_values[array_position({image}_keys, field_name) - 1]", f"{image}_mark"
    )


def _field_text(image: str) -> str:
    """Build SQL to normalize escapes in nested JSON only; in string values they are literal characters."""
    field_map = value_at(f"{image}_document", data_type="MAP<STRING, VARIANT>")
    value = f"{image}_value"
    has_nested_escapes = rf"contains({value}, r'\u') AND schema_of_variant({field_map}[field_name]) <> 'STRING'"
    return f"IF({has_nested_escapes}, {normalize_json_escapes(value)}, {value})"


def fill_unavailable(bronze: DataFrame, field: str = "notes") -> DataFrame:
    """Return changes whose `field` is the unavailable-value placeholder, with the value forward-filled.

    Values are never filled across a delete. `resolved` is false if there is no earlier value to use.
    """
    parsed = project_image_fields(get_changes(bronze), content=text(field))
    is_unavailable = f"op <> 'd' AND content <=> '{UNAVAILABLE_VALUE}'"
    unavailable = (
        Sequences.of(parsed, ["id"], NARROW_ORDER)
        .scan(
            found=last_before(
                f"IF({is_unavailable}, NULL, struct(op <> 'd' AS alive, content, lsn))"
            )
        )
        .rows.where(is_unavailable)
    )
    return first_per_key(unavailable, ["id", "lsn"], NARROW_ORDER).selectExpr(
        "id",
        "lsn",
        "coalesce(found.alive, false) AS resolved",
        f"IF(found.alive, found.content, NULL) AS {field}",
        "IF(found.alive, found.lsn, NULL) AS source_lsn",
    )


def recover_deleted_rows(bronze: DataFrame) -> DataFrame:
    """Recover each deleted row from its delete event if that has non-key fields, otherwise from
    the latest preceding image. `came_back` indicates whether the id was later reused.
    """
    changes = get_changes_with_lsn(bronze).selectExpr(
        "id",
        "lsn",
        "op",
        "after_json",
        "IF(op = 'd', before_json, NULL) AS deleted_json",
    )
    field_map = value_at("deleted", data_type="MAP<STRING, VARIANT>")
    has_non_key_fields = f"size(array_remove(map_keys({field_map}), 'id')) > 0"
    changes_by_lsn = (
        with_parsed_json(changes, "deleted_json", "deleted")
        .groupBy("id", "lsn")
        .agg(
            F.expr("bool_or(op = 'd') AS deletes"),
            F.expr("bool_or(op <> 'd') AS stores"),
            F.expr(f"max(IF({has_non_key_fields}, deleted_json, NULL)) AS event_json"),
            F.expr("max(IF(op <> 'd', after_json, NULL)) AS stored_json"),
        )
    )
    scanned = Sequences.of(changes_by_lsn, ["id"], ["lsn"]).scan(
        history_json=last_before("stored_json"),
        returned=first_after("IF(stores, true, NULL)"),
    )
    return scanned.rows.where("deletes").selectExpr(
        "id",
        "lsn AS delete_lsn",
        "coalesce(event_json, history_json) AS row_json",
        """CASE WHEN event_json IS NOT NULL THEN 'event' WHEN history_json IS NOT NULL THEN 'history'
            ELSE 'none' END AS recovered_from""",
        "returned IS NOT NULL AS came_back",
    )


def build_lsn_ranges(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by `id` and `lsn`, and add the id's next LSN as `to_lsn`.

    Entries have `id`, `lsn`, `op`, `after_json`, `origin` and `rank`; the duplicate with the lowest rank is kept.
    """
    deduplicated = first_per_key(
        entries, ["id", "lsn"], ["rank", "op", "after_json IS NULL", "after_json"]
    )
    return (
        Sequences.of(deduplicated, ["id"], ["lsn"]).scan(to_lsn=first_after("lsn")).rows
    )


def extend_ranges(history: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Merge `new_entries` into `history`, rerunning `build_lsn_ranges` only for the affected ids."""
    affected, unaffected = split_by_key(history, new_entries, "id")
    return unaffected.unionByName(
        build_lsn_ranges(affected.select(*new_entries.columns).unionByName(new_entries))
    )
