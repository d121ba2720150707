"""Read bronze as changes in database log order.

Bronze is append-only and unvalidated: rows may arrive late, be duplicated, or have missing fields.
State is always derived in log sequence number (LSN) order, never by arrival or processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import JsonField, integer, text, with_json_fields
from rowtide.functions.times import millis_to_date, valid_epoch_or_null
from rowtide.operators.events import IS_ROW_CHANGE

# Rows with the same LSN may differ; the remaining columns are deterministic tie-breakers.
CHANGE_ORDER = ["lsn", "op", "after_json"]
TIMED_CHANGE_ORDER = ["lsn", "commit_ms", "op", "after_json"]

# Equivalent sort orders for the output of `project_image_fields`.
NARROW_ORDER = ["lsn", "op", "image_no"]
NARROW_TIMED_ORDER = ["lsn", "commit_ms", "op", "image_no"]

CUSTOMER_FIELDS = {
    "full_name": text("full_name"),
    "email": text("email"),
    "country": text("country"),
    "segment": text("segment"),
    "status": text("status"),
    "balance_cents": integer("balance_cents"),
}


def with_log_position(bronze: DataFrame) -> DataFrame:
    """Add `lsn` and the commit time `commit_ms` from `source_json`, or null where missing."""
    return with_json_fields(
        bronze, "source_json", lsn=integer("lsn"), commit_ms=integer("ts_ms")
    )


def get_changes_with_lsn(bronze: DataFrame) -> DataFrame:
    """Return the snapshot, insert, update and delete rows that have an id and an LSN."""
    return with_log_position(bronze.where(IS_ROW_CHANGE)).where("lsn IS NOT NULL")


def get_changes(bronze: DataFrame) -> DataFrame:
    """Return `id` and the `CHANGE_ORDER` columns for each change, without deduplicating."""
    return get_changes_with_lsn(bronze).select("id", *CHANGE_ORDER)


def get_changes_with_commit_time(bronze: DataFrame) -> DataFrame:
    """Return `id` and the `TIMED_CHANGE_ORDER` columns for changes with a commit time."""
    return (
        get_changes_with_lsn(bronze)
        .where("commit_ms IS NOT NULL")
        .select("id", *TIMED_CHANGE_ORDER)
    )


def get_changes_with_commit_date(bronze: DataFrame) -> DataFrame:
    """Filter `get_changes_with_commit_time` to valid commit times and add the UTC date as `day`."""
    commit_date = millis_to_date(valid_epoch_or_null("commit_ms"))
    return (
        get_changes_with_commit_time(bronze)
        .selectExpr("*", f"{commit_date} AS day")
        .where("day IS NOT NULL")
    )


def get_live_changes(bronze: DataFrame) -> DataFrame:
    """Return inserts, updates and deletes with an LSN and a commit time, excluding snapshot rows."""
    return get_changes_with_lsn(bronze.where("op <> 'r'")).where(
        "commit_ms IS NOT NULL"
    )


def project_image_fields(changes: DataFrame, **fields: JsonField) -> DataFrame:
    """Deduplicate changes and replace the large `after_json` string with the selected `fields`.

    `image_no` preserves the sort order of changes that differ only in `after_json`.
    """
    group_keys = changes.drop("after_json").columns
    grouped = changes.groupBy(*group_keys).agg(
        F.expr("sort_array(collect_set(struct(after_json))).after_json AS images")
    )
    numbered = grouped.selectExpr(
        *group_keys, "posexplode(images) AS (image_no, after_json)"
    )
    return with_json_fields(numbered, "after_json", **fields).drop("after_json")
