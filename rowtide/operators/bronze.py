"""Bronze maintenance: deduplication, retention, gap detection, erasure and sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import quote
from rowtide.functions.times import ceil_epoch_millis, format_hour, valid_epoch_or_null
from rowtide.operators.changes import get_changes_with_lsn, with_log_position
from rowtide.operators.events import (
    IS_ROW_CHANGE,
    LSN,
    TIMESTAMP_FIELDS,
    accepted_events,
)
from rowtide.operators.skew import SizedDataFrame, first_per_key, lookup_join
from rowtide.schemas import BRONZE_COLUMNS

IS_ALL_NULL = " AND ".join(f"{name} IS NULL" for name in BRONZE_COLUMNS)

_SAMPLE_RESOLUTION = 2**32


def with_hour_folder(bronze: DataFrame) -> DataFrame:
    """Add the UTC processing hour as `2025-03-04-07`, or `unknown` if the timestamp is missing or invalid."""
    return bronze.selectExpr(
        "*",
        f"coalesce({format_hour(valid_epoch_or_null('ts_ms'))}, 'unknown') AS hour_folder",
    )


def list_hour_folders(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("hour_folder").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT id) AS distinct_ids"),
        F.expr("min(ts_ms) AS min_ts_ms"),
        F.expr("max(ts_ms) AS max_ts_ms"),
    )


def drop_resent(bronze: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest processed row and a count of `copies`. Drop all-null rows.

    A redelivered event gets new processing timestamps, so these are part of the deduplication key
    only for events without an `lsn`.
    """
    rows = with_log_position(bronze.where(f"NOT ({IS_ALL_NULL})")).selectExpr(
        *BRONZE_COLUMNS,
        f"IF(lsn IS NULL, struct({', '.join(TIMESTAMP_FIELDS)}), NULL) AS _handled",
    )
    dedup_keys = ["id", "source_json", "op", "after_json", "before_json", "_handled"]
    nulls_last = [
        sort_key for name in TIMESTAMP_FIELDS for sort_key in (f"{name} IS NULL", name)
    ]
    return first_per_key(rows, dedup_keys, nulls_last, "count(*) AS copies").drop(
        "_handled"
    )


def trim_history(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop changes committed before `cutoff`, except the latest of them per id (`is_baseline`).

    Baseline deletes are also retained; otherwise a late-arriving older event could recreate the row.
    """
    is_expired = f"{IS_ROW_CHANGE} AND commit_ms < {ceil_epoch_millis(cutoff)}L"
    rows = with_log_position(bronze).selectExpr(
        *BRONZE_COLUMNS, f"IF({is_expired}, lsn, NULL) AS _old_lsn"
    )
    baselines = (
        rows.where("_old_lsn IS NOT NULL")
        .groupBy("id")
        .agg(F.expr("max(_old_lsn) AS _kept"))
    )
    return (
        lookup_join(rows, baselines, ["id"], keys_from=bronze)
        .where("_old_lsn IS NULL OR _old_lsn = _kept")
        .selectExpr(*BRONZE_COLUMNS, "_old_lsn IS NOT NULL AS is_baseline")
    )


def find_missing_events(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Return topic events whose (`id`, `lsn`) is missing from bronze, using the first record of each."""
    events = accepted_events(records, lsn=LSN).where(
        "id IS NOT NULL AND lsn IS NOT NULL"
    )
    columns = ["lsn", "partition_no", "log_offset", *BRONZE_COLUMNS]
    candidates = first_per_key(
        events.select(*columns), ["id", "lsn"], ["partition_no", "log_offset"]
    )
    existing_keys = (
        with_log_position(bronze.where("id IS NOT NULL")).select("id", "lsn").distinct()
    )
    return candidates.join(existing_keys, ["id", "lsn"], "left_anti").select(*columns)


def find_deleted_ids(bronze: DataFrame) -> DataFrame:
    """Return the ids that have a delete at their highest LSN."""
    is_deleted = F.expr("max(struct(lsn, op = 'd' AS deleted)).deleted AS deleted")
    return (
        get_changes_with_lsn(bronze)
        .groupBy("id")
        .agg(is_deleted)
        .where("deleted")
        .select("id")
    )


def erase_images(bronze: DataFrame, ids: SizedDataFrame) -> DataFrame:
    """Redact the images of the given ids to just the key, and flag their rows as `erased`.

    `changed` marks rows that differ from the input. `erased` flags from earlier runs are preserved.
    """
    erase_flags = SizedDataFrame(
        ids.rows.selectExpr("id", "true AS _erase"), ids.count, ids.size
    )
    was_erased = "coalesce(erased, false)" if "erased" in bronze.columns else "false"
    image_exprs = {
        name: f"IF(_erase AND {name} IS NOT NULL, to_json(struct(id)), {name})"
        for name in ("before_json", "after_json")
    }
    is_redacted = " AND ".join(
        f"{name} <=> {expr}" for name, expr in image_exprs.items()
    )
    return lookup_join(bronze, erase_flags, ["id"]).selectExpr(
        *(
            f"{image_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in bronze.drop("erased").columns
        ),
        f"_erase IS NOT NULL OR {was_erased} AS erased",
        f"_erase IS NOT NULL AND NOT ({was_erased} AND {is_redacted}) AS changed",
    )


def sample_by_id(bronze: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all rows for approximately `share` of the ids. Sampling depends only on the id and seed."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    hash_bucket = f"pmod(xxhash64({seed}L, id), {_SAMPLE_RESOLUTION}L)"
    return bronze.where(
        f"id IS NOT NULL AND {hash_bucket} < {int(share * _SAMPLE_RESOLUTION)}L"
    )
