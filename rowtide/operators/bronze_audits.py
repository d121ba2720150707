"""Data quality checks for bronze, which is ingested without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import (
    with_column_evaluated_once,
    integer,
    json_type,
    value_at,
    with_parsed_json,
    with_json_fields,
)
from rowtide.functions.times import floor_div
from rowtide.operators.bronze import IS_ALL_NULL
from rowtide.operators.changes import get_changes_with_lsn, with_log_position
from rowtide.operators.sequences import Sequences, last_before
from rowtide.operators.skew import last_per_key
from rowtide.schemas import BRONZE_COLUMNS
from rowtide.storage.scratch import materialize_with_metrics

# The condition under which a row fails each test. A null condition passes.
ROW_TESTS = {
    "all_null": IS_ALL_NULL,
    "null_id": "id IS NULL",
    "unknown_op": "op IS NULL OR op NOT IN ('r', 'c', 'u', 'd')",
    "missing_image": "(op IN ('r', 'c', 'u') AND after_json IS NULL) OR (op = 'd' AND before_json IS NULL)",
    "missing_lsn": "lsn IS NULL",
    "times_disagree": f"{floor_div('ts_us', 1000)} <> ts_ms OR {floor_div('ts_ns', 1000)} <> ts_us",
    "negative_lag": "ts_ms < commit_ms",
}
DUPLICATE_ROW_TEST = "repeated_row"


def find_failing_rows(bronze: DataFrame) -> DataFrame:
    """Return each distinct row once per failed test, with the number of failing copies in `failed_rows`."""
    distinct_rows = with_log_position(
        bronze.groupBy(*BRONZE_COLUMNS).agg(F.expr("count(*) AS copies"))
    )
    failure_exprs = [
        f"'{name}', IF({condition}, copies, 0L)"
        for name, condition in ROW_TESTS.items()
    ]
    failure_exprs.append(f"'{DUPLICATE_ROW_TEST}', copies - 1")
    return distinct_rows.selectExpr(
        f"stack({len(failure_exprs)}, {', '.join(failure_exprs)}) AS (test_name, failed_rows)",
        *BRONZE_COLUMNS,
    ).where("failed_rows > 0")


def summarize_failures(failures: DataFrame, total_rows: int) -> DataFrame:
    """Return one summary row per test, including tests with no failures."""
    test_names = [*ROW_TESTS, DUPLICATE_ROW_TEST]
    totals = failures.selectExpr(
        *(
            f"coalesce(sum(IF(test_name = '{name}', failed_rows, 0)), 0) AS {name}"
            for name in test_names
        )
    )
    return totals.unpivot([], test_names, "test_name", "failed_rows").selectExpr(
        "*", f"{total_rows}L AS total_rows", "failed_rows = 0 AS passed"
    )


def find_sequence_violations(bronze: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the row's previous change, indicating a lost event."""
    rows = get_changes_with_lsn(bronze).select(
        "id", "lsn", "op", "after_json", "before_json"
    )
    rows = last_per_key(rows, ["id", "lsn"], ["op", "after_json", "before_json"])
    rows = with_json_fields(rows, "before_json", was_updated_at=integer("updated_at"))
    rows = with_json_fields(rows, "after_json", updated_at=integer("updated_at"))
    with_previous = Sequences.of(
        rows.drop("before_json", "after_json"), ["id"], ["lsn"]
    ).scan(previous=last_before("struct(lsn, op, updated_at)"))
    row_existed = "coalesce(previous.op <> 'd', false)"
    return with_previous.rows.selectExpr(
        "id",
        "lsn",
        "op",
        "previous.lsn AS previous_lsn",
        "previous.op AS previous_op",
        f"""CASE WHEN op = 'r' THEN NULL
            WHEN op = 'c' THEN IF({row_existed}, 'insert_of_live_row', NULL)
            WHEN NOT {row_existed} THEN 'change_of_absent_row'
            WHEN was_updated_at <> previous.updated_at THEN 'before_mismatch' END AS problem""",
    ).where("problem IS NOT NULL")


def profile_schema_drift(bronze: DataFrame) -> DataFrame:
    """Return the frequency and LSN range of each field name and JSON type in the after images."""
    images = with_log_position(bronze.where("after_json IS NOT NULL"))
    images = with_parsed_json(images, "after_json", "image")
    images = with_column_evaluated_once(
        images, "members", value_at("image", data_type="MAP<STRING, VARIANT>")
    )
    # The outer explode keeps empty objects, which count towards the total but have no fields.
    fields = images.where("members IS NOT NULL").selectExpr(
        "lsn", "posexplode_outer(members) AS (place, field_name, value)"
    )
    field_stats = fields.groupBy(
        "field_name", F.expr(f"{json_type('value')} AS json_type")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(lsn) AS first_lsn"),
        F.expr("max(lsn) AS last_lsn"),
        F.expr("count_if(coalesce(place, 0) = 0) AS images"),
    )
    field_stats, metrics = materialize_with_metrics(field_stats, images="sum(images)")
    profile = field_stats.withColumn(
        "share", F.expr(f"row_count / {metrics['images'] or 1}L")
    )
    return profile.where("field_name IS NOT NULL").drop("images")
