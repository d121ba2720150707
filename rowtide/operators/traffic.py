"""Traffic metrics: change volume, capture lag and record size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import (
    timestamp_to_date,
    millis_to_date,
    epoch_hour,
    hour_start,
    valid_epoch_or_null,
)
from rowtide.operators.changes import get_live_changes
from rowtide.operators.sequences import Sequences, sum_after, sum_before

LAG_PERCENTILES = (50, 95, 99)
BASELINE_HOURS = 24
SPIKE_FACTOR = 3

# 2^14 buckets give an 8 kB sketch with a standard error below 1%.
SKETCH_BUCKET_BITS = 14
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def volume_rollup(bronze: DataFrame) -> DataFrame:
    """Roll up row counts, distinct ids and image bytes by processing day and op, by day, and overall."""
    image_bytes = "0L + coalesce(octet_length(before_json), 0) + coalesce(octet_length(after_json), 0)"
    rows = bronze.selectExpr(
        f"{millis_to_date(valid_epoch_or_null('ts_ms'))} AS event_day",
        "op",
        "id",
        "1L AS rows",
        f"{image_bytes} AS bytes",
    )
    # Add a zero-count row so that empty input still produces a grand total.
    rows = rows.unionByName(
        bronze.sparkSession.sql("SELECT 0L AS rows, 0L AS bytes"), True
    )
    # Pre-aggregate by id, because the rollup expands each input row into three.
    per_id = rows.groupBy("event_day", "op", "id").agg(
        F.expr("sum(rows) AS rows"), F.expr("sum(bytes) AS bytes")
    )
    return (
        per_id.rollup("event_day", "op")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'day_op' WHEN 1 THEN 'day' ELSE 'total' END AS grain"
            ),
            F.expr("sum(rows) AS row_count"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
            F.expr("sum(bytes) AS image_bytes"),
        )
        .where("row_count > 0 OR grain = 'total'")
        .select("grain", "event_day", "op", "row_count", "distinct_ids", "image_bytes")
    )


def lag_percentiles(bronze: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from commit to first capture, per commit hour.

    Spark's exact percentile holds all of a group's values in one task. This uses cumulative counts
    over a lag histogram instead, so a high-volume hour can be distributed across tasks.
    """
    timed_changes = get_live_changes(bronze).where(
        f"{valid_epoch_or_null('ts_ms')} + {valid_epoch_or_null('commit_ms')} IS NOT NULL"
    )
    lags = timed_changes.groupBy("id", "lsn", "commit_ms").agg(
        F.expr("min(ts_ms) - commit_ms AS lag")
    )
    histogram = lags.groupBy(
        F.expr(f"{epoch_hour('commit_ms')} AS hour"), "lag"
    ).count()
    cumulative = Sequences.of(histogram, ["hour"], ["lag"]).scan(
        below=sum_before("count"), above=sum_after("count")
    )
    rank_condition = "(below + count) * 100 >= (below + count + above)"
    return cumulative.rows.groupBy(F.expr(f"{hour_start('hour')} AS commit_hour")).agg(
        F.expr("sum(count) AS change_count"),
        F.expr("sum(IF(lag < 0, count, 0)) AS negative_lags"),
        *(
            F.expr(f"min(IF({rank_condition} * {p}, lag, NULL)) AS p{p}_ms")
            for p in LAG_PERCENTILES
        ),
        F.expr("max(lag) AS max_ms"),
    )


def volume_spikes(records: DataFrame) -> DataFrame:
    """Count records per topic and hour, flagging spikes and drops against the trailing 24-hour median.

    The windows run over hourly counts, so their size depends on the time span and not on traffic.
    """
    hourly_window = "PARTITION BY topic ORDER BY hour"
    counts = records.groupBy(
        "topic", F.expr(f"{epoch_hour('unix_millis(record_ts)')} AS busy")
    ).count()
    fill_end_hour = (
        "coalesce(lead(busy) OVER (PARTITION BY topic ORDER BY busy) - 1, busy)"
    )
    filled_counts = (
        counts.selectExpr("*", f"{fill_end_hour} AS until")
        .selectExpr("*", "explode(sequence(busy, until)) AS hour")
        .selectExpr("topic", "hour", "IF(hour = busy, count, 0) AS records")
    )
    trailing_window = f"OVER ({hourly_window} ROWS BETWEEN {BASELINE_HOURS} PRECEDING AND 1 PRECEDING)"
    baseline = f"IF(count(*) {trailing_window} = {BASELINE_HOURS}, percentile(records, 0.5) {trailing_window}, NULL)"
    return filled_counts.selectExpr(
        "topic",
        f"{hour_start('hour')} AS hour_start",
        "records",
        f"{baseline} AS baseline",
    ).selectExpr(
        "*",
        f"""CASE WHEN baseline IS NULL THEN 'warming_up'
            WHEN records > {SPIKE_FACTOR} * baseline THEN 'spike'
            WHEN {SPIKE_FACTOR} * records < baseline THEN 'drop' ELSE 'normal' END AS flag""",
    )


def daily_id_sketches(bronze: DataFrame) -> DataFrame:
    """Count live changes and build a HyperLogLog sketch of their ids for each processing day."""
    return (
        bronze.where("id IS NOT NULL AND op IN ('c', 'u', 'd')")
        .selectExpr(
            f"{millis_to_date(valid_epoch_or_null('ts_ms'))} AS event_day", "id"
        )
        .where("event_day IS NOT NULL")
        .groupBy("event_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_agg(id, {SKETCH_BUCKET_BITS}) AS id_sketch"),
        )
    )


def changed_ids_by_week(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids for each day and for the rolling seven-day window ending on that day."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    return (
        exploded.groupBy(F.expr("date_add(event_day, age) AS event_day"))
        .agg(
            F.expr("max(IF(age = 0, row_count, NULL)) AS row_count"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(id_sketch), NULL)) AS day_customers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(id_sketch)) AS week_customers"),
        )
        .where("row_count IS NOT NULL")
    )


def changed_ids_between(sketches: DataFrame, start_date: date, end_date: date) -> int:
    """Estimate the number of distinct ids from `start_date` to `end_date`, inclusive."""
    sketches_in_range = sketches.where(F.col("event_day").between(start_date, end_date))
    return sketches_in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(id_sketch))"
    ).first()[0]


def record_size_quantiles(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles of message value size per topic and day, using mergeable summaries."""
    sizes = records.where("msg_value IS NOT NULL").selectExpr(
        "topic",
        f"{timestamp_to_date('record_ts')} AS record_day",
        "CAST(octet_length(msg_value) AS BIGINT) AS size",
    )
    summary = sizes.groupBy("topic", "record_day").agg(
        F.expr("count(*) AS value_count"),
        F.expr("max(size) AS max_bytes"),
        F.expr(
            f"percentile_approx(size, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS found"
        ),
    )
    return summary.selectExpr(
        "*", "found[0] AS p50_bytes", "found[1] AS p90_bytes", "found[2] AS p99_bytes"
    ).drop("found")
