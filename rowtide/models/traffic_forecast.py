"""Forecast hourly change volume from a linear trend and daily seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_hour, hour_start, valid_epoch_or_null
from rowtide.operators.changes import get_live_changes
from rowtide.storage.scratch import materialize_with_metrics

# Separating trend from seasonality requires two observations of every hour of the day.
MIN_TRAINING_HOURS = 48


def forecast_changes(bronze: DataFrame) -> DataFrame:
    """Forecast the number of changes in each of the 24 hours after the last commit.

    Fits hourly counts by least squares, with one intercept per hour of the day and a shared
    slope. The slope is the pooled covariance within each hour of the day divided by the pooled
    variance, so a single aggregation gives the exact fit.
    """
    commits = get_live_changes(bronze).where(
        f"{valid_epoch_or_null('commit_ms')} IS NOT NULL"
    )
    commits = commits.select("id", "lsn", "commit_ms").distinct()
    hourly_counts, hour_range = materialize_with_metrics(
        commits.groupBy(F.expr(f"{epoch_hour('commit_ms')} AS hour")).count(),
        first="coalesce(min(hour), 0)",
        end="coalesce(max(hour) + 1, 0)",
    )
    hours = bronze.sparkSession.range(hour_range["first"], hour_range["end"]).toDF(
        "hour"
    )
    series = hours.join(hourly_counts, "hour", "left").selectExpr(
        f"hour - {hour_range['end']} AS time", "coalesce(count, 0) AS changes"
    )
    seasonal_stats = series.groupBy(F.expr("pmod(time, 24) AS ahead")).agg(
        F.expr("count(*) AS hours"),
        F.expr("avg(time) AS mean_time"),
        F.expr("avg(changes) AS level"),
        *(
            F.expr(f"regr_{moment}(changes, time) AS {moment}")
            for moment in ("sxx", "sxy", "syy")
        ),
    )
    fit = seasonal_stats.selectExpr(
        "collect_list(struct(ahead, mean_time, level)) AS levels",
        "try_divide(sum(sxy), sum(sxx)) AS slope",
        "sum(syy) - try_divide(pow(sum(sxy), 2), sum(sxx)) AS squared_error",
        "sum(hours) AS training_hours",
    ).where(f"training_hours >= {MIN_TRAINING_HOURS}")
    forecast_hour = f"{hour_range['end']} + ahead"
    return fit.selectExpr("*", "inline(levels)").selectExpr(
        f"{hour_start(forecast_hour)} AS hour_start",
        "level + slope * (ahead - mean_time) AS expected_changes",
        "sqrt(greatest(squared_error, 0) / training_hours) AS residual_rms",
        "training_hours",
    )
