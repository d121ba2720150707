"""Volume, lag and record size metrics for CDC traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.models.traffic_forecast import forecast_changes
from rowtide.operators import consumers, traffic
from rowtide.plans import inputs
from rowtide.sources.tables import load_table
from rowtide.storage.parquet import write_parquet
from rowtide.storage.scratch import new_scratch_path


def change_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up change volume by day and operation, with daily subtotals and a grand total.

    Row counts, distinct ids and image bytes are used to size storage and downstream loads. `grain`
    identifies each row's aggregation level.
    """
    return traffic.volume_rollup(load_table(spark, data_dir, "bronze_history"))


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the lag between database commit and capture.

    Capture lag is a lower bound on replica staleness. The percentiles are exact, and a redelivered
    change uses its earliest capture time.
    """
    return traffic.lag_percentiles(inputs.bronze(spark, data_dir))


def change_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which a topic's volume spikes or drops.

    A spike suggests a bulk job or a loop, and a drop suggests a stalled source. An hour is flagged when
    it differs from the median of the previous 24 hours by more than a factor of three.
    """
    return traffic.volume_spikes(load_table(spark, data_dir, "topic_records"))


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly change volume for the next day.

    The model combines daily seasonality with a linear trend and requires two days of history.
    `residual_rms` is the RMSE on the training data.
    """
    return forecast_changes(inputs.bronze(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and its unread records that are near the retention limit.

    Returns one row per group and partition. Lag is measured in stored records because offsets can have
    gaps.
    """
    commits_df = load_table(spark, data_dir, "consumer_offsets")
    return consumers.group_lag(commits_df, load_table(spark, data_dir, "topic_records"))


def consumer_consistent_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the LSN up to which each consumer group has consumed only complete transactions.

    A transaction's changes span topics and partitions, which a group consumes at different rates.
    The group's tables are transactionally consistent when read as of this LSN.
    """
    return consumers.consistent_cuts(
        load_table(spark, data_dir, "consumer_offsets"), inputs.records(spark, data_dir)
    )


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct customers changed per day and week.

    Distinct counts are not additive across days, but sketches are mergeable, so any date range can be
    estimated without rescanning bronze.
    """
    sketches_df = traffic.daily_id_sketches(
        load_table(spark, data_dir, "bronze_history")
    )
    return traffic.changed_ids_by_week(
        write_parquet(sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of record sizes per topic and day.

    The upper quantiles and the exact maximum show how close events come to the broker's message size limit.
    """
    return traffic.record_size_quantiles(load_table(spark, data_dir, "topic_records"))
