"""Tests that estimates and samples stay within their error bounds, compared with exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from rowtide.operators import traffic
from rowtide.operators.bronze import sample_by_id
from rowtide.sources.tables import load_table
from rowtide.sources.topics import FolderSource
from rowtide.streaming.hot_keys import COUNTERS_PER_TOPIC, HeavyHitters
from tests.builders import START_MS, bag, write_stream_file, record


def test_estimates_distinct_ids_per_day_week_and_date_range(spark):
    bronze = spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, 7, pmod(xxhash64(id), 60000)) AS id",
        "'u' AS op",
        f"{START_MS} + array(0, 1, 2, 6, 7, 8, 30)[id % 7] * 86400000L AS ts_ms",
    )
    ids = (
        bronze.selectExpr("date_from_unix_date(INT(ts_ms DIV 86400000)) AS day", "id")
        .toArrow()
        .to_pandas()
    )
    sketches = traffic.daily_id_sketches(bronze)
    daily_estimates = traffic.changed_ids_by_week(sketches).collect()
    assert {row.event_day: row.row_count for row in daily_estimates} == Counter(ids.day)
    for row in daily_estimates:
        week_ids = ids[
            ids.day.between(row.event_day - timedelta(days=6), row.event_day)
        ]
        assert row.day_customers == pytest.approx(
            ids[ids.day == row.event_day].id.nunique(), rel=0.03
        )
        assert row.week_customers == pytest.approx(week_ids.id.nunique(), rel=0.03)
    overall_estimate = traffic.changed_ids_between(
        sketches, ids.day.min(), ids.day.max()
    )
    assert overall_estimate == pytest.approx(ids.id.nunique(), rel=0.03)


def test_size_quantiles_are_within_rank_error(spark, data_root):
    records = load_table(spark, str(data_root / "sf0.1"), "topic_records")
    sizes = (
        records.selectExpr("topic", "record_ts", "length(msg_value) AS bytes")
        .dropna()
        .toArrow()
        .to_pandas()
    )
    sizes_by_topic_day = sizes.groupby(["topic", sizes.record_ts.dt.date]).bytes.agg(
        sorted
    )
    estimates = traffic.record_size_quantiles(records).collect()
    assert len(estimates) == len(sizes_by_topic_day)
    for row in estimates:
        sorted_sizes = sizes_by_topic_day[row.topic, row.record_day]
        assert (row.value_count, row.max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        for quantile, size in (
            (0.5, row.p50_bytes),
            (0.9, row.p90_bytes),
            (0.99, row.p99_bytes),
        ):
            assert size in sorted_sizes
            assert (
                bisect_left(sorted_sizes, size)
                <= (quantile + 0.002) * len(sorted_sizes) + 1
            )
            assert (
                bisect_right(sorted_sizes, size)
                >= (quantile - 0.002) * len(sorted_sizes) - 1
            )


def test_heavy_hitters_are_detected_with_bounded_state(spark, checkpoint, tmp_path):
    # One key is frequent only in the first batch; another barely reaches 1% across all batches.
    batches = [
        [f"rare-{n}-{i % 3000}" for i in range(6000)] + ["steady"] * 65 + ["weak"] * 30
        for n in range(3)
    ]
    batches[0] += ["early"] * 900
    for keys in batches:
        write_stream_file(
            f"{tmp_path}/topic",
            [record(0, None), *(record(0, None, key=key.encode()) for key in keys)],
        )
        table = HeavyHitters(spark, f"{tmp_path}/table")
        table.start(FolderSource(f"{tmp_path}/topic").stream(spark), checkpoint).wait()
        assert table.summary().count() <= COUNTERS_PER_TOPIC + 1
    counts = Counter(key for keys in batches for key in keys)
    heavy_hitters = table.read().collect()
    assert {row.key_text for row in heavy_hitters} == {"steady", "early"}
    for row in heavy_hitters:
        assert row.keyed_records == counts.total()
        assert (
            0
            <= counts[row.key_text] - row.estimated_records
            <= counts.total() / (COUNTERS_PER_TOPIC + 1)
        )


def test_sample_keeps_full_histories_and_depends_only_on_id_and_seed(spark):
    bronze = spark.range(30_000).selectExpr("nullif(id % 10000, 5) * 1024 AS id")
    sampled = bag(sample_by_id(bronze, 0.1, seed=1))
    assert set(sampled.values()) == {3}
    assert (None,) not in sampled
    assert abs(len(sampled) - 1000) <= 1.5 * math.sqrt(10_000)
    assert set(bag(sample_by_id(bronze.distinct(), 0.1, seed=1))) == set(sampled)
    assert set(bag(sample_by_id(bronze, 0.1, seed=2))) != set(sampled)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_by_id(bronze, 10, seed=1)
