"""Skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rowtide.operators.sequences import (
    Sequences,
    first_after,
    last_before,
    max_before,
    add_row_numbers,
    sum_after,
    sum_before,
)
from rowtide.operators.skew import HotKeys, first_per_key, last_per_key, lookup_join
from rowtide.storage.scratch import materialize
from tests.builders import bag, get_physical_plan, session_settings


@pytest.fixture(scope="module")
def entries():
    """Return synthetic (key, place, value) rows, with keys 7 and null each accounting for about a third."""
    rng = random.Random(1)
    return [
        (
            rng.choice([7, None, rng.randrange(10, 60)]),
            position,
            rng.choice([None, None, rng.randrange(-9, 99)]),
        )
        for position in rng.sample(range(-2000, 2000), 3000)
    ]


@pytest.fixture
def rows(spark, entries):
    return spark.createDataFrame(entries, "key BIGINT, place BIGINT, value BIGINT")


def group_by_key(entries):
    sorted_entries = sorted(entries, key=lambda entry: (str(entry[0]), entry[1]))
    return [
        list(group) for _, group in groupby(sorted_entries, key=lambda entry: entry[0])
    ]


def test_scans_match_brute_force(rows, entries, as_if_large):
    scans = [last_before, first_after, max_before, sum_before, sum_after]
    scanned = Sequences.of(rows, ["key"], ["place"]).scan(
        **{scan.__name__: scan("value") for scan in scans}
    )
    expected = set()
    for group in group_by_key(entries):
        for index, entry in enumerate(group):
            preceding, following = (
                [e[2] for e in frame if e[2] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.add(
                (
                    *entry,
                    *nearest,
                    max(preceding, default=None),
                    sum(preceding),
                    sum(following),
                )
            )
    assert bag(scanned.rows) == dict.fromkeys(expected, 1)


def test_scan_after_filter_uses_only_matching_rows(rows, entries, as_if_large):
    filtered = (
        Sequences.of(rows, ["key"], ["place"])
        .scan(best=max_before("value"))
        .where("value >= coalesce(best, value)")
    )
    expected = []
    for group in group_by_key(entries):
        running_maxima = []
        for _, position, value in group:
            if value is not None and (
                not running_maxima or value >= running_maxima[-1]
            ):
                expected.append((position, len(running_maxima)))
                running_maxima.append(value)
    assert bag(
        filtered.scan(earlier=sum_before("1")).rows, "place", "earlier"
    ) == dict.fromkeys(expected, 1)


def test_hot_key_is_scanned_across_multiple_tasks(spark, rows, as_if_large):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "1m",
    }
    with session_settings(spark, settings):
        scanned_df = (
            Sequences.of(rows, ["key"], ["place"]).scan(earlier=sum_before("1")).rows
        )
        rows_per_partition = bag(
            scanned_df.where("key = 7 AND earlier >= 0").select(F.spark_partition_id())
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_rows_are_numbered_across_partitions_without_shuffle(rows, entries):
    materialized_df = materialize(
        rows.where("key IS NOT NULL").repartitionByRange(5, "place")
    )
    numbered_df = add_row_numbers(materialized_df, ["key"], ["place"]).rows
    expected = [
        (e[1], row_number)
        for group in group_by_key(entries)
        for row_number, e in enumerate(group)
        if e[0] is not None
    ]
    assert "partitioning(" not in get_physical_plan(numbered_df)
    assert bag(numbered_df, "place", "number") == dict.fromkeys(expected, 1)


def test_only_dominant_keys_are_detected_as_hot(rows, as_if_large):
    hot_keys = HotKeys.find(rows, ["key"])
    assert set(bag(rows.where(hot_keys.is_hot()), "key")) == {(7,), (None,)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, rows, how, as_if_large):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (12, "c"), (None, "d")], "key BIGINT, label STRING"
    )
    assert bag(lookup_join(rows, lookup_df, ["key"], how)) == bag(
        rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (100_000, False)])
def test_lookup_join_broadcasts_based_on_measured_size(spark, rows, length, broadcast):
    lookup_df = spark.range(20).selectExpr(
        "id AS key", f"repeat('x', {length}) AS label"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(lookup_join(rows, lookup_df, ["key"]))
        ) == broadcast


def test_first_and_last_per_key_use_partial_aggregation(rows, entries):
    last_df = last_per_key(rows, ["key"], ["place"], "count(*) AS copies")
    assert "partial_max_by" in get_physical_plan(last_df)
    assert set(bag(last_df)) == {
        (*group[-1], len(group)) for group in group_by_key(entries)
    }
    assert set(bag(first_per_key(rows, ["key"], ["place"]))) == {
        group[0] for group in group_by_key(entries)
    }
