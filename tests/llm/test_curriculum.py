from collections import Counter

import numpy as np
import pytest

from rowtide.llm import queries, queries_sql
from rowtide.llm.curriculum import cyclic_schedule, plan_curriculum, training_order
from tests.builders import session_settings
from tests.expected import assert_matches_sql
from tests.llm.corpus import documents, passed_through, records, has_no_python_udfs


def make_schedule_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source STRING, weights ARRAY<DOUBLE>"
    )


def corpus(spark, num_partitions=3, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)],
        num_partitions,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # "a" and "b" are initially allocated 80 of 200 words each. Capping "a" at 6 pushes "b" over its cap of 90.
    schedule_df = make_schedule_df(spark, a=[2.0], b=[1.0, 3.0], c=[1.0, 1.0, 1.0])
    plan_df = plan_curriculum(corpus(spark, a=1, b=15, c=84), schedule_df)
    rows, sampled_words = records(plan_df), Counter()
    for row in rows:
        sampled_words[row["source"]] += row["size"] * len(row["positions"])
    assert (
        {row["source"]: row["target"] for row in rows}
        == sampled_words
        == {"a": 6, "b": 90, "c": 104}
    )
    assert passed_through(rows) and has_no_python_udfs(plan_df)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedule_df = make_schedule_df(
        spark, rising=[0.0, 2.0], falling=[2.0, 0.0], late=[0.0, 0.0, 4.0]
    )
    ordered_rows = records(
        training_order(
            plan_curriculum(corpus(spark, rising=50, falling=50, late=50), schedule_df)
        )
    )
    midpoints = (np.arange(50) + 0.5) / 50
    expected = {
        "rising": midpoints**0.5,
        "falling": 1 - (1 - midpoints) ** 0.5,
        "late": 0.5 + midpoints**0.5 / 2,
    }
    for source, positions in expected.items():
        assert [
            row["position"] for row in ordered_rows if row["source"] == source
        ] == pytest.approx(positions)
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )


def test_plan_is_independent_of_partitioning_and_join_strategy(spark):
    def compute_positions(num_partitions):
        plan_df = plan_curriculum(
            corpus(spark, num_partitions, hot=300, cold=40),
            make_schedule_df(spark, hot=[1.0], cold=[1.0, 5.0]),
        )
        return {row["doc_id"]: row["positions"] for row in records(plan_df)}

    expected = compute_positions(1)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert compute_positions(5) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "w " * 100_000, None),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS Target")
    plan_rows = records(plan_curriculum(docs_df, cyclic_schedule(docs_df, [[1], [1]])))
    actual = Counter(
        (row["doc_id"], row["size"], row["target"], len(row["positions"]))
        for row in plan_rows
    )
    assert actual == {
        (1, 0, 12, 0): 1,
        (2, 0, 12, 0): 1,
        (3, 2, 12, 3): 2,
        (None, 100_000, 99_992, 1): 1,
    }


def test_sources_without_valid_schedule_are_not_sampled(spark):
    schedule_df = make_schedule_df(
        spark, used=[1.0], blank=[], null=None, negative=[-1.0, None]
    )
    plan_rows = records(
        plan_curriculum(
            corpus(spark, used=1, blank=1, null=1, negative=1, unlisted=1), schedule_df
        )
    )
    assert {
        row["source"]: len(row["positions"]) for row in plan_rows if row["target"]
    } == {"used": 3}
    assert len(plan_rows) == 5


def test_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert (
        training_order(
            plan_curriculum(docs_df, cyclic_schedule(docs_df, [[1]]))
        ).count()
        == 0
    )


def test_mix_matches_source_targets_on_sample_data(spark, sample_dir):
    mix = queries.curriculum_mix(spark, sample_dir).toArrow()
    assert_matches_sql(mix.select(range(4)), queries_sql.SOURCE_TARGETS, sample_dir)
    assert all(row["taken"] <= 3 * row["size"] for row in mix.to_pylist())
    for source in (
        mix.group_by(["source_size", "target"])
        .aggregate([("taken", "sum"), ("size", "max")])
        .to_pylist()
    ):
        assert abs(source["taken_sum"] - source["target"]) <= source["size_max"] / 2
