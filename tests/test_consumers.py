"""Tests for the correctness and shuffle cost of consistent cuts. All records and commits are synthetic."""

import random
import re

import pytest

from rowtide.operators.consumers import consistent_cuts
from rowtide.operators.sequences import Sequences
from rowtide.operators.skew import SPLIT_FROM_SETTING
from tests.builders import (
    LARGE_DATA_CONF,
    COMMITS_SCHEMA,
    RECORDS_SCHEMA,
    START,
    bag,
    event,
    make_df,
    get_physical_plan,
    record,
    session_settings,
)

SPLIT_CONF = {SPLIT_FROM_SETTING: "0"}
SETTINGS = {"plain": {}, "splitting": SPLIT_CONF, "without_broadcasts": LARGE_DATA_CONF}


def compute_cuts(spark, log, positions, *extra_records):
    """Run `consistent_cuts` and return its rows as a multiset.

    `log` lists (topic, partition, offset, id, lsn, txId) tuples.
    `positions` maps (group, topic, partition) to the committed offset.
    """
    records = (
        record(
            offset,
            event(row_id, lsn) | {"source": {"lsn": lsn, "txId": tx_id}},
            topic=topic,
            partition=partition,
        )
        for topic, partition, offset, row_id, lsn, tx_id in log
    )
    commits = (
        dict(zip(COMMITS_SCHEMA.names, [*key, offset, START]))
        for key, offset in positions.items()
    )
    return bag(
        consistent_cuts(
            make_df(spark, COMMITS_SCHEMA, commits),
            make_df(spark, RECORDS_SCHEMA, [*records, *extra_records]),
        )
    )


def brute_force_cut(log, positions, group):
    topics = {topic for group_name, topic, _ in positions if group_name == group}
    changes, consumed = set(), set()
    for topic, partition, offset, row_id, lsn, tx_id in log:
        if topic in topics:
            changes.add((lsn, tx_id, topic, row_id))
        if offset < positions.get((group, topic, partition), 0):
            consumed.add((lsn, tx_id, topic, row_id))

    def get_partial_transactions(subset):
        return {change[1] for change in subset} & {
            change[1] for change in changes - subset
        }

    prefixes = {
        lsn: {change for change in changes if change[0] <= lsn} for lsn, *_ in changes
    }
    safe_cuts = [
        (lsn, len(prefix))
        for lsn, prefix in prefixes.items()
        if prefix <= consumed and not get_partial_transactions(prefix)
    ]
    safe_lsn, count = max(safe_cuts, default=(None, 0))
    return (
        group,
        safe_lsn,
        count,
        len(consumed) - count,
        len(changes - consumed),
        len(get_partial_transactions(consumed)),
    )


@pytest.fixture(scope="module")
def log():
    """Build a log of interleaved transactions and one bulk transaction.

    Includes shared LSNs, null ids and redeliveries to arbitrary partitions.
    """
    rng, entries = random.Random(1), []
    for offset in range(1200):
        tx_id = -1 if 300 <= offset < 600 else offset // 12 * 12 + rng.randrange(4)
        topic, *change = (
            rng.choice("abc"),
            rng.choice([None, 1, 2]),
            offset // 2 - 50,
            tx_id,
        )
        if entries and rng.random() < 0.15:
            topic, _, _, *change = rng.choice(entries)
        entries.append((topic, rng.randrange(3), offset, *change))
    return entries


def make_consumer_positions(offset, group, topics="abc"):
    return {
        (group, topic, partition): offset for topic in topics for partition in range(3)
    }


def get_shuffles(dfs):
    """Return the keys and partition count of each shuffle.

    An executed adaptive plan is printed twice (final and initial), so only the initial plan is parsed.
    """
    plan_text = re.sub(
        r"#\d+L?",
        "",
        "".join(get_physical_plan(df).split("Initial Plan")[-1] for df in dfs),
    )
    return [
        (keys, int(count))
        for keys, count in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\)", plan_text
        )
    ]


@pytest.mark.parametrize("settings", SETTINGS)
def test_cuts_match_brute_force_reference(spark, log, settings):
    rng = random.Random(2)
    positions = (
        make_consumer_positions(0, "idle")
        | make_consumer_positions(9999, "done")
        | make_consumer_positions(9, "lost", "x")
    )
    for offset in range(5, 1200, 53):
        group_positions = make_consumer_positions(
            offset, f"near {offset}", rng.choice(["a", "ab", "abc"])
        )
        positions |= {
            key: offset + rng.randrange(20)
            for key in group_positions
            if rng.random() < 0.97
        }
    expected = {
        brute_force_cut(log, positions, group): 1
        for group in {key[0] for key in positions}
    }
    with session_settings(spark, SETTINGS[settings]):
        assert compute_cuts(spark, log, positions) == expected


@pytest.mark.parametrize("settings", SETTINGS)
def test_edge_case_rows_are_counted_once_or_ignored(spark, settings):
    counted = [
        *[("a", 0, 0, None, -(2**63), 1)] * 2,
        ("a", None, 1, 1, 2, 2),
        ("a", 0, None, 1, 2**63 - 1, 3),
    ]
    ignored = [
        (None, 0, 2, 1, 1, 4),
        ("b", 0, 3, 1, 1, 1),
        ("a", 0, 4, 1, None, 5),
        ("a", 0, 5, 1, 1, None),
    ]
    # A tombstone, an empty value and deliberately truncated JSON.
    non_events = [
        record(6, value, topic="a")
        for value in (None, b"", b'{"source":{"lsn":1,"txId":1}')
    ]
    positions = {
        ("g", "a", 0): 9,
        (None, "a", 0): 9,
        ("no topic", None, 0): 9,
        ("no offset", "a", 0): None,
    }
    expected = [("g", -(2**63), 1, 0, 2, 0), ("no offset", None, 0, 0, 3, 0)]
    expected += [(group, None, 0, 0, 0, 0) for group in (None, "no topic")]
    with session_settings(spark, SETTINGS[settings]):
        assert compute_cuts(
            spark, counted + ignored, positions, *non_events
        ) == dict.fromkeys(expected, 1)


def test_handles_empty_records_or_commits(spark, log):
    assert compute_cuts(spark, [], make_consumer_positions(1, "g")) == {
        ("g", None, 0, 0, 0, 0): 1
    }
    assert not compute_cuts(spark, log, {})


def test_events_are_shuffled_once_and_partitions_scale_with_group_count(
    spark, log, checkpointed
):
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        compute_cuts(spark, log, make_consumer_positions(700, "g"))
        compute_cuts(
            spark,
            log,
            make_consumer_positions(700, "g")
            | make_consumer_positions(800, "h")
            | make_consumer_positions(900, "i"),
        )
    keys, partition_counts = zip(
        *(shuffle for shuffle in get_shuffles(checkpointed) if "tx_id" in shuffle[0])
    )
    assert keys == ("tx_id", "tx_id")
    assert partition_counts[1] > 2 * partition_counts[0]


def test_bulk_transaction_is_partitioned_by_change_key(spark, log, checkpointed):
    with session_settings(spark, SPLIT_CONF):
        compute_cuts(spark, log, make_consumer_positions(700, "g"))
    assert {"tx_id", "group_name, tx_id, topic, id, lsn"} <= {
        keys for keys, _ in get_shuffles(checkpointed)
    }


def test_only_transactions_near_cut_are_scanned_individually(spark, monkeypatch):
    row_counts = []

    def spy_sequences_of(df, *columns, original_of=Sequences.of):
        row_counts.append(df.count())
        return original_of(df, *columns)

    monkeypatch.setattr(Sequences, "of", spy_sequences_of)
    outlier = ("a", 1, 0, 1, 2**62, -1)
    log = [outlier, *(("a", 0, lsn, 1, lsn, lsn // 2) for lsn in range(4000))]
    with session_settings(spark, SPLIT_CONF):
        assert compute_cuts(spark, log, {("g", "a", 0): 3001}) == {
            ("g", 2999, 3000, 1, 1000, 1): 1
        }
    assert sum(row_counts) < 200
