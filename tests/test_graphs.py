"""Tests for connected components and chain resolution at any depth, checked against plain Python."""

import random

from rowtide.operators.graphs import resolve_chains, connected_components
from rowtide.operators.identities import identity_groups, key_change_lineage
from tests.builders import bag, make_bronze_df, event, session_settings


def test_connected_components_of_long_path_star_and_random_edges(spark, as_if_large):
    rng = random.Random(2)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 700)),
        (999, 999),
    ]
    edges += [(rng.randrange(700, 990), rng.randrange(700, 990)) for _ in range(150)]
    component_by_node = {node: {node} for node in range(1000)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    # Disable partition coalescing so that no task sees all edges, which forces multiple iterations.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components = connected_components(
            spark.range(1000).toDF("node"),
            spark.createDataFrame(edges, "a BIGINT, b BIGINT"),
        )
        assert bag(components) == {
            (node, min(members), len(members)): 1
            for node, members in component_by_node.items()
        }


def test_chains_resolve_to_terminal_node(spark):
    edges = spark.range(20).selectExpr(
        "id AS node", "IF(id IN (16, 19), NULL, id + 1) AS successor", "-id AS payload"
    )
    end_by_node = {node: 16 if node <= 16 else 19 for node in range(20)}
    assert set(bag(resolve_chains(edges))) == {
        (node, -end, end - node + 1) for node, end in end_by_node.items()
    }


def test_lineage_handles_key_reverting_to_original_value(spark):
    key_changes = [(1, 2, 10), (2, 3, 20), (3, 1, 30)]
    events = [
        event(row_id, lsn, op)
        for old, new, lsn in key_changes
        for row_id, op in ((old, "d"), (new, "c"))
    ]
    ambiguous_events = [event(1, 40, "d"), event(5, 40, "d"), event(6, 40, "c")]
    lineage = key_change_lineage(
        make_bronze_df(spark, *events, *events, *ambiguous_events)
    )
    assert set(bag(lineage)) == {(10, 1, 2, 1, 3), (20, 2, 3, 1, 2), (30, 3, 1, 1, 1)}


def test_identity_groups_link_ids_by_email_and_ignore_placeholders(spark):
    # The email addresses are synthetic.
    emails = [
        (1, "a@x.invalid"),
        (2, " A@X.invalid "),
        (2, "b@x.invalid"),
        (3, "b@x.invalid"),
        (4, "none"),
        (5, "none"),
    ]
    emails += [(row_id, "shop@x.invalid") for row_id in (1, 4, 5)]
    bronze = make_bronze_df(
        spark,
        *(event(row_id, lsn, email=email) for lsn, (row_id, email) in enumerate(emails))
    )
    groups = identity_groups(bronze, max_ids_per_address=2)
    assert set(bag(groups)) == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}
