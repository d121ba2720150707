"""Graph algorithms whose iteration count is logarithmic in the length of the longest chain."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import SizedDataFrame, lookup_join
from rowtide.storage.scratch import materialize, materialize_with_metrics

# Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
BATCHES_PER_BLOCK = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `group_id` (minimum node) and `group_size` of each `node`'s connected component.

    `edges` has BIGINT columns `a` and `b`. Uses randomised contraction (Bögeholz, Brand and
    Todor, ICDE 2020): each node merges into the neighbour with the lowest hash. This removes a
    constant fraction of the nodes per iteration regardless of topology, so iterations get cheaper.
    Nodes connected locally within a task count as neighbours, which avoids many small final iterations.
    """
    contractions: list[SizedDataFrame] = []
    edges, edge_count = _distinct_links(edges)
    for iteration in itertools.count():
        if not edge_count:
            break
        representative = F.expr(
            f"min_by(leader, xxhash64({iteration}, leader)) AS leader"
        )
        contractions.append(
            SizedDataFrame.of(
                _local_representatives(edges, iteration)
                .groupBy("node")
                .agg(representative)
            )
        )
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = lookup_join(
                contracted,
                contractions[-1].renamed(endpoint, f"{endpoint}_leader"),
                [endpoint],
                "inner",
                keys_from=edges,
            )
        edges, edge_count = _distinct_links(
            contracted.selectExpr("a_leader AS a", "b_leader AS b")
        )

    # Resolve in reverse order so each join is bounded by the size of its own iteration.
    representatives = None
    for contraction in reversed(contractions):
        representatives = (
            contraction
            if representatives is None
            else SizedDataFrame.of(_follow(contraction.rows, representatives))
        )
    labelled = nodes.selectExpr("*", "node AS leader")
    labelled = materialize(
        labelled if representatives is None else _follow(labelled, representatives)
    )
    components = labelled.groupBy("leader").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return lookup_join(
        labelled, components.where("group_size > 1"), ["leader"]
    ).selectExpr(
        *nodes.columns,
        "coalesce(group_id, node) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow each `node`'s `successor` to the end of its chain. The graph must be acyclic.

    Returns `node`, the terminal node's `payload`, and `hops`, the number of nodes on the path including
    both ends. Uses pointer jumping: each iteration doubles the distance covered and joins only
    unresolved chains.
    """
    paths = SizedDataFrame.of(
        nodes.selectExpr("node", "successor", "payload", "1L AS hops")
    )
    while not (unresolved := paths.rows.where("successor IS NOT NULL")).isEmpty():
        successors = paths.renamed(
            "successor", "next_successor", "next_payload", "next_hops"
        )
        extended = lookup_join(
            unresolved, successors, ["successor"], "inner"
        ).selectExpr(
            "node",
            "next_successor AS successor",
            "next_payload AS payload",
            "hops + next_hops AS hops",
        )
        paths = SizedDataFrame.of(
            paths.rows.where("successor IS NULL").unionByName(extended)
        )
    return paths.rows.drop("successor")


def _local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the lowest-hash node (`leader`) of its component within each block of edges."""

    # Nested so it is pickled by value and executors do not need this package installed.
    def find_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(itertools.islice(batches, BATCHES_PER_BLOCK)):
            a, b, a_hash, b_hash = (
                column.to_numpy() for column in pa.Table.from_batches(block).columns
            )
            _, first_indices, ranks = np.unique(
                np.append(a_hash, b_hash), return_index=True, return_inverse=True
            )
            nodes = np.append(a, b)[first_indices]
            endpoints = ranks.reshape(2, -1)
            parent = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([nodes, nodes[parent]], names=["node", "leader"])

    hashed = edges.selectExpr(
        "a",
        "b",
        *(
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash"
            for endpoint in ("a", "b")
        ),
    )
    return hashed.mapInArrow(find_representatives, "node BIGINT, leader BIGINT")


def _distinct_links(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    materialized, metrics = materialize_with_metrics(canonical_edges, count="count(*)")
    return materialized, metrics["count"]


def _follow(df: DataFrame, representatives: SizedDataFrame) -> DataFrame:
    """Replace each `leader` with its representative from later iterations, if any."""
    joined = lookup_join(df, representatives.renamed("leader", "_later"), ["leader"])
    return joined.withColumn("leader", F.expr("coalesce(_later, leader)")).select(
        *df.columns
    )
