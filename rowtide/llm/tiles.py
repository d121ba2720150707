"""Run set similarity search within groups using count-vector R-trees, split into tiles that each fit one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import iter_equal_runs, flatten_bytes
from rowtide.llm.count_tree import (
    CountTree,
    find_connected_components,
    count_vector,
    sum_neighbour_weights,
)
from rowtide.llm.frames import Materializer
from rowtide.operators.skew import lookup_join

# Target size of a group slice, in sets or in total set elements, whichever limit is reached first.
SLICE_SETS = 1024
SLICE_MEMBERS = 1 << 20

# When the full sets are available, widen the count vectors by this factor for a tighter bound.
REFINEMENT = 8

# The tile id for the slice pair (`own`, `other`), and the side of that tile that `own` is on.
_TILE = "xxhash64(group, least(own, other), greatest(own, other)) AS tile"
_SIDE = "CAST(sign(own - other) AS INT) AS side"


def link_within_groups(
    members: DataFrame,
    points: DataFrame,
    threshold: Fraction,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of each group's similarity graph.

    `members` has columns `group`, `node`, `width` and `size`. `points` is keyed by `node` and `width`,
    and has `size` plus either `counts`, which yields candidate pairs, or `shingles`, which yields
    verified pairs.

    Large groups are split into slices, and the group's smallest node is replicated to each as a pivot.
    Members linked to the pivot need no further comparison with each other, so a group of near-duplicates
    takes linear work. The remaining members are then compared against every slice, so no pair is missed.
    """
    members = materialize(members).withColumn("load", _slice_weight())
    groups = members.groupBy("group").agg(
        F.expr("count(*) AS count"),
        F.expr("min(node) AS pivot"),
        F.expr("ceil(sum(load)) AS slices"),
    )
    members = materialize(
        lookup_join(
            members, groups.where("count > 1").drop("count"), ["group"], "inner"
        )
    )
    slice_expr = "explode(IF(node = pivot, sequence(0, slices - 1), array(pmod(xxhash64(node), slices))))"
    slices = members.selectExpr("*", f"{slice_expr} AS slice")
    slices = slices.selectExpr(
        "xxhash64(group, slice) AS tile", "node", "width", "node AS label", "0 AS side"
    )
    links = materialize(_find_links_in_tiles(slices, points, threshold))

    large_groups = members.where("slices > 1")
    if large_groups.isEmpty():
        return links
    return links.unionByName(
        materialize(
            _find_links_in_tiles(
                _build_cross_slice_tiles(large_groups, links, materialize),
                points,
                threshold,
            )
        )
    )


def count_within_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each `fingerprint` with similar sets in its group, return the sum of their `copies` as `partners`.

    `sets` must be deduplicated and have columns `group`, `fingerprint`, `copies`, `size` and `shingles`. Each
    pair of slices in a group is compared in one tile, and tasks emit one partial sum per set rather than pairs.
    """
    groups = sets.groupBy("group").agg(
        F.expr("count(*) AS count"),
        F.ceil(F.sum(_slice_weight())).alias("slices"),
        F.expr("shiftleft(1, CAST(ceil(log2(avg(size))) AS INT)) AS width"),
    )
    members = lookup_join(
        sets, groups.where("count > 1").drop("count"), ["group"], "inner"
    )
    own_slice = "pmod(xxhash64(fingerprint), slices) AS own"
    other_slices = "explode(sequence(0, slices - 1)) AS other"
    tiles = members.selectExpr("*", own_slice, other_slices)
    tiles = tiles.selectExpr(
        _TILE, _SIDE, "width", "fingerprint", "copies", "size", "shingles"
    )
    partial_sums = _map_tiles(
        tiles,
        lambda rows: _sum_neighbour_copies(rows, threshold),
        "fingerprint BINARY, partners BIGINT",
    )
    return partial_sums.groupBy("fingerprint").agg(F.expr("sum(partners) AS partners"))


def _slice_weight() -> Column:
    """Return the fraction of a slice's capacity that a set uses, based on its `size`."""
    return F.greatest(F.lit(1 / SLICE_SETS), F.col("size") / SLICE_MEMBERS)


def _build_cross_slice_tiles(
    members: DataFrame, links: DataFrame, materialize: Materializer
) -> DataFrame:
    """Pair each slice of the members that are not yet linked to their pivot with every other slice."""
    pivot_links = links.selectExpr(
        "a AS node", "b AS pivot", "true AS reached"
    ).distinct()
    members = members.join(pivot_links.hint("merge"), ["node", "pivot"], "left")
    members = materialize(
        members.withColumn("loose", F.expr("reached IS NULL AND node <> pivot"))
    )
    slice_counts = members.groupBy("group").agg(
        F.expr("ceil(sum(IF(loose, load, 0))) AS loose_slices"),
        F.expr("ceil(sum(IF(loose, 0, load))) AS held_slices"),
    )
    own_slice = "IF(loose, pmod(xxhash64(node), loose_slices), loose_slices + pmod(xxhash64(node), held_slices))"
    other_slices = "explode(sequence(0, loose_slices + IF(loose, held_slices, 0) - 1))"
    paired = lookup_join(
        members, slice_counts.where("loose_slices > 0"), ["group"], "inner"
    )
    paired = paired.selectExpr("*", f"{own_slice} AS own", f"{other_slices} AS other")
    return paired.selectExpr(
        _TILE, "node", "width", "IF(loose, node, pivot) AS label", _SIDE
    )


def _find_links_in_tiles(
    tiles: DataFrame, points: DataFrame, threshold: Fraction
) -> DataFrame:
    tile_points = tiles.join(points.hint("merge"), ["node", "width"]).drop("node")
    return _map_tiles(
        tile_points, lambda rows: _spanning_links(rows, threshold), "a BIGINT, b BIGINT"
    )


def _map_tiles(
    tiles: DataFrame, search: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `search` to batches of complete tiles of the same width, sorted by tile and size."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            for run in iter_equal_runs(rows["width"].to_numpy()):
                yield search(rows[run])

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "width", "tile", "size"
    )
    return sorted_tiles.mapInArrow(search_tiles, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches on tile boundaries, so no tile is split and many small tiles can share one tree."""
    pending = None
    for batch in batches:
        if pending is not None:
            carryover_count = np.count_nonzero(
                pending["tile"].to_numpy() == batch["tile"][0].as_py()
            )
            yield pending[: len(pending) - carryover_count]
            batch = pa.concat_batches(
                [pending[len(pending) - carryover_count :], batch]
            )
        pending = batch
    if pending is not None:
        yield pending


def _spanning_links(rows: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    if "shingles" in rows.column_names:
        sets, vectors = _sets_and_vectors(
            rows["shingles"], rows["width"][0].as_py() * REFINEMENT
        )
    else:
        sets = None
        vectors = flatten_bytes(rows["counts"])[0].reshape(len(rows), -1)
    tree = CountTree(rows["tile"].to_numpy(), rows["size"].to_numpy(), vectors)
    nodes, labels = np.unique(rows["label"].to_numpy(), return_inverse=True)
    roots = nodes[
        find_connected_components(
            tree, labels, rows["side"].to_numpy(), threshold, sets
        )
    ]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _sum_neighbour_copies(rows: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    sets, vectors = _sets_and_vectors(rows["shingles"], rows["width"][0].as_py())
    tree = CountTree(rows["tile"].to_numpy(), rows["size"].to_numpy(), vectors)
    neighbour_copies = sum_neighbour_weights(
        tree, rows["copies"].to_numpy(), rows["side"].to_numpy(), threshold, sets
    )
    return pa.record_batch(
        {"fingerprint": rows["fingerprint"], "partners": neighbour_copies}
    ).filter(neighbour_copies > 0)


def _sets_and_vectors(
    shingles: pa.Array, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    data, offsets = flatten_bytes(shingles)
    sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    return sets, np.stack([count_vector(shingle_set, width) for shingle_set in sets])
