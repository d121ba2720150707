"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012)."""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.batches import iter_equal_runs, group_sorted_batches, start_offsets
from rowtide.llm.frames import bounded_sample, get_shuffle_parallelism
from rowtide.storage.parquet import empty_dataframe
from rowtide.storage.scratch import materialize

# At this radius factor the search is exact: the triangle inequality guarantees no closer entry is missed.
EXACT_RADIUS_FACTOR = 2.0

# Entries reranked per requested neighbour in the first pass, which only needs to estimate a search radius.
FIRST_PASS_FACTOR = 16

# Minimum and maximum shard size. A task holds one shard at a time and processes its queries in blocks.
SHARD_ROWS = (256, 65_536)
PAIRS_PER_BLOCK = 1 << 22

# Codebook size scales with the table, within these bounds, to target ENTRIES_PER_CELL entries per cell.
CENTROIDS = (64, 512)
ENTRIES_PER_CELL = 256

CALIBRATION_QUERIES = 256
KMEANS_STEPS = 15

_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. A cell is a pair of centroids, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Codebooks:
        return cls(
            *(
                _kmeans(half, centroids)
                for half in np.hsplit(sample, [sample.shape[1] // 2])
            )
        )

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the vectors to that half's centroids."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def reach_for(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Return the smallest radius factor that achieves `recall` for queries drawn from the sample."""
        if recall >= 1 or len(sample) <= k:
            return EXACT_RADIUS_FACTOR
        cells = self.cells(sample)
        queries = sample[:CALIBRATION_QUERIES]
        factors = []
        for query, first_dists, second_dists in zip(queries, *self.distances(queries)):
            distances = np.sqrt(_squared_distances(query[None], sample)[0])
            nearest = np.argpartition(distances, k)[: k + 1]
            nearest = nearest[np.argsort(distances[nearest])[1:]]
            if (radius := np.linalg.norm(sample[nearest[-1]] - query)) > 0:
                cell_dists = np.sqrt(first_dists[:, None] + second_dists).ravel()
                factors.append((cell_dists[cells[nearest]] - cell_dists.min()) / radius)
        return (
            float(np.quantile(factors, recall, method="higher"))
            if factors
            else EXACT_RADIUS_FACTOR
        )


def codebook_size(num_vectors: int) -> int:
    """Choose the number of centroids per half for `num_vectors` vectors. Its square is the cell count."""
    return int(np.clip(math.isqrt(num_vectors // ENTRIES_PER_CELL), *CENTROIDS))


def nearest_cells(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield all cells by ascending summed distance, given one query's squared distances to both codebooks."""
    rows = np.argsort(first_dists).tolist()
    columns = np.argsort(second_dists).tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        distance, row, column = heapq.heappop(frontier)
        yield distance, rows[row] * len(columns) + columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )


@dataclass(frozen=True)
class ShardLayout:
    """Partitions index entries, ordered by cell, into equal-sized shards. A large cell spans several shards."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    @cached_property
    def cell_starts(self) -> np.ndarray:
        return start_offsets(self.cell_sizes)

    def visit(
        self,
        first_dists: np.ndarray,
        second_dists: np.ndarray,
        min_entries: int,
        margin: float | None,
    ) -> np.ndarray:
        """Select the nearest cells that together contain at least `min_entries` entries.

        If `margin` is set, select the subsequent cells instead, up to `margin` beyond the nearest cell's distance.
        """
        cells = (
            (dist, cell)
            for dist, cell in nearest_cells(first_dists, second_dists)
            if self.cell_sizes[cell]
        )
        selected = []
        for _, cell in cells:
            selected.append(cell)
            if (min_entries := min_entries - self.cell_sizes[cell]) <= 0:
                break
        if margin is not None:
            max_sq_dist = (
                math.sqrt(first_dists.min() + second_dists.min()) + margin
            ) ** 2
            selected = [
                cell
                for _, cell in itertools.takewhile(
                    lambda candidate: candidate[0] <= max_sq_dist, cells
                )
            ]
        return np.array(sorted(selected), np.int32)

    def by_shard(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group the sorted `cells` by the shards that store their entries, yielding (shard, cells) pairs."""
        starts = self.cell_starts[cells]
        first_shards = starts // self.shard_rows
        shard_counts = (
            (starts + self.cell_sizes[cells] - 1) // self.shard_rows - first_shards + 1
        )
        shards = np.repeat(
            first_shards - start_offsets(shard_counts), shard_counts
        ) + np.arange(shard_counts.sum())
        cells = np.repeat(cells, shard_counts)
        return ((int(shards[run.start]), cells[run]) for run in iter_equal_runs(shards))


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors with their cell and shard assignments, backed by shared storage."""

    entries: DataFrame
    layout: ShardLayout
    width: int
    reach: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        recall: float,
        centroids: int | None,
        sample_rows: int,
    ) -> MultiIndex | None:
        """Index all vectors of the most common dimension. Return None if there are no valid vectors."""
        valid = _filter_valid_vectors(vectors)
        width_counts = valid.groupBy(F.size("vector").alias("width")).count()
        if (
            most_common := width_counts.orderBy(F.desc("count"), "width").first()
        ) is None:
            return None
        valid = valid.where(F.size("vector") == most_common["width"])
        sample = _to_matrix(
            bounded_sample(valid, F.col("id"), sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        codebooks = Codebooks.fit(
            sample, centroids or codebook_size(most_common["count"])
        )

        @F.arrow_udf("long")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(batch)))

        entries = materialize(valid.withColumn("cell", assign_cells("vector")))
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        shard_rows = int(
            np.clip(
                cell_sizes.sum() // get_shuffle_parallelism(vectors.sparkSession),
                *SHARD_ROWS,
            )
        )
        cell_offsets = counts.append_column(
            "start", pa.array(start_offsets(cell_sizes)[counts["cell"].to_numpy()])
        )
        entries = entries.join(
            F.broadcast(vectors.sparkSession.createDataFrame(cell_offsets)), "cell"
        ).selectExpr(
            f"(start + pmod(xxhash64(id), count)) DIV {shard_rows} AS shard",
            "id",
            "vector",
            "array(CAST(cell AS INT)) AS cells",
        )
        radius_factor = codebooks.reach_for(sample, k, recall)
        return cls(
            entries,
            ShardLayout(codebooks, cell_sizes, shard_rows),
            most_common["width"],
            radius_factor,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Search in two passes: estimate each query's radius, then probe the cells within the scaled radius."""
        valid = _filter_valid_vectors(queries).where(F.size("vector") == self.width)
        queries = materialize(valid.groupBy("id").agg(F.min("vector").alias("vector")))
        first_pass = materialize(
            _select_top_k(
                self._rerank(
                    queries.withColumn("radius", F.lit(None).cast("double")), k
                ),
                k,
            )
        )
        radii = first_pass.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.max("score"))
            .otherwise(math.inf)
            .alias("radius")
        )
        second_pass = self._rerank(
            queries.join(radii.hint("merge"), "id", "left").fillna(
                {"radius": math.inf}
            ),
            k,
        )
        return _select_top_k(
            first_pass.drop("rank").unionByName(second_pass), k
        ).orderBy("query_id", "rank")

    def _rerank(self, queries: DataFrame, k: int) -> DataFrame:
        """Route each query to the shards that store its cells, and stream the queries against each shard.

        The `radius` column of `queries` is null in the first pass.
        """
        layout, radius_factor = self.layout, self.reach

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first_dists, second_dists = layout.codebooks.distances(
                    _to_matrix(batch["vector"])
                )
                for row, radius in enumerate(batch["radius"].to_pylist()):
                    margin = (
                        radius if radius in (None, math.inf) else radius * radius_factor
                    )
                    cells = layout.visit(
                        first_dists[row],
                        second_dists[row],
                        FIRST_PASS_FACTOR * k,
                        margin,
                    )
                    if shard_cells := dict(layout.by_shard(cells)):
                        probes = batch.take([row] * len(shard_cells)).append_column(
                            "shard", pa.array(shard_cells.keys())
                        )
                        yield probes.append_column(
                            "cells", pa.array(shard_cells.values())
                        )

        def rerank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard, shard_step = None, None
            for step, group in group_sorted_batches(batches, "step"):
                if step % 2 == 0:
                    shard, shard_step = pa.concat_batches(list(group)), step
                elif step - 1 == shard_step:
                    block_size = max(1, PAIRS_PER_BLOCK // len(shard))
                    blocks = (
                        probes[i : i + block_size]
                        for probes in group
                        for i in range(0, len(probes), block_size)
                    )
                    yield from (_nearest_in_shard(shard, block, k) for block in blocks)

        schema = "id BIGINT, vector ARRAY<DOUBLE>, radius DOUBLE, shard BIGINT, cells ARRAY<INT>"
        probes = queries.select("id", "vector", "radius").mapInArrow(
            generate_probes, schema
        )
        entries_and_probes = self.entries.withColumn(
            "step", F.col("shard") * 2
        ).unionByName(
            probes.withColumn("step", F.col("shard") * 2 + 1), allowMissingColumns=True
        )
        partitioned = entries_and_probes.repartition(
            get_shuffle_parallelism(queries.sparkSession), "shard"
        )
        partitioned = partitioned.sortWithinPartitions("step", F.col("cells")[0])
        return partitioned.mapInArrow(
            rerank_partition, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.99,
    centroids: int | None = None,
    sample_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate `k` nearest `vectors` as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    Euclidean distance, ties are broken by the smaller id, and a query's own id is excluded.

    Each half's codebook has `centroids` centroids (by default scaled to the table size) and is fitted
    on at most `sample_rows` vectors. All vectors are indexed.

    A query probes cells in order of summed distance and reranks all their entries. The cutoff is a
    distance rather than a candidate count: the distance to the nearest cell plus a multiple of the distance
    to the k-th neighbour. That factor is calibrated by brute force on the sample to achieve `recall`;
    a recall of 1 makes the search exact.

    Rows are skipped if the id is null, or if the vector is null, all zeros, not of the most common
    dimension, or contains a null or non-finite value. A duplicate vector id is returned once, at its
    minimum distance; a duplicate query id is searched once, using its minimum vector. If either input
    is empty, so is the result.
    """
    index = MultiIndex.build(vectors, k, recall, centroids, sample_rows)
    return (
        empty_dataframe(vectors.sparkSession, _RESULT_SCHEMA)
        if index is None
        else index.search(queries, k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.where(
        f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
    )


def _nearest_in_shard(
    shard: pa.RecordBatch, probes: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each probe's `k` nearest entries by exact distance, restricted to its cells and radius."""
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(probes["vector"])
    radii = probes["radius"].fill_null(math.inf).to_numpy()
    # Prefilter each cell's entries with one matrix product; the tolerance covers its rounding error.
    limits = radii**2 + 1e-9 * (radii + np.linalg.norm(queries, axis=1)) ** 2
    in_radius = np.zeros((len(probes), len(shard)), bool)
    for entries, probe_idx in _iter_probed_cells(shard, probes):
        in_radius[probe_idx, entries] = (
            _squared_distances(queries[probe_idx], vectors[entries])
            <= limits[probe_idx, None]
        )
    results = []
    for query_id, query, mask in zip(probes["id"].to_numpy(), queries, in_radius):
        candidates = np.flatnonzero(mask & (ids != query_id))
        scores = np.linalg.norm(vectors[candidates] - query, axis=1)
        order = np.lexsort((ids[candidates], scores))
        top_k = order[
            np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
        ]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _iter_probed_cells(
    shard: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the shard row slice and probe indices for each probed cell. `shard` must be sorted by cell."""
    shard_cells = shard["cells"].flatten().to_numpy()
    probed_cells = probes["cells"].flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    probe_idx = pc.list_parent_indices(probes["cells"]).to_numpy()[order]
    for run in iter_equal_runs(probed_cells):
        yield slice(
            *np.searchsorted(
                shard_cells, [probed_cells[run.start], probed_cells[run.start] + 1]
            )
        ), probe_idx[run]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduped = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0)


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first distinct points. Assumes `points` is in random order."""
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(unique_indices)[:num_clusters]]
    for _ in range(KMEANS_STEPS):
        assignments = np.eye(len(centroids))[
            _squared_distances(points, centroids).argmin(axis=1)
        ]
        cluster_sizes = assignments.sum(axis=0)[:, None]
        centroids = np.where(
            cluster_sizes > 0,
            assignments.T @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids
