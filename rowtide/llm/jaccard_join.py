"""Exact Jaccard similarity self-join over word shingles, using count-vector R-trees.

1. Encode each text as a count vector and deduplicate identical shingle sets.
2. Block the sets on their rarest shingles (prefix filtering), using enough shingles that two similar
   sets always share one. Blocking only serves to distribute the work across the cluster.
3. Prune pairs with R-trees over each block's count vectors, and group the rest into small clusters.
4. Re-read only the texts in those clusters. Generate candidate pairs with R-trees over finer vectors,
   and verify them against the shingles.

Tasks never emit the full list of pairs, only enough edges to preserve connectivity and, optionally, counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import TokenizedTexts, splitmix64, start_offsets, text_chunks
from rowtide.llm.count_tree import count_vector
from rowtide.llm.frames import (
    Materializer,
    pack_columns,
    filter_by_keys,
    scratch_tables,
    sparse_join,
    unpack_columns,
    sanitized_text,
)
from rowtide.llm.tiles import count_within_groups, link_within_groups
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize

# Maximum average number of shingles per count-vector group; more would loosen the bound.
SHINGLES_PER_GROUP = 8
NARROWEST_VECTOR = 64

# Shingle frequencies are estimated from a 1-in-N sample of texts and stored in a fixed-size table.
# Shingle order does not affect the result, but a good order avoids blocking on boilerplate.
TEXTS_PER_SAMPLED = 16
COMMONNESS_SLOTS = 1 << 23

_SKETCH = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class Shingling:
    """Builds sets of `words`-word shingles, hashed to 64 bits, for matching at a Jaccard `threshold`."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingles. A text with too few words yields a single shingle."""
        tokens = TokenizedTexts.of(texts)
        padded = np.zeros(len(tokens.codes) + (len(texts) + 1) * self.words, np.uint64)
        padded[np.arange(len(tokens.codes)) + tokens.owners * self.words] = (
            tokens.hashes
        )
        shingles = padded[: -self.words]
        for offset in range(1, self.words):
            shingles = splitmix64(shingles) + padded[offset : offset - self.words]
        starts = start_offsets(tokens.per_text + self.words)
        counts = np.maximum(tokens.per_text - self.words + 1, tokens.per_text > 0)
        sorted_hashes = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            for hashes in sorted_hashes
        ]

    def least_overlap(self, size: int) -> int:
        return math.ceil(size * self.threshold)

    def widths(self, size: int) -> list[int]:
        """Return the vector widths for a set and its smaller candidates. Pairs use the smaller set's width."""
        widths, width = [], NARROWEST_VECTOR
        while not widths or widths[-1] * SHINGLES_PER_GROUP < size:
            if width * SHINGLES_PER_GROUP >= self.least_overlap(size):
                widths.append(width)
            width *= 4
        return widths


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words yields one shingle; a null or blank text has no shingles and no links.
    Rows with the same id belong to the same component. Rows with a null id have no links and a null
    component. Long texts are not truncated, empty input gives empty output, and other columns are ignored.

    `count_links` adds `n_links`, the number of other rows linked to each row, including its duplicates.
    Exact duplicates are counted without comparison. Distinct sets in a component must be compared, so the
    cost, although distributed across tasks, is quadratic in the size of a near-duplicate group.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must lie above 0 and at most at 1"
        )
    shingling = Shingling(shingle_words, Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitized_text().alias("text")
    )
    with scratch_tables(docs.sparkSession, "jaccard") as write_scratch:
        sketches = write_scratch(_compute_sketches(texts, shingling))
        valid_sketches = sketches.where("size > 0 AND node IS NOT NULL")
        distinct_sets = write_scratch(
            valid_sketches.groupBy("fingerprint").agg(
                F.expr("min(node) AS node"),
                F.expr("count(*) AS copies"),
                F.expr("first(size) AS size"),
                F.expr("first(vectors) AS vectors"),
            )
        )
        vectors = distinct_sets.selectExpr(
            "node", "size", "explode(vectors) AS counts"
        ).withColumn("width", F.length("counts"))
        candidate_edges = link_within_groups(
            _split_groups_by_width(_build_candidate_blocks(valid_sketches), vectors),
            vectors,
            shingling.threshold,
            write_scratch,
        )
        clusters = write_scratch(_connected_components(candidate_edges))
        shingled = write_scratch(
            _compute_shingles(filter_by_keys(texts, clusters, "node"), shingling)
        )
        shingle_sets = shingled.selectExpr(
            "node", "size", "explode(widths) AS width", "shingles"
        )
        edges = link_within_groups(
            _split_groups_by_width(clusters, vectors),
            shingle_sets,
            shingling.threshold,
            write_scratch,
        )

        components = distinct_sets.join(
            _connected_components(edges).hint("merge"), "node", "left"
        )
        components = components.selectExpr(
            "fingerprint", "copies", "coalesce(leader, node) AS leader"
        )
        output_exprs = [
            "size AS n_shingles",
            "IF(node IS NULL, NULL, coalesce(leader, node)) AS component_id",
        ]
        if count_links:
            components = _with_link_counts(
                write_scratch(components), shingled, shingling.threshold, write_scratch
            )
            output_exprs.append("IF(node IS NULL, 0, coalesce(n_links, 0)) AS n_links")
        labelled = lookup_join(
            sketches.select("node", "size", "fingerprint"),
            components.drop("copies"),
            ["fingerprint"],
        )
        return materialize(labelled.selectExpr("node AS doc_id", *output_exprs))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the minimum id, per `jaccard_components` component. Rows with a null id are kept."""
    components = jaccard_components(docs, shingle_words, threshold).where(
        "doc_id IS NOT NULL"
    )
    duplicates = components.groupBy("doc_id").agg(
        F.expr("min(component_id) = doc_id AS leads"), F.expr("count(*) AS rows")
    )
    duplicates = materialize(duplicates.where("NOT leads OR rows > 1"))
    packed = pack_columns(docs, doc_id=F.col("doc_id").cast("long"))
    deduped = sparse_join(packed, duplicates.select("doc_id"), "doc_id", "left_anti")
    if not (canonical_ids := duplicates.where("leads")).isEmpty():
        min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        deduped = deduped.unionByName(
            filter_by_keys(packed, canonical_ids, "doc_id")
            .groupBy("doc_id")
            .agg(min_row)
        )
    return unpack_columns(deduped)


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingling: Shingling
) -> Iterator[tuple[pa.Array, list]]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            yield batch["node"][chunk], shingling.sets(batch["text"][chunk])


def _estimate_frequency_levels(texts: DataFrame, shingling: Shingling) -> np.ndarray:
    """Estimate a log2 shingle frequency level for each hash slot, with 0 for rare shingles.

    Executors aggregate counts by slot, so the driver collects at most five bytes per slot for any corpus size.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingle_sets in _iter_shingle_sets(batches, shingling):
            yield pa.record_batch(
                {"shingle": np.concatenate(shingle_sets).view(np.int64)}
            )

    sample = texts.where(F.pmod(F.xxhash64("node"), F.lit(TEXTS_PER_SAMPLED)) == 0)
    counts = (
        sample.mapInArrow(explode_shingles, "shingle BIGINT")
        .groupBy("shingle")
        .count()
        .where("count > 1")
    )
    by_slot = counts.groupBy(F.expr(f"INT(pmod(shingle, {COMMONNESS_SLOTS})) AS slot"))
    slot_levels = by_slot.agg(F.expr("TINYINT(log2(max(count))) AS level")).toArrow()
    levels = np.zeros(COMMONNESS_SLOTS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return levels


def _compute_sketches(texts: DataFrame, shingling: Shingling) -> DataFrame:
    frequency_levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, shingling)
    )

    def build_sketch(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        frequency_order = np.argsort(
            frequency_levels.value[shingles & np.uint64(COMMONNESS_SLOTS - 1)],
            kind="stable",
        )
        prefix = shingles[frequency_order[: size - shingling.least_overlap(size) + 1]]
        vectors = [
            count_vector(shingles, width).tobytes() for width in shingling.widths(size)
        ]
        return size, xxhash.xxh3_128_digest(shingles), prefix.view(np.int64), vectors

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingle_sets in _iter_shingle_sets(batches, shingling):
            yield pa.record_batch(
                [nodes, *map(list, zip(*map(build_sketch, shingle_sets)))],
                schema=_SKETCH,
            )

    schema = "node BIGINT, size BIGINT, fingerprint BINARY, rarest ARRAY<BIGINT>, vectors ARRAY<BINARY>"
    return texts.mapInArrow(sketch_texts, schema)


def _build_candidate_blocks(sketches: DataFrame) -> DataFrame:
    """Pair each `node` with the `leader` (minimum node id) of every prefix shingle it shares.

    Keying blocks by leader collapses the many shingles shared by near-duplicates into a single block.
    """
    postings = sketches.selectExpr("node", "explode(rarest) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(node) AS leader"), F.expr("count(*) AS count")
    )
    shared_shingles = shingle_stats.where("count > 1").drop("count")
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .select("node", "leader")
        .distinct()
    )


def _split_groups_by_width(groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split each `leader` group by the vector width of its members."""
    members = groups.join(vectors.select("node", "width", "size").hint("merge"), "node")
    return members.selectExpr(
        "xxhash64(leader, width) AS group", "node", "width", "size"
    )


def _compute_shingles(texts: DataFrame, shingling: Shingling) -> DataFrame:
    def shingle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingle_sets in _iter_shingle_sets(batches, shingling):
            sizes = list(map(len, shingle_sets))
            columns = {
                "node": nodes,
                "size": sizes,
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "widths": pa.array(map(shingling.widths, sizes), pa.list_(pa.int32())),
                "shingles": pa.array(
                    map(np.ndarray.tobytes, shingle_sets), pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    schema = "node BIGINT, size BIGINT, fingerprint BINARY, widths ARRAY<INT>, shingles BINARY"
    return texts.mapInArrow(shingle_texts, schema)


def _with_link_counts(
    components: DataFrame,
    shingled: DataFrame,
    threshold: Fraction,
    write_scratch: Materializer,
) -> DataFrame:
    """Add `n_links` to each distinct set: the number of other rows with an identical or similar set."""
    distinct_sets = shingled.select("fingerprint", "size", "shingles").dropDuplicates(
        ["fingerprint"]
    )
    distinct_sets = write_scratch(
        distinct_sets.join(
            components.withColumnRenamed("leader", "group").hint("merge"), "fingerprint"
        )
    )
    with_counts = components.join(
        count_within_groups(distinct_sets, threshold).hint("merge"),
        "fingerprint",
        "left",
    )
    return with_counts.selectExpr(
        *components.columns, "copies - 1 + coalesce(partners, 0) AS n_links"
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `leader`, the minimum node id in its connected component."""
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    return connected_components(nodes, edges).selectExpr("node", "group_id AS leader")
