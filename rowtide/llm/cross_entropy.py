"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Both models are word bigram models over the full corpus vocabulary, with the same smoothing:

    P(word | context) = (count(context, word) + prior * P(word)) / (count(context) + prior)

Counts are not pruned, and the models are never collected on one node. Instead, bigram occurrences
are sharded by word. Each shard can then count its bigrams and words locally, which gives the
numerator for the current token and the denominator for the next. A document's loss is the sum of
its partial losses across shards. Both shuffles move serialized arrays instead of individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_equal_runs,
    splitmix64,
    group_sorted_batches,
    text_chunks,
)
from rowtide.llm.frames import (
    broadcast_model,
    scratch_tables,
    get_shuffle_parallelism,
    sanitized_text,
)

# Approximate tokens per shard. This bounds the number of distinct bigrams a task holds in memory.
SHARD_TOKENS = 1 << 20
MAX_SHARDS_PER_TASK = 16

# Maximum number of hot words (those exceeding an eighth of a shard) to salt by context to avoid skew.
MAX_SPREAD_WORDS = 1 << 20

# End-of-text token, also used as the context of a text's first word.
BOUNDARY = 0

_PACKET_CODEC = "zstd"
_LOSSES = pa.schema(
    {
        "doc_id": pa.int64(),
        "tokens": pa.int64(),
        "target": pa.float64(),
        "background": pa.float64(),
    }
)


class _Postings(NamedTuple):
    """Columnar bigram postings: how many `times` `word` follows `context` in `doc`, and whether `doc` is a target.

    A context only has to be distinct among the contexts of the same word, so a 32-bit hash is enough.
    """

    word: np.ndarray
    doc: np.ndarray
    context: np.ndarray
    times: np.ndarray
    is_target: np.ndarray
    has_id: np.ndarray

    def counts(self) -> np.ndarray:
        """Return each posting's contribution to the target model (row 0) and the background model (row 1)."""
        return np.stack([self.times * self.is_target, self.times])

    def bigrams(self) -> np.ndarray:
        return splitmix64(self.word) + self.context


_POSTING_TYPES = _Postings(
    *map(np.dtype, (np.uint64, np.int64, np.uint32, np.uint32, np.bool_, np.bool_))
)


@dataclass(frozen=True)
class _Counts:
    """Sorted keys with their counts in the target model (row 0) and the background model (row 1)."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def none(cls) -> _Counts:
        return cls(np.zeros(0, np.uint64), np.zeros((2, 0)))

    def plus(self, keys: np.ndarray, counts: np.ndarray) -> _Counts:
        keys, inverse = np.unique(np.append(self.keys, keys), return_inverse=True)
        return _Counts(
            keys,
            np.stack(
                [np.bincount(inverse, row) for row in np.hstack([self.counts, counts])]
            ),
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[:, np.searchsorted(self.keys, keys)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys) != np.searchsorted(
            self.keys, keys, "right"
        )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus totals and hot word counts, broadcast to every task."""

    tokens: np.ndarray
    vocabulary_size: int
    shards: int
    spread_words: _Counts


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, prior: float = 1000.0
) -> DataFrame:
    """Return `n_tokens`, `target_entropy`, `background_entropy` and the entropy difference `score` per `doc_id`.

    Entropies are in bits per token, and a lower score means the document is closer to the target.
    The background model is trained on all `docs`, and the target model on rows where `is_target` is true
    (null is false). To use a separate target corpus, union it into `docs` first. Unigrams use add-one
    smoothing. Tokens are scored with leave-one-out counts, so training documents get no advantage.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Null and
    empty texts have only that token. Rows with duplicate or null ids are counted individually and
    aggregated by id in the output. With no target rows, the target model is uniform. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.coalesce(is_target, F.lit(False)).alias("is_target"),
    )
    stats = _compute_corpus_stats(texts)
    broadcast_stats = broadcast_model(spark, stats)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_postings(chunk, broadcast_stats.value)
            for chunk in _iter_chunks(batches)
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_partial_losses(
            _compute_shard_losses(batches, broadcast_stats.value, prior),
            broadcast_stats.value.shards,
        )

    num_partitions = max(
        get_shuffle_parallelism(spark), stats.shards // MAX_SHARDS_PER_TASK
    )
    packets = texts.mapInArrow(
        emit_postings, "shard BIGINT, count BIGINT, packet BINARY"
    ).repartition(num_partitions, "shard")
    # Stream each shard twice, first to count and then to score, so it never has to fit in memory.
    two_pass_packets = packets.withColumn(
        "step", F.expr("explode(array(2 * shard, 2 * shard + 1))")
    ).sortWithinPartitions("step")
    partial_losses = two_pass_packets.mapInArrow(
        score_partition, "block BIGINT, report BINARY"
    ).groupBy("block")
    losses = partial_losses.applyInArrow(
        _merge_partial_losses,
        "doc_id BIGINT, tokens BIGINT, target DOUBLE, background DOUBLE",
    )
    return losses.selectExpr(
        "doc_id",
        "tokens AS n_tokens",
        "target / tokens AS target_entropy",
        "background / tokens AS background_entropy",
        "(target - background) / tokens AS score",
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_chunks(batch["text"], 4 * CHUNK_BYTES)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words and append a boundary token to each text."""
    words = TokenizedTexts.of(texts)
    codes = np.insert(
        words.codes, np.cumsum(words.per_text), len(words.vocabulary)
    ).astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), words.per_text + 1)
    return TokenizedTexts(
        codes,
        text_indices,
        words.per_text + 1,
        np.append(words.vocabulary, np.uint64(BOUNDARY)),
    )


def _compute_corpus_stats(texts: DataFrame) -> _CorpusStats:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            tokens = _tokenize(chunk["text"])
            in_target = chunk["is_target"].to_numpy(zero_copy_only=False)[tokens.owners]
            target_counts = np.bincount(
                tokens.codes[in_target], minlength=len(tokens.vocabulary)
            )
            background_counts = np.bincount(tokens.codes)
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.view(np.int64),
                    "target": target_counts,
                    "background": background_counts,
                }
            )

    sum_exprs = [
        F.expr(f"coalesce(sum({model}), 0) AS {model}")
        for model in ("target", "background")
    ]
    with scratch_tables(texts.sparkSession, "vocabulary") as store:
        partial_counts = texts.mapInArrow(
            count_words, "word BIGINT, target BIGINT, background BIGINT"
        )
        vocabulary = store(partial_counts.groupBy("word").agg(*sum_exprs))
        vocabulary_size, target_total, background_total = vocabulary.agg(
            F.count("*"), *sum_exprs
        ).first()
        num_shards = max(
            math.ceil(background_total / SHARD_TOKENS),
            2 * get_shuffle_parallelism(texts.sparkSession),
        )
        hot_words = vocabulary.where(
            F.col("background") > background_total / num_shards / 8
        )
        top_words = (
            hot_words.orderBy(F.desc("background"), "word")
            .limit(MAX_SPREAD_WORDS)
            .toArrow()
        )
    words, *counts = (column.to_numpy() for column in top_words.columns)
    hot_word_counts = _Counts.none().plus(words.view(np.uint64), np.stack(counts))
    return _CorpusStats(
        np.array([[target_total], [background_total]]),
        vocabulary_size,
        num_shards,
        hot_word_counts,
    )


def _serialize_postings(chunk: pa.RecordBatch, stats: _CorpusStats) -> pa.RecordBatch:
    """Build the postings for a chunk of texts and serialize them into one compressed packet per shard."""
    tokens = _tokenize(chunk["text"])
    shape = (len(tokens.vocabulary), len(tokens.vocabulary), len(chunk))
    occurrences = np.ravel_multi_index(
        (tokens.codes, np.roll(tokens.codes, 1), tokens.owners), shape
    )
    distinct, counts = np.unique(occurrences, return_counts=True)
    word, context, row = np.unravel_index(distinct, shape)
    postings = _Postings(
        tokens.vocabulary[word],
        chunk["doc_id"].fill_null(0).to_numpy()[row],
        tokens.vocabulary.astype(np.uint32)[context],
        counts.astype(np.uint32),
        chunk["is_target"].to_numpy(zero_copy_only=False)[row],
        chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)[row],
    )
    shard_keys = np.where(
        stats.spread_words.holds(tokens.vocabulary)[word],
        postings.bigrams(),
        postings.word,
    )
    shard_ids = (shard_keys % np.uint64(stats.shards)).astype(
        np.min_scalar_type(stats.shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    columns = [column[order] for column in postings]
    packets = {"shard": [], "count": [], "packet": []}
    for run in iter_equal_runs(shard_ids):
        packets["shard"].append(int(shard_ids[run.start]))
        packets["count"].append(run.stop - run.start)
        packets["packet"].append(
            pa.compress(
                b"".join(column[run] for column in columns), _PACKET_CODEC, asbytes=True
            )
        )
    return pa.record_batch(packets)


def _deserialize_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[_Postings]:
    """Deserialize a stream of packets, yielding about half a shard of postings at a time."""
    buffer, num_buffered = [], 0
    offsets = np.cumsum([0, *(dtype.itemsize for dtype in _POSTING_TYPES)]).tolist()
    for batch in batches:
        for count, packet in zip(batch["count"].to_pylist(), batch["packet"]):
            data = pa.decompress(
                packet.as_buffer(), count * offsets[-1], _PACKET_CODEC, asbytes=True
            )
            buffer.append(
                [
                    np.frombuffer(data, dtype, count, count * offset)
                    for dtype, offset in zip(_POSTING_TYPES, offsets)
                ]
            )
            if (num_buffered := num_buffered + count) >= SHARD_TOKENS // 2:
                yield _Postings(*map(np.concatenate, zip(*buffer)))
                buffer, num_buffered = [], 0
    if buffer:
        yield _Postings(*map(np.concatenate, zip(*buffer)))


def _count_shard(
    stream: Iterator[_Postings], stats: _CorpusStats
) -> tuple[_Counts, _Counts]:
    """Count a shard's words and bigrams. Hot words use their precomputed global counts."""
    words = stats.spread_words
    bigrams = _Counts.none()
    for postings in stream:
        is_local = ~stats.spread_words.holds(postings.word)
        counts = postings.counts()
        words = words.plus(postings.word[is_local], counts[:, is_local])
        bigrams = bigrams.plus(postings.bigrams(), counts)
    return words, bigrams


def _compute_shard_losses(
    batches: Iterator[pa.RecordBatch], stats: _CorpusStats, prior: float
) -> Iterator[pa.Table]:
    words = bigrams = _Counts.none()
    for step, packets in group_sorted_batches(batches, "step"):
        if step % 2 == 0:
            words, bigrams = _count_shard(_deserialize_postings(packets), stats)
        else:
            yield from (
                _compute_posting_losses(postings, words, bigrams, stats, prior)
                for postings in _deserialize_postings(packets)
            )


def _compute_posting_losses(
    postings: _Postings,
    words: _Counts,
    bigrams: _Counts,
    stats: _CorpusStats,
    prior: float,
) -> pa.Table:
    """Return each posting's token count and its contribution to the document's loss under both models."""
    held_out = postings.counts() > 0
    word_counts = words.of(postings.word) - held_out
    unigram_probs = (word_counts + 1) / (
        stats.tokens - held_out + stats.vocabulary_size
    )
    bits = np.log2(
        (word_counts + prior)
        / (bigrams.of(postings.bigrams()) - held_out + prior * unigram_probs)
    )
    doc_ids = pa.array(postings.doc, mask=~postings.has_id)
    return pa.table(
        [doc_ids, postings.times.astype(np.int64), *(bits * postings.times)],
        schema=_LOSSES,
    )


def _sum_losses_by_document(losses: Iterable[pa.Table]) -> pa.Table:
    by_document = pa.concat_tables(losses).group_by("doc_id", use_threads=False)
    return by_document.aggregate(
        [(name, "sum") for name in _LOSSES.names[1:]]
    ).rename_columns(_LOSSES.names)


def _aggregate_partial_losses(
    losses: Iterator[pa.Table], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's losses by document and serialize them by block, flushing when the buffer is full."""
    totals = _LOSSES.empty_table()
    for batch in losses:
        if len(totals := _sum_losses_by_document([totals, batch])) >= SHARD_TOKENS:
            yield _serialize_by_block(totals, num_blocks)
            totals = _LOSSES.empty_table()
    if len(totals):
        yield _serialize_by_block(totals, num_blocks)


def _serialize_by_block(totals: pa.Table, num_blocks: int) -> pa.RecordBatch:
    block_ids = (
        splitmix64(totals["doc_id"].fill_null(0).to_numpy().view(np.uint64))
        % np.uint64(num_blocks)
    ).view(np.int64)
    rows = totals.append_column("block", pa.array(block_ids)).sort_by(
        [("block", "ascending"), ("doc_id", "ascending")]
    )
    block_ids, (rows,) = (
        rows["block"].to_numpy(),
        rows.drop_columns("block").combine_chunks().to_batches(),
    )
    payloads = {
        int(block_ids[run.start]): rows[run].serialize().to_pybytes()
        for run in iter_equal_runs(block_ids)
    }
    return pa.record_batch({"block": list(payloads), "report": list(payloads.values())})


def _merge_partial_losses(block: pa.Table) -> pa.Table:
    batches = [
        pa.ipc.read_record_batch(payload.as_py(), _LOSSES)
        for payload in block["report"]
    ]
    return _sum_losses_by_document([pa.Table.from_batches(batches)])
