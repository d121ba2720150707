"""A document quality classifier that uses multiple-instance learning over passages.

Labels are document-level only. Passages are encoded independently and pooled with gated attention
before scoring, so a low-quality section of a long text is not averaged away.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.attention import GatedAttention, train
from rowtide.llm.batches import (
    TokenizedTexts,
    flatten_bytes,
    start_offsets,
    text_chunks,
)
from rowtide.llm.frames import bounded_sample, scratch_tables, sanitized_text

# Maximum words per passage. Each text is split into passages of nearly equal length.
PASSAGE_WORDS = 48

# Byte classes used as passage features. All remaining ASCII bytes are control characters.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    b" ",
    b"\n",
    b"\t\v\f\r",
    *(char.encode() for char in string.punctuation),
)
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 32

_CLASS_COUNT = len(BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
NUM_FEATURES = _CLASS_COUNT + MAX_WORD_LENGTH + WORD_BUCKETS + 4


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Features are square roots of proportions: histograms of byte classes, word lengths and hashed words;
    the rates of duplicate words, duplicate bigrams and consecutive repeated words within the passage; and
    its length relative to a full passage. A text with no words counts as one passage.
    """
    words = TokenizedTexts.of(texts)
    passage_counts = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    first_passages = start_offsets(passage_counts)
    num_passages = int(passage_counts.sum())
    word_positions = (
        np.arange(len(words.codes)) - start_offsets(words.per_text)[words.owners]
    )
    passage_ids = (
        first_passages[words.owners]
        + word_positions * passage_counts[words.owners] // words.per_text[words.owners]
    )

    def compute_histograms(
        row_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, offsets = flatten_bytes(texts)
    word_starts, word_ends = _word_bounds(data, offsets)
    is_passage_start = np.diff(passage_ids, prepend=-1) > 0
    passage_starts = np.zeros(num_passages, np.int64)
    passage_starts[passage_ids[is_passage_start]] = word_starts[is_passage_start]
    passage_starts[first_passages] = offsets[:-1]
    byte_passage_ids = np.repeat(
        np.arange(num_passages), np.diff(passage_starts, append=len(data))
    )

    hashes = words.hashes
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)
    prev_hashes = np.where(is_passage_start, np.uint64(0), np.roll(hashes, 1))
    repetition_counts = [
        _count_duplicate_hashes(passage_ids, hashes, num_passages),
        _count_duplicate_hashes(
            passage_ids, hashes + prev_hashes * np.uint64(3), num_passages
        ),
        np.bincount(passage_ids[hashes == prev_hashes], minlength=num_passages),
    ]
    features = [
        compute_histograms(byte_passage_ids, _BYTE_TO_CLASS.take(data), _CLASS_COUNT),
        compute_histograms(
            passage_ids,
            np.minimum(word_ends - word_starts, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
        ),
        compute_histograms(
            passage_ids,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
            WORD_BUCKETS,
        ),
        *(counts / np.maximum(passage_lengths, 1) for counts in repetition_counts),
        passage_lengths / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32), passage_counts


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_passages: int = 150_000,
) -> GatedAttention:
    """Train a classifier on `labels` (`doc_id` and a `label` of 0 or 1), using only text features.

    The model is fitted on a deterministic sample of whole labelled documents, limited to `max_documents`
    documents and `max_passages` passages in total. Null labels and ids are dropped, and multiple labels
    for the same id are averaged. With no training data, every text scores 0.5.
    """
    doc_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                features, counts = encode_passages(batch["text"][chunk])
                bags = pa.array(
                    [
                        bag.tobytes()
                        for bag in np.split(features, start_offsets(counts)[1:])
                    ]
                )
                yield batch[chunk].drop_columns("text").append_column(
                    "passages", counts
                ).append_column("bag", bags)

    with scratch_tables(docs.sparkSession, "quality") as write_scratch:
        sample = F.broadcast(
            bounded_sample(write_scratch(doc_labels), F.col("doc_id"), max_documents)
        )
        texts = docs.select("doc_id", sanitized_text().alias("text")).join(
            sample, "doc_id"
        )
        texts = texts.select(
            F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
        )
        encoded = write_scratch(
            texts.mapInArrow(
                encode_batches, "draw BIGINT, label DOUBLE, passages BIGINT, bag BINARY"
            )
        )
        train_sample = _sample_within_budget(
            encoded.dropDuplicates(["draw"]), max_documents, max_passages
        )
        train_table = train_sample.toArrow()
    order = pc.sort_indices(train_table["draw"]).to_numpy()
    bags = [
        np.frombuffer(train_table["bag"][row].as_buffer(), np.float32).reshape(
            -1, NUM_FEATURES
        )
        for row in order
    ]
    return train(bags, train_table["label"].to_numpy()[order], NUM_FEATURES)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Add `quality_score`, the probability of label 1, predicted solely from the passages of `text`.

    Null and empty texts are scored as a single all-zero passage, and long texts are not truncated. Rows,
    including duplicates, are scored independently without a shuffle; empty input gives empty output.
    Other columns pass through, but an existing `quality_score` column is replaced.
    """

    @F.arrow_udf("double")
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts):
                yield pa.array(model.forward(*encode_passages(texts[chunk])).scores)

    return docs.withColumn("quality_score", quality_score(sanitized_text()))


def _sample_within_budget(
    encoded: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Select the documents with the smallest `draw` hash, up to the document and passage limits."""
    encoded = encoded.where(F.col("passages") <= max_passages)
    sizes = (
        encoded.select("draw", "passages")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["passages"].to_numpy()) <= max_passages
    ]
    return (
        encoded.where(F.col("draw") <= int(selected_hashes[-1]))
        if len(selected_hashes)
        else encoded
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _count_duplicate_hashes(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count the duplicate hashes in each passage, excluding first occurrences."""
    keys = np.sort(passage_ids << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages)
