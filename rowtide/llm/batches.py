"""Executor-side helpers for Arrow batches: size-bounded chunking, tokenization and grouping by sorted key."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds worker memory, since intermediate arrays take tens of bytes per byte of text.
CHUNK_BYTES = 1 << 20


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole, non-null texts whose start offsets are within `chunk_bytes` of each other."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return iter_equal_runs(start_offsets(lengths) // chunk_bytes)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence after concatenation (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries, len(values)] if len(values) else [])
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by the sorted integer column `key`, yielding each value with an iterator over its batches."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            values = batch[key].to_numpy()
            yield from (
                (int(values[run.start]), batch[run]) for run in iter_equal_runs(values)
            )

    for value, group in itertools.groupby(split_batches(), key=lambda pair: pair[0]):
        yield value, (batch for _, batch in group)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers that mixes all their bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens for a batch of texts, split on ASCII whitespace with A-Z lowercased."""

    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts. `codes` index the 64-bit hashes in `vocabulary`, and `owners` index `texts`."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        text_idx = pc.list_parent_indices(tokens).to_numpy()[is_nonempty]
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        unique_tokens = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
        )
        return cls(
            encoded.indices.to_numpy(),
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
            vocabulary,
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]
