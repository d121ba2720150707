"""Count byte-level BPE tokens with vectorized merges over flat arrays of all pre-tokens in a batch."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.llm.batches import CHUNK_BYTES, flatten_bytes, start_offsets, text_chunks
from rowtide.llm.frames import broadcast_model, sanitized_text

# The byte-level BPE pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Fast path: these words are already a single pre-token, so they skip pre-tokenization in Python.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, vocabulary_file: str, folder: str | None = None
) -> DataFrame:
    """Add `n_tokens`: the token count of each `text` under a byte-level BPE vocabulary.

    `vocabulary_file` is a `tokenizers` JSON file, resolved against `folder`, which defaults to
    TOKENIZER_DIR. Counts match that library's, excluding added BOS and EOS tokens. A special token
    that appears literally in a text counts as one token.

    Null and empty texts count as 0, and long texts are not truncated. Rows are counted independently,
    including duplicates, so there is no shuffle and empty input yields empty output. Other columns pass
    through, but an existing `n_tokens` column is overwritten.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), vocabulary_file)
    broadcast_merges = broadcast_model(docs.sparkSession, MergeTable.load(path))

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunks(texts, 2 * CHUNK_BYTES):
                yield pa.array(broadcast_merges.value.count(texts[chunk]))

    return docs.withColumn("n_tokens", token_count(sanitized_text()))


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules stored as arrays. Symbols 0 to 255 are bytes; a pair is packed as `left << 32 | right`."""

    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_by_rank: np.ndarray
    special: regex.Pattern
    starts_word: np.ndarray

    @classmethod
    def load(cls, path: Path) -> MergeTable:
        spec = json.loads(path.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        symbols = {char: byte for byte, char in enumerate(_byte_alphabet())}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        merged = [
            symbols.setdefault(left + right, len(symbols)) for left, right in merges
        ]
        # The last pair is a sentinel that keeps binary search results in bounds.
        pairs = np.array(
            [*(symbols[left] << 32 | symbols[right] for left, right in merges), 1 << 62]
        )
        order = np.argsort(pairs)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        special_pattern = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        starts_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
        )
        return cls(
            pairs[order],
            order.astype(np.int32),
            np.array(merged, np.int32),
            special_pattern,
            starts_word,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Each distinct word in the batch is tokenized only once."""
        words, text_offsets = _split_at_word_boundaries(texts, self.starts_word)
        encoded = words.dictionary_encode()
        is_simple = pc.match_substring_regex(
            encoded.dictionary, _SIMPLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        pre_tokens, word_offsets, special_counts = self._cut(
            encoded.dictionary.filter(~is_simple)
        )
        sequences = pa.concat_arrays(
            [pre_tokens, encoded.dictionary.filter(is_simple)]
        ).dictionary_encode()
        data, offsets = flatten_bytes(sequences.dictionary)
        tokens_per_pre_token = self.surviving_symbols(data, np.diff(offsets))[
            sequences.indices.to_numpy()
        ]
        tokens_per_word = np.empty(len(is_simple), np.int64)
        tokens_per_word[is_simple] = tokens_per_pre_token[len(pre_tokens) :]
        tokens_per_word[~is_simple] = (
            _range_sums(tokens_per_pre_token, word_offsets) + special_counts
        )
        return _range_sums(tokens_per_word[encoded.indices.to_numpy()], text_offsets)

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the flattened pre-tokens, each word's offsets into them, and each word's special token count."""
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words.to_numpy(zero_copy_only=False):
            parts = self.special.split(word)
            for part in parts:
                pre_tokens += _pre_tokenize(part)
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        return (
            pa.array(pre_tokens, pa.large_string()),
            np.array(offsets),
            np.array(special_counts, np.int64),
        )

    def surviving_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each non-empty byte sequence after all merges are applied.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Only ranks
        adjacent to a merge are recomputed, and finished sequences are dropped from the arrays.
        """
        symbol_counts = lengths.copy()
        active = np.arange(len(lengths))
        symbols = data.astype(np.int32)
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks(symbols, is_last, np.arange(len(symbols)))
        while len(active):
            starts = start_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self.merged_by_rank[ranks[merge_indices]]
            is_last[merge_indices] = is_last[merge_indices + 1]
            keep_mask[merge_indices + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True

            active = active[can_merge]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            symbol_counts[active] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            stale_indices = np.flatnonzero(is_stale[keep_mask])
            ranks[stale_indices] = self._ranks(symbols, is_last, stale_indices)
        return symbol_counts

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            (self.pairs[indices] == pairs) & ~is_last[positions],
            self.pair_ranks[indices],
            _NO_MERGE,
        )


def _pre_tokenize(text: str) -> list[str]:
    """Split by regex, falling back to `tokenizers` for new Unicode letters, on which regex engines disagree."""
    if text.lstrip().isprintable():
        return PRE_TOKEN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _split_at_word_boundaries(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries: the space before a word, or a period or comma after one.

    Returns the flattened segments and each text's offsets into them.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    word_follows = np.append(starts_word.take(data), False)
    word_follows[offsets] = False
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[:-1] = ((data == ord(" ")) | (data == ord("\n"))) & word_follows[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])


def _byte_alphabet() -> list[str]:
    """Return each byte's character in a vocabulary file: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(0x100))
    ]


def _validate_byte_level_bpe(spec: dict, path: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(regex.search(r"[\s.,]", token["content"]) for token in spec["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
