"""Detect credentials using base regex rules and formats learned from their matches."""

from __future__ import annotations

import bisect
import functools
import itertools
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.automata import END, BYTE_TO_SYMBOL, NUM_SYMBOLS, Automaton, to_symbols
from rowtide.llm.batches import flatten_bytes, text_chunks
from rowtide.llm.frames import (
    bounded_sample,
    broadcast_model,
    pack_columns,
    scratch_tables,
    unpack_columns,
    sanitized_text,
)

# Rule name -> (pattern, minimum secret length). The last capture group of each pattern is the secret.
BASE_RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# The kind assigned to findings detected only by a learned format.
LEARNED_KIND = "format"

# Longer secrets are still detected, but are excluded from the training examples.
MAX_EXAMPLE_LENGTH = 1024

_KINDS = [*BASE_RULES, LEARNED_KIND]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SPANS_DDL = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_TRAINING_DATA_SCHEMA = pa.schema(
    {
        "label": pa.string(),
        "credential": pa.string(),
        "pair": pa.int64(),
        "count": pa.int64(),
    }
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CredentialFormats:
    """One automaton per credential label, a background model of ordinary text, and the minimum credential length."""

    formats: dict[str, Automaton]
    ordinary: Automaton
    shortest: int

    def candidates(self, text: str) -> Iterator[re.Match]:
        """Find every run of credential characters that meets the minimum length."""
        return re.finditer(
            rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{{{self.shortest - 1},}}(?<!\.)=*",
            text,
        )

    def score(self, candidate: str) -> float:
        """Return the log-likelihood ratio, in nats, of the best-fitting format versus ordinary text.

        Returns -inf if no format fits the candidate better than uniformly random characters.
        """
        symbols = to_symbols(candidate)
        best = max(
            (automaton.log_likelihood(symbols) for automaton in self.formats.values()),
            default=-math.inf,
        )
        return (
            best - self.ordinary.log_likelihood(symbols)
            if best > -len(symbols) * math.log(NUM_SYMBOLS)
            else -math.inf
        )


def learn_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_label: int = 2000,
) -> CredentialFormats:
    """Learn credential formats from the base rule matches in `docs`, labelled by rule name.

    `credentials` optionally adds known examples, with columns `label` and `credential`. Each label's automaton
    is fitted on at most `examples_per_label` distinct examples; the background model is fitted on all docs.
    The minimum credential length is the smallest of the base rule minimums and the example lengths.
    """
    schema = "label STRING, credential STRING, pair BIGINT, count BIGINT"
    with scratch_tables(docs.sparkSession, "secrets") as materialize:
        training_data = materialize(
            docs.select(sanitized_text().alias("text")).mapInArrow(
                _extract_training_data, schema
            )
        )
        bigrams = (
            training_data.where("pair IS NOT NULL")
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        bigram_counts = np.bincount(
            bigrams["pair"].to_numpy(), bigrams["count"].to_numpy(), NUM_SYMBOLS**2
        )

        examples = training_data.select("label", "credential")
        if credentials is not None:
            examples = examples.unionByName(credentials.select("label", "credential"))
        examples = (
            examples.dropna()
            .where(F.length("credential").between(1, MAX_EXAMPLE_LENGTH))
            .distinct()
        )
        # Exclude padding and leading or trailing dots, to match how candidates are measured.
        length = F.greatest(F.length(F.btrim("credential", F.lit(".="))), F.lit(1))
        min_lengths = dict(examples.groupBy("label").agg(F.min(length)).collect())
        formats = {}
        for label in sorted(min_lengths):
            sample = bounded_sample(
                examples.where(F.col("label") == label),
                F.col("credential"),
                examples_per_label,
            )
            formats[label] = Automaton.learn(row.credential for row in sample.collect())
    min_length = min(
        [*min_lengths.values(), *(rule_min for _, rule_min in BASE_RULES.values())]
    )
    return CredentialFormats(formats, Automaton.of_pairs(bigram_counts), min_length)


def scan_secrets(
    docs: DataFrame, formats: CredentialFormats | None = None, min_score: float = 15.0
) -> DataFrame:
    """Scan `text` and add the detected `secrets` and a `redacted` copy with them replaced by [SECRET].

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. Secrets are sorted by start,
    then kind. All base rule findings are retained, even if they overlap. Any other candidate that is not
    a plain number is added if it scores at least `min_score` under `formats`.
    If `formats` is omitted, it is learned from `docs`.

    Also adds `matches`: the same findings with the same schema, but spanning the full rule match.
    For an assignment, the match starts at the key name, whereas the secret covers only the value.

    Null and empty texts are unchanged and have no secrets; long texts are not truncated. Rows are scanned
    independently, including duplicates, and empty input yields empty output. Other columns pass through
    unless they share a name with an output column.
    """
    broadcast_formats = broadcast_model(
        docs.sparkSession, formats or learn_formats(docs)
    )

    @F.arrow_udf(f"secrets {_SPANS_DDL}, matches {_SPANS_DDL}, redacted STRING")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in text_chunks(batch):
                secrets, matches, redacted = [], [], []
                # Most candidates are repeated words, so cache scores per chunk.
                score = functools.cache(broadcast_formats.value.score)
                for text, base_matches in zip(
                    batch[chunk].to_pylist(), _find_base_matches(batch[chunk])
                ):
                    match_spans = [
                        (kind, *match.span()) for kind, match in base_matches
                    ]
                    value_spans = sorted(
                        (
                            (kind, *match.span(match.lastindex))
                            for kind, match in base_matches
                        ),
                        key=_span_sort_key,
                    )
                    learned_spans = _find_learned_spans(
                        broadcast_formats.value.candidates(text),
                        value_spans,
                        score,
                        min_score,
                    )
                    secrets.append(
                        sorted(value_spans + learned_spans, key=_span_sort_key)
                    )
                    matches.append(
                        sorted(match_spans + learned_spans, key=_span_sort_key)
                    )
                    redacted.append(_redact(text, secrets[-1]) if secrets[-1] else None)
                columns = [
                    pa.array(secrets, _SPANS_TYPE),
                    pa.array(matches, _SPANS_TYPE),
                    pa.array(redacted, pa.string()),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["secrets", "matches", "redacted"]
                )

    scanned = pack_columns(docs, scan=scan(sanitized_text()))
    return unpack_columns(
        scanned,
        secrets=F.col("scan.secrets"),
        redacted=F.coalesce("scan.redacted", "row.text"),
        matches=F.col("scan.matches"),
    )


def _extract_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled credentials, then the partition's symbol bigram counts, in a single pass."""
    counts = np.zeros(NUM_SYMBOLS**2, np.int64)
    symbol_lookup = np.frombuffer(BYTE_TO_SYMBOL, np.uint8).astype(np.int16)
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            texts = batch["text"][chunk]
            data, offsets = flatten_bytes(texts)
            symbols = np.insert(symbol_lookup.take(data), offsets, END)
            counts += np.bincount(
                symbols[:-1] * NUM_SYMBOLS + symbols[1:], minlength=len(counts)
            )
            examples = {
                (kind, match[match.lastindex])
                for matches in _find_base_matches(texts)
                for kind, match in matches
            }
            yield pa.RecordBatch.from_pylist(
                [{"label": kind, "credential": value} for kind, value in examples],
                _TRAINING_DATA_SCHEMA,
            )
    # Ignore runs of non-credential characters, which carry no information about how a candidate starts.
    counts[END * NUM_SYMBOLS + END] = 0
    bigram_rows = [
        {"pair": bigram, "count": counts[bigram]} for bigram in np.flatnonzero(counts)
    ]
    yield pa.RecordBatch.from_pylist(bigram_rows, _TRAINING_DATA_SCHEMA)


def _find_base_matches(texts: pa.Array) -> list[list[tuple[str, re.Match]]]:
    """Return each text's base rule findings as (kind, match), using Arrow's faster regex engine as a prefilter."""
    matches_by_row: list[list[tuple[str, re.Match]]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in BASE_RULES.items():
        rule = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = rule.finditer(texts[row].as_py())
            matches_by_row[row] += [
                (kind, match)
                for match in matches
                if len(match[match.lastindex]) >= min_length
            ]
    return matches_by_row


def _find_learned_spans(
    candidates: Iterator[re.Match],
    base_spans: list[Span],
    score: Callable[[str], float],
    min_score: float,
) -> list[Span]:
    starts = [start for _, start, _ in base_spans]
    running_max_ends = [
        0,
        *itertools.accumulate((end for _, _, end in base_spans), max),
    ]
    return [
        (LEARNED_KIND, *match.span())
        for match in candidates
        if match.end() > running_max_ends[bisect.bisect_right(starts, match.start())]
        and not match[0].replace(".", "").replace("-", "").isdigit()
        and score(match[0]) >= min_score
    ]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span[1], _KINDS.index(span[0])


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
