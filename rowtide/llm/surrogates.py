"""Pseudonymize a corpus by replacing PII with realistic surrogate values."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.entities import (
    NAME_PREFILTER,
    NUMBER_PREFILTER,
    Mention,
    find_mentions,
)
from rowtide.llm.frames import (
    Materializer,
    pack_columns,
    row_key,
    scratch_tables,
    unpack_columns,
    sanitized_text,
)
from rowtide.llm.stand_ins import (
    is_known_name,
    apply_original_format,
    generate_surrogate,
)
from rowtide.operators.skew import SizedDataFrame, lookup_join

_ENTITY_COLUMNS = ["kind", "value"]
_REWRITE_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def replace_with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` and add `surrogates`: each replacement's `kind`, `start` and `end` in the new text.

    Replaces e-mail local parts and domains, phone, card, account and social security numbers, IPv4
    addresses and names. A surrogate preserves the original's separators, capitalization, script and
    gender, and has valid check digits. It is derived from the secret `key` and cannot be reversed
    without it.

    Across the corpus, all spellings of an entity map to the same surrogate, and distinct entities
    map to distinct surrogates. A mailbox made of a common given name and a surname reuses the
    surrogates of those names. No surrogate equals a real value in the corpus, except for common
    given names, which are permuted among themselves.

    Texts without PII, including null and empty texts, are unchanged. Long texts are not truncated.
    Duplicate rows, with or without ids, are rewritten identically, and empty input yields empty output.
    Other columns pass through, but an existing `surrogates` column is overwritten.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    with scratch_tables(docs.sparkSession, "surrogates") as materialize:
        texts = docs.select(row_key().alias("row_key"), sanitized_text().alias("text"))
        mentions = materialize(
            texts.mapInArrow(
                _extract_entities, "row_key BIGINT, kind STRING, value STRING"
            )
        )
        retried = _resolve_collisions(
            materialize(mentions.select(*_ENTITY_COLUMNS).distinct()), key, materialize
        )
        # Tasks can compute first-attempt surrogates locally, so only the rare retries are joined to the texts.
        attempts = F.collect_set(F.struct(*_ENTITY_COLUMNS, "attempt")).alias(
            "attempts"
        )
        row_attempts = SizedDataFrame.of(
            lookup_join(mentions, retried, _ENTITY_COLUMNS, "inner")
            .groupBy("row_key")
            .agg(attempts)
        )

    @F.arrow_udf(
        "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    def rewrite(batch: pa.Array, retry_attempts: pa.Array) -> pa.Array:
        rewritten: list[tuple] = [(None, [])] * len(batch)
        for row, text, row_mentions in _texts_with_mentions(batch):
            entries = retry_attempts[row].as_py() or []
            attempts = {
                (entry["kind"], entry["value"]): entry["attempt"] for entry in entries
            }
            rewritten[row] = _replace_mentions(text, row_mentions, key, attempts)
        return pa.array(rewritten, _REWRITE_RESULT_TYPE)

    rows = lookup_join(
        pack_columns(docs, row_key=row_key()), row_attempts, ["row_key"]
    ).withColumn("text", F.col("row.text"))
    rows = rows.withColumn("new", rewrite(sanitized_text(), "attempts"))
    return unpack_columns(
        rows, text=F.coalesce("new.text", "row.text"), surrogates=F.col("new.spans")
    )


def _resolve_collisions(
    entities: DataFrame, key: bytes, materialize: Materializer
) -> DataFrame:
    """Return the entities whose first surrogate collides, with the `attempt` that produced an unused one.

    A candidate is rejected if it is a real value or already assigned. Ties go to the smallest entity value.
    """

    def generate_candidates(df: DataFrame, attempt: int) -> DataFrame:
        @F.arrow_udf("string")
        def surrogate_udf(kinds: pa.Array, values: pa.Array) -> pa.Array:
            pairs = zip(kinds.to_pylist(), values.to_pylist())
            surrogates = [
                (
                    None
                    if is_known_name(*pair)
                    else generate_surrogate(key, *pair, attempt)
                )
                for pair in pairs
            ]
            return pa.array(surrogates, pa.string())

        return materialize(
            df.select(
                *_ENTITY_COLUMNS, surrogate_udf(*_ENTITY_COLUMNS).alias("surrogate")
            )
        ).dropna()

    reserved = entities.selectExpr("kind", "value AS surrogate")
    retries = entities.limit(0).withColumn("attempt", F.lit(0))
    for attempt in itertools.count():
        candidates = generate_candidates(entities, attempt)
        available = candidates.join(
            reserved.hint("merge"), ["kind", "surrogate"], "left_anti"
        )
        assigned = available.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        entities = materialize(
            candidates.join(
                assigned.hint("merge"), _ENTITY_COLUMNS, "left_anti"
            ).select(*_ENTITY_COLUMNS)
        )
        if entities.isEmpty():
            return retries.groupBy(*_ENTITY_COLUMNS).agg(
                F.max("attempt").alias("attempt")
            )
        reserved = reserved.unionByName(candidates.drop("value"))
        retries = retries.unionByName(
            entities.withColumn("attempt", F.lit(attempt + 1))
        )


def _texts_with_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    number_mask, name_mask = (
        pc.match_substring_regex(texts, pattern)
        for pattern in (NUMBER_PREFILTER, NAME_PREFILTER)
    )
    for row in pc.indices_nonzero(pc.or_(number_mask, name_mask)).to_pylist():
        text = texts[row].as_py()
        if mentions := find_mentions(
            text, number_mask[row].as_py(), name_mask[row].as_py()
        ):
            yield row, text, mentions


def _extract_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row_key"].to_pylist()
        texts = _texts_with_mentions(batch["text"])
        if rows := {
            (keys[row], mention.kind, mention.value)
            for row, _, mentions in texts
            for mention in mentions
        }:
            yield pa.record_batch(
                list(map(list, zip(*rows))), names=["row_key", *_ENTITY_COLUMNS]
            )


def _replace_mentions(
    text: str, mentions: list[Mention], key: bytes, attempts: dict[tuple[str, str], int]
) -> tuple[str, list]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, value in mentions:
        surrogate = apply_original_format(
            text[start:end],
            kind,
            generate_surrogate(key, kind, value, attempts.get((kind, value), 0)),
        )
        parts += [text[input_offset:start], surrogate]
        output_offset += start - input_offset + len(surrogate)
        spans.append((kind, output_offset - len(surrogate), output_offset))
        input_offset = end
    return "".join([*parts, text[input_offset:]]), spans
