"""Parse raw topic records into change events, with a rejection reason for invalid records.

An event envelope contains `before`, `after`, `source`, `op` and three timestamps. It is either the
message value itself (flat) or its `payload` field (wrapped). All transformations are narrow and use
built-in functions, so they work on both batch and streaming DataFrames. Only `ParsedRecords`, which
materializes its rows, requires batch input.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import (
    JsonField,
    as_integer,
    as_text,
    with_column_evaluated_once,
    integer,
    variant_struct_type,
    normalize_json_escapes,
    quote,
    value_at,
    with_parsed_json,
)
from rowtide.functions.text import strict_text
from rowtide.functions.tokens import mask_tokens, mask_marker, unmask_tokens
from rowtide.schemas import BRONZE_COLUMNS
from rowtide.storage.scratch import materialize

IMAGE_FIELDS = ("before", "after", "source")
TIMESTAMP_FIELDS = ("ts_ms", "ts_us", "ts_ns")
TOMBSTONE = "tombstone"

LSN = integer("source.lsn")
COMMIT_MS = integer("source.ts_ms")

IS_ROW_CHANGE = "id IS NOT NULL AND op IN ('r', 'c', 'u', 'd')"

# Order by database LSN; topic partition and offset are only tie-breakers.
LOG_ORDER = ["lsn", "partition_no", "log_offset"]


class Envelope(str, Enum):
    """Envelope format. `WRAPPED` and `FLAT` each parse the other format as an all-null event."""

    WRAPPED = "wrapped"
    FLAT = "flat"
    AUTO = "auto"


@dataclass(frozen=True)
class ParsedRecords:
    """Records parsed once and materialized, for jobs that need both valid events and rejected records.

    Pass an instance to `rejected_records`, `accepted_events` or `to_bronze` instead of raw records to
    avoid reparsing. Only rejected records retain `msg_value`, so events are not stored twice.
    """

    _rows: DataFrame
    _record_columns: list[str]
    _envelope: Envelope
    _key: str

    @classmethod
    def of(
        cls, records: DataFrame, envelope: Envelope = Envelope.AUTO, key: str = "id"
    ) -> ParsedRecords:
        parsed = parse_records(records.where("msg_value IS NOT NULL"), envelope, key)
        rows = materialize(
            parsed.withColumn(
                "msg_value", F.expr("IF(reason IS NULL, NULL, msg_value)")
            )
        )
        return cls(rows, records.columns, envelope, key)

    def rejects(self, envelope: Envelope, key: str) -> DataFrame:
        return (
            self._parsed_as(envelope, key, {})
            .where("reason IS NOT NULL")
            .select(*self._record_columns, "reason")
        )

    def events(
        self, envelope: Envelope, key: str, fields: dict[str, JsonField]
    ) -> DataFrame:
        return (
            self._parsed_as(envelope, key, fields)
            .where("reason IS NULL")
            .drop("msg_value", "reason")
        )

    def _parsed_as(
        self, envelope: Envelope, key: str, fields: dict[str, JsonField]
    ) -> DataFrame:
        if fields or (envelope, key) != (self._envelope, self._key):
            raise ValueError(
                "judged records cannot be read with another envelope or key, or for further members"
            )
        return self._rows


def classify_records(
    records: DataFrame, envelope: Envelope = Envelope.AUTO, key: str = "id"
) -> DataFrame:
    """Add `outcome` (tombstone, rejected, wrapped or flat), `op` and, for rejected records, `reason`.

    The reason is the first match among `invalid_utf8`, `invalid_json` and `invalid_envelope`.
    """
    outcome = """CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN reason IS NOT NULL THEN 'rejected'
        WHEN _wrapped THEN 'wrapped' ELSE 'flat' END"""
    return _parse_envelopes(records, envelope, key, {}).selectExpr(
        *map(quote, records.columns),
        f"{outcome} AS outcome",
        "reason",
        f"IF(reason IS NULL, {as_text('_event.op')}, NULL) AS op",
    )


def rejected_records(
    records: DataFrame | ParsedRecords,
    envelope: Envelope = Envelope.AUTO,
    key: str = "id",
) -> DataFrame:
    """Return records that are neither tombstones nor valid events, with their rejection `reason`."""
    if isinstance(records, ParsedRecords):
        return records.rejects(envelope, key)
    parsed = _parse_envelopes(records.where("msg_value IS NOT NULL"), envelope, key, {})
    return parsed.where("reason IS NOT NULL").select(*records.columns, "reason")


def accepted_events(
    records: DataFrame | ParsedRecords,
    envelope: Envelope = Envelope.AUTO,
    key: str = "id",
    **fields: JsonField,
) -> DataFrame:
    """Return valid events with the input columns, `envelope`, the bronze columns and `fields`.

    `id` is the `key` field of `after`, falling back to `before`. Images are compact JSON in their
    original field order. They require a second parse, which Spark prunes when they are not
    selected. `fields` are paths within the envelope, such as `text("after.status")`.
    """
    if isinstance(records, ParsedRecords):
        return records.events(envelope, key, fields)
    parsed = _parse_envelopes(
        records.where("msg_value IS NOT NULL"), envelope, key, fields
    )
    return _event_columns(
        parsed.where("reason IS NULL"), records.columns, envelope, key, fields
    )


def parse_records(
    records: DataFrame, envelope: Envelope = Envelope.AUTO, key: str = "id"
) -> DataFrame:
    """Return all records with the `accepted_events` columns, which are valid only if `reason` is null.

    Otherwise `reason` is `tombstone` or a rejection reason, so one parse can feed all of a job's outputs.
    """
    parsed = _parse_envelopes(records, envelope, key, {})
    parsed = parsed.withColumn(
        "reason", F.expr(f"IF(msg_value IS NULL, '{TOMBSTONE}', reason)")
    )
    return _event_columns(parsed, [*records.columns, "reason"], envelope, key, {})


def to_bronze(
    records: DataFrame | ParsedRecords,
    *extra_columns: str,
    envelope: Envelope = Envelope.AUTO,
    key: str = "id",
) -> DataFrame:
    """Select `extra_columns` and the eight bronze columns for each valid event."""
    return accepted_events(records, envelope, key).selectExpr(
        *extra_columns, *BRONZE_COLUMNS
    )


def row_changes(records: DataFrame, **fields: JsonField) -> DataFrame:
    """Return snapshot, insert, update and delete events with a non-null `id` and `lsn`."""
    events = accepted_events(records, lsn=LSN, **fields)
    return events.where(f"{IS_ROW_CHANGE} AND lsn IS NOT NULL")


def may_have_op(op: Literal["r", "c", "u", "d"]) -> str:
    """Build a cheap SQL prefilter for `op` to apply before parsing. It has no false negatives."""
    plain, escaped = f'"{op}"', rf'"\u00{ord(op):x}"'
    return f"(contains(STRING(msg_value), '{plain}') OR contains(STRING(msg_value), r'{escaped}'))"


def _parse_envelopes(
    records: DataFrame, envelope: Envelope, key: str, fields: dict[str, JsonField]
) -> DataFrame:
    """Add `_text`, `_document`, `_wrapped`, the envelope struct `_event`, and `reason`."""
    envelope = Envelope(envelope)
    paths = [f"before.{key}", f"after.{key}", LSN.path, "op", *TIMESTAMP_FIELDS]
    schema = variant_struct_type([*paths, *(field.path for field in fields.values())])
    payload = value_at("_document", "payload", schema)
    top_level = value_at("_document", "", schema)

    parsed = with_column_evaluated_once(records, "_text", strict_text("msg_value"))
    parsed = with_parsed_json(parsed, "_text", "_document")
    if envelope is Envelope.FLAT:
        parsed = with_column_evaluated_once(parsed, "_event", top_level).selectExpr(
            "*", "false AS _wrapped"
        )
    else:
        if envelope is Envelope.WRAPPED:
            empty_event = f"variant_get(parse_json('{{}}'), '$', '{schema}')"
            top_level = f"IF({top_level} IS NULL, NULL, {empty_event})"
        has_payload = (
            f"_payload IS NOT NULL OR {value_at('_document', 'payload')} IS NOT NULL"
        )
        parsed = with_column_evaluated_once(
            with_column_evaluated_once(parsed, "_payload", payload),
            "_wrapped",
            has_payload,
        )
        parsed = with_column_evaluated_once(
            parsed, "_event", f"IF(_wrapped, _payload, {top_level})"
        )
    return with_column_evaluated_once(parsed, "reason", _reject_reason(envelope, key))


def _event_columns(
    parsed: DataFrame,
    passthrough_columns: list[str],
    envelope: Envelope,
    key: str,
    fields: dict[str, JsonField],
) -> DataFrame:
    image_schema = ", ".join(f"{name} STRING" for name in IMAGE_FIELDS)
    schema = {
        Envelope.WRAPPED: f"payload STRUCT<{image_schema}>",
        Envelope.FLAT: image_schema,
        Envelope.AUTO: f"payload STRUCT<{image_schema}>, {image_schema}",
    }[Envelope(envelope)]
    options = f"map('mode', 'PERMISSIVE', 'maxStringLen', '{2**31 - 1}')"
    # Extract all fields here so the parsed document is not carried downstream.
    events = parsed.selectExpr("*", f"{mask_marker('_text')} AS _mark").selectExpr(
        *map(quote, passthrough_columns),
        "_wrapped",
        "_mark",
        f"{as_integer(_key_value(key))} AS id",
        "try_cast(_event.op AS STRING) AS op",
        *(f"{integer(name).of('_event')} AS {name}" for name in TIMESTAMP_FIELDS),
        *(f"{field.of('_event')} AS {quote(name)}" for name, field in fields.items()),
        *(f"{_if_string(name, envelope)} AS _{name}" for name in IMAGE_FIELDS),
        f"from_json({mask_tokens('_text', '_mark')}, '{schema}', {options}) AS _images",
    )
    return events.selectExpr(
        "*", *(f"{_image(name, envelope)} AS _{name}_json" for name in IMAGE_FIELDS)
    ).selectExpr(
        *map(quote, passthrough_columns),
        "IF(_wrapped, 'wrapped', 'flat') AS envelope",
        "id",
        *(
            f"{normalize_json_escapes(f'_{name}_json')} AS {name}_json"
            for name in IMAGE_FIELDS
        ),
        *map(quote, ["op", *TIMESTAMP_FIELDS, *fields]),
    )


def _reject_reason(envelope: Envelope, key: str) -> str:
    def is_non_object(name: str) -> str:
        return f"(_event.{name} IS NULL AND {_raw_field(name, envelope, 'STRING')} IS NOT NULL)"

    def has_wrong_type(value: str, sql_type: str) -> str:
        return f"schema_of_variant({value}) NOT IN ('{sql_type}', 'VOID')"

    invalid_conditions = [
        "_event IS NULL",
        is_non_object("after"),
        f"({_image_key('after', key)} IS NULL AND {is_non_object('before')})",
        has_wrong_type("_event.op", "STRING"),
        has_wrong_type(_key_value(key), "BIGINT"),
        *(has_wrong_type(f"_event.{name}", "BIGINT") for name in TIMESTAMP_FIELDS),
    ]
    return f"""CASE WHEN msg_value IS NULL THEN NULL
        WHEN _text IS NULL THEN 'invalid_utf8'
        WHEN _document IS NULL THEN 'invalid_json'
        WHEN {" OR ".join(invalid_conditions)} THEN 'invalid_envelope' END"""


def _by_envelope(envelope: Envelope, wrapped_expr: str, flat_expr: str) -> str:
    if envelope == Envelope.AUTO:
        return f"IF(_wrapped, {wrapped_expr}, {flat_expr})"
    return wrapped_expr if envelope == Envelope.WRAPPED else flat_expr


def _raw_field(name: str, envelope: Envelope, data_type: str = "VARIANT") -> str:
    """Build SQL to read an envelope field of any JSON type; `_event` only holds images that are objects."""
    wrapped_expr = value_at("_document", f"payload.{name}", data_type)
    return _by_envelope(envelope, wrapped_expr, value_at("_document", name, data_type))


def _if_string(name: str, envelope: Envelope) -> str:
    """Build SQL to read a string-valued image with its quotes, which `from_json` would strip."""
    raw = _raw_field(name, envelope)
    return f"IF(_event.{name} IS NULL AND schema_of_variant({raw}) = 'STRING', to_json({raw}), NULL)"


def _image(name: str, envelope: Envelope) -> str:
    compact_json = _by_envelope(envelope, f"_images.payload.{name}", f"_images.{name}")
    return f"coalesce(_{name}, {unmask_tokens(compact_json, '_mark')})"


def _image_key(image: str, key: str) -> str:
    value = f"_event.{image}.{quote(key)}"
    return f"IF(is_variant_null({value}), NULL, {value})"


def _key_value(key: str) -> str:
    return f"coalesce({_image_key('after', key)}, {_image_key('before', key)})"
