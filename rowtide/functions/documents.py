"""Strict, typed JSON parsing using only built-in expressions.

Spark's JSON readers are permissive: they ignore text after the first value and coerce `7` and `"7"`
to the same string. Change events need strict parsing, so documents are parsed once into a VARIANT
and each field's JSON type is validated. Functions that return `str` build SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowtide.functions.tokens import enforce_parser_limits
from rowtide.session import ALLOW_DUPLICATE_KEYS_SETTING

# JSON path of the parsed value within the column added by `with_parsed_json`.
DOCUMENT_ROOT = "$[0]"


class JsonField(NamedTuple):
    """A JSON field to extract: its dotted path and a converter from VARIANT to a typed column."""

    path: str
    convert: Callable[[str], str]

    def of(self, parent: str) -> str:
        """Extract this field from a struct whose schema was built by `variant_struct_type`."""
        return self.convert(".".join([parent, *map(quote, self.path.split("."))]))


def integer(path: str) -> JsonField:
    """Define a 64-bit JSON integer field; any other value is read as null."""
    return JsonField(path, as_integer)


def text(path: str) -> JsonField:
    """Define a JSON string field; any other value is read as null."""
    return JsonField(path, as_text)


def array_length(path: str) -> JsonField:
    """Define a field that reads the length of a JSON array, or null for non-arrays."""
    return JsonField(
        path, lambda value: f"array_size(try_variant_get({value}, '$', 'ARRAY<INT>'))"
    )


def quote(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_integer(value: str) -> str:
    # Parsing the JSON text is faster than casting a VARIANT, which builds an expression for every value.
    return f"IF(schema_of_variant({value}) = 'BIGINT', try_cast(to_json({value}) AS BIGINT), NULL)"


def as_text(value: str) -> str:
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS STRING), NULL)"
    )


def json_type(value: str) -> str:
    """Return the JSON type name of a VARIANT."""
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'VOID' THEN 'null' WHEN 'BOOL' THEN 'boolean' WHEN 'STRI' THEN 'string'
        WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END"""


def variant_struct_type(paths: Iterable[str]) -> str:
    """Build the DDL for a struct with a VARIANT at each dotted path."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).extend([subpath] if subpath else [])
    fields = (
        f"{quote(name)}: {variant_struct_type(subpaths) if subpaths else 'VARIANT'}"
        for name, subpaths in children.items()
    )
    return f"STRUCT<{', '.join(fields)}>"


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines a projected expression into every filter that uses it, which would parse a
    document repeatedly. Wrapping the expression in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_parsed_json(rows: DataFrame, json_col: str, name: str) -> DataFrame:
    """Parse `json_col` into column `name` for `value_at`; null unless the input is exactly one JSON value.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is only found at index 1 if the value has no trailing content.
    """
    if rows.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) != "true":
        raise RuntimeError(
            "this session would take valid JSON for malformed; call rowtide.session.prepare on it"
        )
    sentinel = f"xxhash64({json_col})"
    parse_expr = f"try_parse_json(concat('[', {enforce_parser_limits(json_col)}, ',', CAST({sentinel} AS STRING), ']'))"
    is_valid = f"try_variant_get(_sealed, '$[1]', 'BIGINT') = {sentinel}"
    return with_column_evaluated_once(
        with_column_evaluated_once(rows, "_sealed", parse_expr),
        name,
        f"IF({is_valid}, _sealed, NULL)",
    ).drop("_sealed")


def value_at(document: str, path: str = "", data_type: str = "VARIANT") -> str:
    """Extract the value at a dotted path of a parsed document; null if missing or not castable to `data_type`."""
    path_suffix = f".{path}" if path else ""
    return f"try_variant_get({document}, '{DOCUMENT_ROOT}{path_suffix}', '{data_type}')"


def is_object(document: str) -> str:
    return f"{value_at(document, data_type='STRUCT<id: VARIANT>')} IS NOT NULL"


def with_json_fields(rows: DataFrame, json_col: str, **fields: JsonField) -> DataFrame:
    """Extract fields of the JSON object in `json_col` into typed columns.

    A missing or mistyped field is null without affecting the others. Malformed JSON makes all fields null.
    """
    schema = variant_struct_type(field.path for field in fields.values())
    parsed_df = with_parsed_json(rows, json_col, "_document")
    parsed_df = with_column_evaluated_once(
        parsed_df, "_object", value_at("_document", data_type=schema)
    )
    return parsed_df.selectExpr(
        *(quote(name) for name in rows.columns if name not in fields),
        *(f"{field.of('_object')} AS {quote(name)}" for name, field in fields.items()),
    )


def normalize_json_escapes(json_text: str) -> str:
    """Normalize Spark's JSON output: unescape characters above U+FFFF and lowercase other Unicode escapes."""
    surrogate_pair = r"\\uD[89AB]..\\uD[C-F].."
    segments = (
        rf"regexp_extract_all({json_text}, r'{surrogate_pair}|\\u....|\\.|[^\\]+', 0)"
    )
    normalized = rf"""transform({segments}, piece -> CASE
        WHEN NOT startswith(piece, r'\u') THEN piece
        WHEN length(piece) = 6 THEN lower(piece)
        ELSE decode(unhex(replace(piece, r'\u', '')), 'UTF-16BE') END)"""
    return (
        rf"IF(contains({json_text}, r'\u'), array_join({normalized}, ''), {json_text})"
    )
