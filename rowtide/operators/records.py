"""Operators for raw topic records: decoding, labelling, compaction by key, and repair of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.functions.documents import as_text, value_at, with_parsed_json
from rowtide.functions.text import lenient_text, strict_text
from rowtide.operators.events import accepted_events
from rowtide.operators.skew import last_per_key
from rowtide.schemas import BRONZE_COLUMNS, POSITION_COLUMNS


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records with a null value. Empty values and delete events are not tombstones."""
    return records.where("msg_value IS NOT NULL")


def decode_values(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add the decoded value as `value_text`. Invalid UTF-8 is replaced, or yields null if `strict` is set."""
    decode = strict_text if strict else lenient_text
    return records.selectExpr("*", f"{decode('msg_value')} AS value_text")


def label_records(records: DataFrame) -> DataFrame:
    """Add a `label` column showing the record's value or a tombstone marker."""
    label = f"IF(msg_value IS NULL, 'TOMBSTONE', concat('VALUE: ', {lenient_text('msg_value')}))"
    return records.selectExpr("*", f"{label} AS label")


def latest_by_key(records: DataFrame) -> DataFrame:
    """Emulate log compaction: keep the latest record for each key, unless it is a tombstone.

    `superseded` counts the key's earlier records. Keys are compared as bytes, per partition.
    """
    keyed = records.where("msg_key IS NOT NULL")
    keys = ["topic", "partition_no", "msg_key"]
    return drop_tombstones(
        last_per_key(keyed, keys, ["log_offset"], "count(*) - 1 AS superseded")
    )


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Recover events from rejected records by correcting known producer encoding errors.

    `latin1` decodes invalid UTF-8 as ISO-8859-1. `unquoted` unwraps double-encoded JSON. No other
    repairs are attempted, so truncated values and values of the wrong type are dropped.
    """
    decoded = rejects.selectExpr(
        *POSITION_COLUMNS, "msg_value", f"{strict_text('msg_value')} AS text"
    )
    inner_json = as_text(value_at("document"))
    repaired = with_parsed_json(decoded, "text", "document").selectExpr(
        *POSITION_COLUMNS,
        "IF(text IS NULL, 'latin1', 'unquoted') AS repair",
        f"CAST(IF(text IS NULL, decode(msg_value, 'ISO-8859-1'), {inner_json}) AS BINARY) AS msg_value",
    )
    return accepted_events(repaired).select(
        *POSITION_COLUMNS, "repair", *BRONZE_COLUMNS
    )
