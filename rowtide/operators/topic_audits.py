"""Topic audits for producer and broker issues: data loss, incorrect keys and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import integer, with_json_fields
from rowtide.functions.text import strict_text
from rowtide.operators.events import (
    COMMIT_MS,
    LSN,
    accepted_events,
    classify_records,
    may_have_op,
)
from rowtide.operators.sequences import Sequences, first_after, last_before, max_before
from rowtide.operators.skew import last_per_key, lookup_join
from rowtide.schemas import POSITION_COLUMNS
from rowtide.storage.scratch import materialize, materialize_with_metrics


def count_record_outcomes(records: DataFrame) -> DataFrame:
    """Count the records in each topic partition by outcome: tombstone, wrapped, flat or rejected."""
    return (
        classify_records(records)
        .groupBy("topic", "partition_no")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(outcome = 'tombstone') AS tombstones"),
            F.expr("count_if(outcome = 'wrapped') AS wrapped_events"),
            F.expr("count_if(outcome = 'flat') AS flat_events"),
            F.expr("count_if(outcome = 'rejected') AS rejected"),
            F.expr("count_if(msg_key IS NULL) AS null_keys"),
            F.expr("sum(coalesce(octet_length(msg_value), 0)) AS value_bytes"),
            F.expr("min(log_offset) AS first_offset"),
            F.expr("max(log_offset) AS last_offset"),
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive stored records in each partition."""
    positions = records.select(*POSITION_COLUMNS, "record_ts")
    ordered = Sequences.of(
        positions, ["topic", "partition_no"], ["log_offset"], positions.count()
    )
    ordered = ordered.scan(lower=last_before("struct(log_offset, record_ts)")).rows
    return ordered.where("log_offset - 1 > lower.log_offset").selectExpr(
        "topic",
        "partition_no",
        "lower.log_offset + 1 AS gap_start",
        "log_offset - 1 AS gap_end",
        "log_offset - 1 - lower.log_offset AS missing_count",
        "lower.record_ts AS ts_before",
        "record_ts AS ts_after",
    )


def unpaired_deletes(records: DataFrame) -> DataFrame:
    """Find, per key, deletes not directly followed by a tombstone and tombstones not directly preceded by a delete."""
    candidates = records.selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "msg_value IS NULL AS is_tombstone",
        f"IF({may_have_op('d')}, msg_value, NULL) AS msg_value",
    )
    classified = classify_records(candidates).selectExpr(
        *POSITION_COLUMNS, "msg_key", "op <=> 'd' AS is_delete", "is_tombstone"
    )
    classified = classified.where("msg_key IS NOT NULL OR is_delete OR is_tombstone")
    ordered = Sequences.of(
        classified, ["topic", "partition_no", "msg_key"], ["log_offset"]
    ).scan(
        follows_delete=last_before("is_delete"),
        precedes_tombstone=first_after("is_tombstone"),
    )
    is_paired = "msg_key IS NOT NULL AND IF(is_delete, precedes_tombstone, follows_delete) <=> true"
    return ordered.rows.where(
        f"(is_delete OR is_tombstone) AND NOT ({is_paired})"
    ).selectExpr(
        *POSITION_COLUMNS,
        "IF(is_delete, 'missing_tombstone', 'orphan_tombstone') AS problem",
    )


def misplaced_events(records: DataFrame) -> DataFrame:
    """Find events whose message key does not match the row id, or that are outside the id's most common partition."""
    events = accepted_events(records).where("id IS NOT NULL")
    events = events.selectExpr(
        *POSITION_COLUMNS,
        "id",
        "msg_key IS NULL AS null_key",
        f"{strict_text('msg_key')} AS key_text",
    )
    events = materialize(
        with_json_fields(events, "key_text", key_id=integer("id")).drop("key_text")
    )
    partition_counts = events.groupBy("topic", "id", "partition_no").count()
    expected_partitions = last_per_key(
        partition_counts, ["topic", "id"], ["count", "-CAST(partition_no AS BIGINT)"]
    )
    expected_partitions = expected_partitions.selectExpr(
        "topic", "id", "partition_no AS home_partition"
    )
    return (
        lookup_join(events, expected_partitions, ["topic", "id"], "inner")
        .selectExpr(
            *POSITION_COLUMNS,
            "id",
            "key_id",
            "home_partition",
            """CASE WHEN null_key THEN 'null_key' WHEN key_id IS NULL THEN 'unreadable_key'
                WHEN key_id <> id THEN 'wrong_key'
                WHEN partition_no <> home_partition THEN 'stray_partition' END AS problem""",
        )
        .where("problem IS NOT NULL")
    )


def out_of_order_events(records: DataFrame) -> DataFrame:
    """Find events that arrived after a newer change to the same row in the same partition."""
    keys = ["topic", "partition_no", "id"]
    events = accepted_events(records, lsn=LSN, commit_ms=COMMIT_MS)
    events = events.where("id IS NOT NULL AND lsn IS NOT NULL")
    events, metrics = materialize_with_metrics(
        events.select(*keys, "log_offset", "lsn", "commit_ms"), count="count(*)"
    )
    late_events = (
        Sequences.of(events, keys, ["log_offset"], metrics["count"])
        .scan(newest_lsn=max_before("lsn"), newest_ms=max_before("commit_ms"))
        .rows.where("lsn < newest_lsn")
    )
    duplicates = events.groupBy(*keys, "lsn").agg(
        F.expr("min(log_offset) AS first_offset"), F.expr("count(*) AS copies")
    )
    duplicates = duplicates.where("copies > 1").drop("copies")
    return lookup_join(
        late_events, duplicates, [*keys, "lsn"], keys_from=events
    ).selectExpr(
        *POSITION_COLUMNS,
        "id",
        "lsn",
        "newest_lsn",
        "coalesce(first_offset < log_offset, false) AS is_repeat",
        "try_subtract(newest_ms, commit_ms) AS behind_ms",
    )
