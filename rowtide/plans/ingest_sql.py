"""DuckDB SQL queries for the expected results of the ingestion plans."""

from rowtide.plans.sql_parts import (
    BRONZE,
    EVENTS,
    ON_CUSTOMERS,
    ON_ORDERS,
    POSITION,
    events,
    decode_lenient,
)

BRONZE_INGEST_STREAM = f"""
WITH {events(envelope="wrapped")}
SELECT {BRONZE} FROM events WHERE {ON_CUSTOMERS}"""

BRONZE_INGEST_RESTART = f"""
WITH {EVENTS}
SELECT partition_no, log_offset, {BRONZE},
    CASE WHEN record_ts < TIMESTAMPTZ '2025-03-19 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM events WHERE {ON_CUSTOMERS}"""

BRONZE_FROM_FLAT_EVENTS = f"""
WITH {events(envelope="flat")}
SELECT partition_no, log_offset, {BRONZE} FROM events WHERE {ON_CUSTOMERS}"""

BRONZE_FROM_ALL_TOPICS = f"""
WITH {EVENTS}
SELECT {POSITION}, CASE WHEN wrapped THEN 'wrapped' ELSE 'flat' END AS envelope, {BRONZE} FROM events"""

REJECTED_EVENTS_QUARANTINE = f"""
WITH {EVENTS}
SELECT {POSITION}, reason, octet_length(msg_value) AS value_bytes, {decode_lenient("msg_value")} AS value_text
FROM judged WHERE reason IS NOT NULL"""

INGEST_ERROR_LOG_STREAM = f"""
WITH {EVENTS}
SELECT partition_no, log_offset, CASE WHEN msg_value IS NULL THEN 'INFO' ELSE 'ERROR' END AS level,
    reason || ': ' || CASE reason WHEN 'invalid_utf8' THEN 'the value is not valid UTF-8'
        WHEN 'invalid_json' THEN 'the value is not exactly one standard JSON value'
        ELSE 'the envelope or one of its members has the wrong JSON type' END AS error_text,
    {decode_lenient("msg_value")} AS message_text
FROM judged WHERE {ON_CUSTOMERS} AND (msg_value IS NULL OR reason IS NOT NULL)"""

RAW_ARCHIVE_STREAM = f"""
SELECT unnest(string_split({decode_lenient("msg_value")}, chr(10))) AS line
FROM topic_records WHERE {ON_CUSTOMERS} AND msg_value IS NOT NULL"""

PRINT_VALUES_STREAM = f"""
SELECT partition_no, log_offset, {decode_lenient("msg_value")} AS value_text
FROM topic_records WHERE {ON_CUSTOMERS} AND msg_value IS NOT NULL"""

PRINT_LABELLED_STREAM = f"""
SELECT partition_no, log_offset,
    CASE WHEN msg_value IS NULL THEN 'TOMBSTONE' ELSE 'VALUE: ' || {decode_lenient("msg_value")} END AS label
FROM topic_records WHERE {ON_CUSTOMERS}"""

INDEPENDENT_CONSUMERS_REPLAY = f"""
WITH {EVENTS}
SELECT consumer, partition_no, count(*) AS records_read,
    count(*) FILTER (CASE consumer WHEN 'bronze' THEN msg_value IS NOT NULL AND reason IS NULL
        WHEN 'archive' THEN msg_value IS NOT NULL ELSE true END) AS records_delivered,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM judged, (VALUES ('bronze'), ('archive'), ('inspect')) consumers(consumer)
WHERE {ON_CUSTOMERS} GROUP BY ALL"""

RESUME_FROM_GROUP_OFFSETS = f"""
WITH {EVENTS},
    positions AS (
        SELECT topic, partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS start
        FROM consumer_offsets WHERE group_name = 'bronze-writer' GROUP BY ALL)
SELECT {POSITION}, {BRONZE} FROM events LEFT JOIN positions USING (topic, partition_no)
WHERE ({ON_CUSTOMERS} OR {ON_ORDERS}) AND (start IS NULL OR log_offset >= start)"""
