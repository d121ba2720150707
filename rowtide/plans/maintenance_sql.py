"""DuckDB SQL queries for the expected results of the maintenance plans."""

from rowtide.plans.sql_parts import (
    BRONZE,
    EVENTS,
    HISTORY,
    IS_CHANGE,
    ON_CUSTOMERS,
    POSITION,
    document,
    events,
    in_range,
    decode_lenient,
)

BRONZE_HOURLY_FOLDERS = f"""
SELECT CASE WHEN {in_range("ts_ms")} THEN strftime(epoch_ms(ts_ms), '%Y-%m-%d-%H') ELSE 'unknown' END AS hour_folder,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM bronze_history GROUP BY ALL"""

BRONZE_DEDUPE_COMPACTION = f"""
WITH {HISTORY}
SELECT {BRONZE}, count(*) OVER copies AS copies FROM history
WHERE coalesce(id, ts_ms, ts_us, ts_ns) IS NOT NULL OR coalesce(before_json, after_json, source_json, op) IS NOT NULL
WINDOW copies AS (
    PARTITION BY id, before_json, after_json, source_json, op, CASE WHEN lsn IS NULL THEN [ts_ms, ts_us, ts_ns] END)
QUALIFY row_number() OVER (copies ORDER BY ts_ms NULLS LAST, ts_us NULLS LAST, ts_ns NULLS LAST) = 1"""

BRONZE_RETENTION_TRIM = f"""
WITH {HISTORY},
    aged AS (SELECT *, coalesce({IS_CHANGE} AND commit_ms < epoch_ms(TIMESTAMP '2025-03-10'), false) AS old
        FROM history)
SELECT {BRONZE}, old AS is_baseline FROM aged QUALIFY NOT old OR lsn = max(lsn) OVER (PARTITION BY id, old)"""

BRONZE_BACKFILL_FROM_TOPIC = f"""
WITH {EVENTS}, {HISTORY}
SELECT lsn, partition_no, log_offset, {BRONZE} FROM events ANTI JOIN history USING (id, lsn)
WHERE {ON_CUSTOMERS} AND id IS NOT NULL AND lsn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY partition_no, log_offset) = 1"""

ARCHIVE_REPLAY_TO_BRONZE = f"""
WITH lines AS (
        SELECT encode(unnest(string_split({decode_lenient("msg_value")}, chr(10)))) AS msg_value
        FROM topic_records WHERE {ON_CUSTOMERS}),
    {events("lines")}
SELECT {BRONZE} FROM events"""

_LATIN1 = "array_to_string([chr(CAST('0x' || pair AS INT)) FOR pair IN regexp_extract_all(hex(msg_value), '..')], '')"

REJECTED_EVENTS_REDRIVE = f"""
WITH texts AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS content FROM topic_records WHERE msg_value IS NOT NULL),
    documents AS MATERIALIZED (SELECT *, {document("content")} AS outer_doc FROM texts),
    repaired AS (
        SELECT {POSITION}, 'latin1' AS repair, encode({_LATIN1}) AS msg_value FROM documents WHERE content IS NULL
        UNION ALL
        SELECT {POSITION}, 'unquoted', encode(outer_doc->>'$') FROM documents WHERE json_type(outer_doc) = 'VARCHAR'),
    {events("repaired")}
SELECT {POSITION}, repair, {BRONZE} FROM events"""

_BARE_KEY = """'{"id":' || id || '}'"""

BRONZE_ERASE_DELETED_CUSTOMERS = f"""
WITH {HISTORY},
    deleted AS (
        SELECT id FROM history WHERE {IS_CHANGE} QUALIFY op = 'd' AND lsn = max(lsn) OVER (PARTITION BY id)),
    marked AS (SELECT *, coalesce(id IN (SELECT id FROM deleted), false) AS erased FROM bronze_history)
SELECT * REPLACE (
    CASE WHEN erased AND before_json IS NOT NULL THEN {_BARE_KEY} ELSE before_json END AS before_json,
    CASE WHEN erased AND after_json IS NOT NULL THEN {_BARE_KEY} ELSE after_json END AS after_json)
FROM marked"""

TOPIC_LATEST_BY_KEY = f"""
WITH last_records AS (
    SELECT *, count(*) OVER same_key - 1 AS superseded FROM topic_records WHERE msg_key IS NOT NULL
    WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
    QUALIFY log_offset = max(log_offset) OVER same_key)
SELECT {POSITION}, {decode_lenient("msg_key")} AS key_text, {decode_lenient("msg_value")} AS value_text, superseded
FROM last_records WHERE msg_value IS NOT NULL"""
