"""DuckDB reference queries that define the expected results of the audit plans."""

from rowtide.plans.sql_parts import (
    BRONZE,
    EVENTS,
    HISTORY,
    IS_CHANGE,
    ON_CUSTOMERS,
    ON_ORDERS,
    POSITION,
    TIMED_CHANGES,
    document,
    floor_div,
    integer,
    kind,
    text,
    text_columns,
)

TOPIC_RECORD_CENSUS = f"""
WITH {EVENTS}
SELECT topic, partition_no, count(*) AS records, count(*) - count(msg_value) AS tombstones,
    count(msg_value) FILTER (reason IS NULL AND wrapped) AS wrapped_events,
    count(msg_value) FILTER (reason IS NULL AND NOT wrapped) AS flat_events,
    count(reason) AS rejected, count(*) - count(msg_key) AS null_keys,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM judged GROUP BY ALL"""

OFFSET_GAPS = """
SELECT topic, partition_no, log_offset + 1 AS gap_start, lead(log_offset) OVER w - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_count, record_ts AS ts_before, lead(record_ts) OVER w AS ts_after
FROM topic_records WINDOW w AS (PARTITION BY topic, partition_no ORDER BY log_offset) QUALIFY missing_count > 0"""

TOMBSTONE_PAIRING_AUDIT = f"""
WITH {EVENTS},
    kinds AS (
        SELECT {POSITION}, msg_key, CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN reason IS NULL AND {text("env", "op")} = 'd' THEN 'delete' ELSE 'other' END AS kind
        FROM judged)
SELECT {POSITION},
    CASE WHEN kind = 'delete' AND (msg_key IS NULL OR lead(kind) OVER w IS DISTINCT FROM 'tombstone')
        THEN 'missing_tombstone'
        WHEN kind = 'tombstone' AND (msg_key IS NULL OR lag(kind) OVER w IS DISTINCT FROM 'delete')
            THEN 'orphan_tombstone'
    END AS problem
FROM kinds WINDOW w AS (PARTITION BY topic, partition_no, msg_key ORDER BY log_offset) QUALIFY problem IS NOT NULL"""

RECORD_KEY_AUDIT = f"""
WITH {EVENTS},
    key_texts AS MATERIALIZED (SELECT *, try(decode(msg_key)) AS key_text FROM events WHERE id IS NOT NULL),
    key_docs AS MATERIALIZED (SELECT *, {document("key_text")} AS key_doc FROM key_texts),
    usage AS (SELECT topic, id, partition_no, count(*) AS uses FROM key_docs GROUP BY ALL),
    homes AS (SELECT topic, id, first(partition_no ORDER BY uses DESC, partition_no) AS home_partition
        FROM usage GROUP BY ALL)
SELECT {POSITION}, id, {integer("key_doc", "id")} AS key_id, home_partition,
    CASE WHEN msg_key IS NULL THEN 'null_key' WHEN key_id IS NULL THEN 'unreadable_key' WHEN key_id <> id
        THEN 'wrong_key'
        WHEN partition_no <> home_partition THEN 'stray_partition' END AS problem
FROM key_docs JOIN homes USING (topic, id) WHERE problem IS NOT NULL"""

OUT_OF_ORDER_EVENTS = f"""
WITH {EVENTS}
SELECT {POSITION}, id, lsn, max(lsn) OVER forerunners AS newest_lsn,
    log_offset > min(log_offset) OVER (PARTITION BY topic, partition_no, id, lsn) AS is_repeat,
    try_cast(max(commit_ms::HUGEINT) OVER forerunners - commit_ms AS BIGINT) AS behind_ms
FROM events WHERE id IS NOT NULL AND lsn IS NOT NULL
WINDOW forerunners AS (PARTITION BY topic, partition_no,
    id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY lsn < newest_lsn"""

CHANGE_SEQUENCE_AUDIT = f"""
WITH {HISTORY},
    kept AS (
        SELECT * FROM history WHERE {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY op DESC, after_json DESC NULLS LAST,
            before_json DESC NULLS LAST) = 1),
    compared AS (
        SELECT id, lsn, op, lag(lsn) OVER w AS previous_lsn, lag(op) OVER w AS previous_op,
            {integer("before_doc", "updated_at")} <> lag({integer("after_doc", "updated_at")}) OVER w AS mismatch
        FROM kept WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT * EXCLUDE (mismatch),
    CASE WHEN op = 'c' AND previous_op <> 'd' THEN 'insert_of_live_row'
        WHEN op IN ('u', 'd') AND coalesce(previous_op, 'd') = 'd' THEN 'change_of_absent_row'
        WHEN op IN ('u', 'd') AND mismatch THEN 'before_mismatch' END AS problem
FROM compared WHERE problem IS NOT NULL"""

SCHEMA_DRIFT_REPORT = f"""
WITH {HISTORY},
    images AS (SELECT lsn, after_doc FROM history WHERE {kind("after_doc")} = 'OBJECT'),
    members AS (SELECT lsn, unnest(json_keys(after_doc)) AS field_name,
        unnest(json_type(after_doc, '$.*')) AS found FROM images)
SELECT field_name,
    CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found) END AS json_type,
    count(*) AS row_count, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
        count(*) / (SELECT count(*) FROM images) AS share
FROM members GROUP BY 1, 2"""

BRONZE_QUALITY_TESTS = f"""
WITH {HISTORY},
    counts AS (
        SELECT count(*) AS total_rows,
            count(*) FILTER (coalesce(id, ts_ms, ts_us, ts_ns) IS NULL
                AND coalesce(before_json, after_json, source_json, op) IS NULL) AS all_null,
            count(*) - count(id) AS null_id,
            count(*) FILTER (coalesce(op, '') NOT IN ('r', 'c', 'u', 'd')) AS unknown_op,
            count(*) FILTER (op IN ('r', 'c', 'u') AND after_json IS NULL OR op = 'd'
                AND before_json IS NULL) AS missing_image,
            count(*) - count(lsn) AS missing_lsn,
            count(*) FILTER ({floor_div("ts_us", 1000)} <> ts_ms OR {floor_div("ts_ns", 1000)} <> ts_us) AS times_disagree,
            count(*) FILTER (ts_ms < commit_ms) AS negative_lag,
            count(*) - count(DISTINCT ({BRONZE})) AS repeated_row
        FROM history)
SELECT test_name, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME test_name VALUE failed_rows)"""

_TEXT_FIELDS = ("full_name", "email", "country", "segment", "status")
_MISMATCHED_FIELDS = ", ".join(
    f"CASE WHEN replica.{name} IS DISTINCT FROM exported.{name} THEN '{name}' END"
    for name in (*_TEXT_FIELDS, "balance_cents")
)

REPLICA_RECONCILIATION = f"""
WITH {TIMED_CHANGES},
    replica AS (
        SELECT id, lsn, op, {text_columns("after_doc", *_TEXT_FIELDS)},
            {integer("after_doc", "balance_cents")} AS balance_cents
        FROM changes WHERE commit_ms < epoch_ms(TIMESTAMP '2025-03-16')
            QUALIFY place = max(place) OVER (PARTITION BY id)),
    compared AS (
        SELECT coalesce(replica.id, exported.id) AS id, coalesce(op <> 'd', false) AS replayed,
            exported.id IS NOT NULL AS in_export, concat_ws(',', {_MISMATCHED_FIELDS}) AS unequal, lsn
        FROM replica FULL JOIN customers_old exported ON replica.id = exported.id)
SELECT id, CASE WHEN NOT replayed THEN 'missing' WHEN NOT in_export THEN 'extra' ELSE 'different' END AS problem,
    CASE WHEN replayed AND in_export THEN unequal END AS differing_columns, lsn AS last_lsn
FROM compared WHERE replayed <> in_export OR (replayed AND unequal <> '')"""

ORPHAN_ORDERS = f"""
WITH {EVENTS},
    latest AS (
        SELECT * FROM events WHERE {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY lsn DESC, partition_no DESC, log_offset DESC) = 1),
    existing AS (
        SELECT id AS order_id, {integer("after_json", "customer_id")} AS customer_id,
            {integer("after_json", "total_cents")} AS total_cents
        FROM latest WHERE {ON_ORDERS} AND op <> 'd')
SELECT existing.*,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' WHEN op = 'd' THEN 'customer_deleted'
        WHEN op IS NULL AND customer_id NOT IN (SELECT id FROM customers_old) THEN 'customer_unknown' END AS problem
FROM existing LEFT JOIN (SELECT id, op FROM latest WHERE {ON_CUSTOMERS}) ON id = customer_id
WHERE problem IS NOT NULL"""
