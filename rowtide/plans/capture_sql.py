"""DuckDB reference queries that define the expected results of the capture plans."""

from rowtide.plans.sql_parts import (
    COMPONENTS,
    TABLE,
    floor_div,
    image,
    normalize_json_escapes,
)

_OP = """CASE change_kind WHEN 'insert' THEN 'c' WHEN 'update' THEN 'u'
    WHEN 'delete' THEN 'd' WHEN 'truncate' THEN 't' END"""
_TOPIC = "db_name || '.' || schema_name || '.' || table_name"
_SOURCE = (
    "json_object('db', db_name, 'schema', schema_name, 'table', table_name, 'lsn', lsn)"
)
_MILLIS = f"CAST({floor_div('micros', 1000)} AS BIGINT)"
_ENVELOPE = f"""json_object('before', {image("old_row")}, 'after', {image("new_row")}, 'source', {_SOURCE},
    'op', op, 'ts_ms', {_MILLIS}, 'ts_us', micros, 'ts_ns', micros * 1000)"""
_ID = "coalesce(new_row.id, old_row.id)"
_KEY = f"""'{{"id":' || {_ID} || '}}'"""
_PARTITION = f"CAST(coalesce((({_ID} % 3) + 3) % 3, 0) AS INT)"
_BRONZE = f"""{_ID} AS id, {normalize_json_escapes(image("old_row"))} AS before_json,
    {normalize_json_escapes(image("new_row"))} AS after_json, CAST({_SOURCE} AS VARCHAR) AS source_json, op,
    {_MILLIS} AS ts_ms, micros AS ts_us, micros * 1000 AS ts_ns"""

_LOG = f"log AS (SELECT DISTINCT *, {_OP} AS op, epoch_us(commit_ts) AS micros FROM wal_changes)"


def _snapshot(table: str, snapshot_date: str) -> str:
    return f"""SELECT 'sales' AS db_name, 'public' AS schema_name, 'customers' AS table_name,
        0::BIGINT AS lsn, 'r' AS op, epoch_us(TIMESTAMP '{snapshot_date}') AS micros,
        CASE WHEN false THEN exported END AS old_row, exported AS new_row FROM {table} exported"""


_CAPTURED = f"""{_LOG},
    captured AS (
        {_snapshot("customers_new", "2025-03-24")}
        UNION ALL
        SELECT {TABLE}, lsn, op, micros, old_row, new_row FROM log
        WHERE {_TOPIC} = 'sales.public.customers' AND op IN ('c', 'u', 'd'))"""

# Snapshot record order is unspecified. This query assumes the export is read as a single input split.
CAPTURE_TO_TOPIC = f"""
WITH {_CAPTURED}
SELECT {_TOPIC} AS topic, {_PARTITION} AS partition_no,
    row_number() OVER (PARTITION BY {_PARTITION} ORDER BY op <> 'r', lsn, {_ID}, tombstone) - 1 AS log_offset,
    {_KEY} AS msg_key, CASE WHEN NOT tombstone THEN {normalize_json_escapes(_ENVELOPE)} END AS msg_value, lsn
FROM captured, (VALUES (false), (true)) parts(tombstone) WHERE op = 'd' OR NOT tombstone"""

CAPTURE_TO_BRONZE = f"WITH {_CAPTURED} SELECT {_BRONZE} FROM captured"

CONTINUOUS_CAPTURE_STREAM = f"""
WITH {_LOG},
    captured AS (
        {_snapshot("customers_new", "2025-03-24")}
        UNION ALL SELECT {TABLE}, lsn, op, micros, old_row, new_row FROM log WHERE op IN ('c', 'u', 'd'))
SELECT topic_prefix || '.' || schema_name || '.' || table_name AS topic, db_name, lsn, {_MILLIS} AS commit_ms, op,
    {_ID} AS id, {normalize_json_escapes(image("old_row"))} AS before_json, {normalize_json_escapes(image("new_row"))} AS after_json
FROM captured JOIN connectors USING (db_name)
WHERE schema_name || '.' || table_name IN [trim(entry, ' ') FOR entry IN string_split(table_include_list, ',')]"""

INITIAL_SNAPSHOT_EVENTS = (
    f"SELECT {_BRONZE} FROM ({_snapshot('customers_old', '2025-03-16')})"
)

_CHANGED = ", ".join(
    f"CASE WHEN old_row.{name} IS DISTINCT FROM new_row.{name} THEN '{name}' END"
    for name in "full_name email country segment status balance_cents tags address notes updated_at".split()
)

CAPTURE_TABLE_DIFF = f"""
WITH olds AS (SELECT id, exported AS old_row FROM customers_old exported),
    news AS (SELECT id, exported AS new_row FROM customers_new exported)
SELECT id, CASE WHEN old_row IS NULL THEN 'c' WHEN new_row IS NULL THEN 'd' ELSE 'u' END AS op,
    {normalize_json_escapes(image("old_row"))} AS before_json, {normalize_json_escapes(image("new_row"))} AS after_json,
    CASE WHEN old_row IS NOT NULL AND new_row IS NOT NULL THEN concat_ws(',', {_CHANGED}) END AS changed_columns
FROM olds FULL JOIN news USING (id) WHERE old_row IS DISTINCT FROM new_row"""

ROUTE_CHANGES_BY_CONNECTOR = f"""
WITH {_LOG}
SELECT connector, lsn, topic_prefix || '.' || schema_name || '.' || table_name AS topic, change_kind, {_ID} AS id
FROM log JOIN connectors USING (db_name)
WHERE list_contains([trim(e, ' ') FOR e IN string_split(table_include_list, ',')], schema_name || '.' || table_name)"""

CAPTURE_COVERAGE_AUDIT = f"""
WITH {_LOG},
    logged AS (SELECT {TABLE}, count(*) AS change_count FROM log GROUP BY ALL),
    entries AS (
        SELECT DISTINCT connector, db_name, topic_prefix, trim(entry, ' ') AS entry
        FROM (SELECT *, unnest(string_split(table_include_list, ',')) AS entry FROM connectors)),
    compared AS (
        SELECT *, entry = schema_name || '.' || table_name AS exact,
            lower(entry) = lower(schema_name || '.' || table_name) AS alike
        FROM logged LEFT JOIN entries USING (db_name))
SELECT {TABLE}, change_count, count(*) FILTER (exact) AS connector_count,
    count(DISTINCT topic_prefix) FILTER (exact) AS topic_count,
    count(*) FILTER (alike AND NOT exact) AS miscased_entries,
    CASE WHEN connector_count > topic_count THEN 'published_twice' WHEN connector_count > 0 THEN 'captured'
        WHEN miscased_entries > 0 THEN 'wrong_case' ELSE 'not_captured' END AS finding
FROM compared GROUP BY {TABLE}, change_count"""

ENCODE_CHANGE_RECORDS = f"""
WITH {_LOG},
    marked AS (SELECT *, coalesce(op = 'u' AND old_row.id <> new_row.id, false) AS moved FROM log),
    parts AS (
        SELECT *, 1 AS seq FROM marked WHERE op IS NOT NULL AND NOT moved
        UNION ALL SELECT *, 2 FROM marked WHERE op = 'd'
        UNION ALL SELECT * REPLACE ('d' AS op, NULL AS new_row), unnest([1, 2]) FROM marked WHERE moved
        UNION ALL SELECT * REPLACE ('c' AS op, NULL AS old_row), 3 FROM marked WHERE moved)
SELECT lsn, seq, {_TOPIC} AS topic, {_KEY} AS msg_key,
    CASE WHEN seq <> 2 THEN {normalize_json_escapes(f"json_object('payload', {_ENVELOPE})")} END AS msg_value
FROM parts"""

TOPIC_APPEND_OFFSETS = f"""
WITH {_LOG},
    added AS (
        SELECT {_TOPIC} AS topic, {_PARTITION} AS partition_no, lsn, {_ID} AS id, is_tombstone
        FROM log, (VALUES (false), (true)) parts(is_tombstone) WHERE op = 'd' OR NOT is_tombstone),
    ends AS (SELECT topic, partition_no, max(log_offset) AS last_offset FROM topic_records GROUP BY ALL)
SELECT topic, partition_no,
    coalesce(last_offset, -1)
        + row_number() OVER (PARTITION BY topic, partition_no ORDER BY lsn, is_tombstone) AS log_offset,
    lsn, id, is_tombstone
FROM added LEFT JOIN ends USING (topic, partition_no)"""

_AFFECTED_ROWS = f"""touches AS (
    SELECT DISTINCT * FROM (SELECT tx_id, {TABLE}, unnest([old_row.id, new_row.id]) AS id FROM log)
    WHERE id IS NOT NULL)"""

TRANSACTION_SUMMARY = f"""
WITH {_LOG}, {_AFFECTED_ROWS}
SELECT tx_id, min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ts) AS commit_ts,
    count(*) AS change_count, count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 't') AS truncates,
    count(DISTINCT ({TABLE})) AS table_count,
    (SELECT count(*) FROM touches WHERE touches.tx_id = log.tx_id) AS rows_touched
FROM log GROUP BY tx_id"""

TRANSACTION_REPLAY_GROUPS = f"""
WITH RECURSIVE {_LOG}, {_AFFECTED_ROWS},
    nodes AS (SELECT tx_id AS node, max(lsn) AS last_lsn FROM log GROUP BY tx_id),
    links AS (
        SELECT tx_id AS a, min(tx_id) OVER (PARTITION BY {TABLE}, id) AS b FROM touches
        UNION ALL
        SELECT log.tx_id, truncates.tx_id FROM log JOIN log truncates USING ({TABLE}) WHERE truncates.op = 't'),
    {COMPONENTS}
SELECT node AS tx_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
    row_number() OVER (PARTITION BY label ORDER BY last_lsn) AS replay_position
FROM labels JOIN nodes USING (node)"""
