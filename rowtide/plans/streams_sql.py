"""DuckDB reference queries for the exact streaming plans, giving the expected results after all input is processed."""

from rowtide.plans import health_sql
from rowtide.plans.sql_parts import (
    EVENTS,
    IS_CHANGE,
    ON_CUSTOMERS,
    ON_ORDERS,
    PROBES,
    SALES,
    floor_div,
    in_range,
    integer,
    decode_lenient,
    moment,
    text,
    text_columns,
)

_WINNERS = f"""{EVENTS},
    winners AS (
        SELECT * FROM events WHERE {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY lsn DESC, partition_no DESC, log_offset DESC) = 1)"""

REPLICA_UPSERT_STREAM = f"""
WITH {_WINNERS}
SELECT topic, id, lsn, op, after_json AS row_json FROM winners WHERE op <> 'd'"""

DEDUPE_EVENTS_STREAM = f"""
WITH {EVENTS}
SELECT DISTINCT topic, id, lsn, op, before_json, after_json FROM events WHERE lsn IS NOT NULL
UNION ALL
SELECT topic, id, lsn, op, before_json, after_json FROM events WHERE lsn IS NULL"""

_EVENT_US = f"CASE WHEN {in_range('commit_ms')} THEN commit_ms * 1000 ELSE epoch_us(record_ts) END"

CHANGE_COUNTS_STREAM = f"""
WITH {EVENTS}
SELECT topic, {moment(f"{floor_div(_EVENT_US, 300_000_000)} * 300000")} AS window_start, count(*) AS event_count,
    count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(*) FILTER (coalesce(op, '') NOT IN ('r', 'c', 'u', 'd')) AS others
FROM events GROUP BY ALL"""

REJECT_RATE_STREAM = f"""
WITH {EVENTS}
SELECT topic, {moment(f"({floor_div('epoch_us(record_ts)', 900_000_000)} - back) * 900000")} AS window_start,
    count(*) AS value_count, count(reason) AS rejected, count(reason) / count(*) AS reject_rate,
    count(reason) >= 3 AND 20 * count(reason) > count(*) AS alert
FROM judged, range(4) quarters(back) WHERE msg_value IS NOT NULL GROUP BY 1, 2"""

CHANGE_BURSTS_STREAM = f"""
WITH keyed AS (SELECT *, {decode_lenient("msg_key")} AS key_text FROM topic_records WHERE msg_key IS NOT NULL),
    paused AS (
        SELECT *, epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER (PARTITION BY topic,
            key_text ORDER BY record_ts) AS pause
        FROM keyed),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY topic, key_text ORDER BY record_ts) AS burst
        FROM paused)
SELECT topic, key_text, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS records,
    count(*) - count(msg_value) AS tombstones
FROM numbered GROUP BY topic, key_text, burst"""

TOPIC_SILENCE_STREAM = """
WITH neighbours AS (
        SELECT topic, record_ts AS silent_from,
            lead(record_ts) OVER (PARTITION BY topic ORDER BY record_ts) AS silent_until,
            epoch_us(coalesce(silent_until, max(record_ts) OVER ())) - epoch_us(record_ts) AS silent_us
        FROM (SELECT DISTINCT topic, record_ts FROM topic_records))
SELECT topic, silent_from, silent_until, silent_us // 1000000 AS silent_seconds FROM neighbours
    WHERE silent_us > 1800000000"""

ORDERS_AFTER_CUSTOMER_CHANGE_STREAM = f"""
WITH {EVENTS},
    status_changes AS (
        SELECT DISTINCT id AS customer_id, commit_ms AS changed_ms, {text("after_json", "status")} AS new_status
        FROM events WHERE {ON_CUSTOMERS} AND op = 'u'
            AND {text("before_json", "status")} <> {text("after_json", "status")}),
    placed AS (
        SELECT DISTINCT id AS order_id, {integer("after_json", "customer_id")} AS customer_id, commit_ms AS ordered_ms
        FROM events WHERE {ON_ORDERS} AND op = 'c' AND id IS NOT NULL)
SELECT customer_id, changed_ms, new_status, order_id, ordered_ms FROM status_changes JOIN placed USING (customer_id)
WHERE ordered_ms::HUGEINT - changed_ms BETWEEN 0 AND 3600000"""

SEGMENT_BALANCES_STREAM = f"""
WITH {_WINNERS},
    changed AS (SELECT * FROM winners WHERE {ON_CUSTOMERS}),
    existing AS (
        SELECT {text_columns("after_json", "segment", "status")}, {integer("after_json", "balance_cents")} AS balance_cents
        FROM changed WHERE op <> 'd'
        UNION ALL SELECT segment, status, balance_cents FROM customers_old ANTI JOIN changed USING (id))
SELECT segment, count(*) AS customers, count(*) FILTER (status = 'active') AS active_customers,
    CAST(sum(coalesce(balance_cents, 0)) AS DECIMAL(38, 0)) AS balance_cents
FROM existing GROUP BY ALL"""

ENRICHED_ORDERS_STREAM = f"""
WITH {SALES}
SELECT orders.id AS order_id, orders.lsn AS order_lsn, orders.status AS order_status, total_cents, customer_id,
    customers.id IS NOT NULL AS customer_found, customers.lsn AS customer_lsn, full_name, email, segment,
    customers.status AS customer_status
FROM existing_orders orders LEFT JOIN existing_customers customers ON customers.id = customer_id"""

CONNECTOR_HEALTH_STREAM = health_sql.CONNECTOR_HEALTH_CHECK

HEALTH_ALERTS_STREAM = f"""
WITH {PROBES},
    seconds AS (SELECT * FROM probes QUALIFY healthy = lag(healthy) OVER (PARTITION BY connector ORDER BY ts, probe_id))
SELECT probe_id, connector, ts, CASE WHEN healthy THEN 'resolved' ELSE 'raised' END AS alert FROM seconds
QUALIFY healthy <> lag(healthy, 1, true) OVER (PARTITION BY connector ORDER BY ts, probe_id)"""
