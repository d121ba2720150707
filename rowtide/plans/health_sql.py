"""DuckDB SQL queries for the expected results of the exact (non-approximate) health plans."""

from rowtide.plans.sql_parts import (
    HISTORY,
    IS_CHANGE,
    PROBES,
    floor_div,
    in_range,
    integer,
    moment,
    text,
)

CONNECTOR_HEALTH_CHECK = f"""
WITH {PROBES}
SELECT probe_id, connector, service_ok,
    CASE WHEN NOT connector_ok THEN 'http' WHEN connector_state IS NULL THEN 'malformed'
        WHEN connector_state <> 'RUNNING' THEN 'connector' WHEN tasks IS NULL THEN 'malformed'
        WHEN len(bad_tasks) > 0 THEN 'task' END AS fault,
    CASE WHEN fault = 'task' THEN {integer("bad_tasks[1]", "id")} END AS bad_task_id,
    CASE fault WHEN 'task' THEN {text("bad_tasks[1]", "state")} WHEN 'connector' THEN connector_state END AS bad_state,
    CASE WHEN NOT service_ok THEN 'service_unavailable' WHEN healthy
        THEN 'healthy' ELSE 'connector_unhealthy' END AS verdict
FROM probes"""

CONNECTOR_READINESS_CHECK = f"""
WITH {PROBES}
SELECT *, connector_state = 'RUNNING' AND task_state = 'RUNNING' AS ready
FROM (
    SELECT probe_id, connector, coalesce(connector_state, 'UNKNOWN') AS connector_state,
        coalesce({text("tasks[1]", "state")}, 'UNKNOWN') AS task_state
    FROM probes)"""

CONNECTOR_AVAILABILITY_DAILY = f"""
WITH {PROBES}
SELECT connector, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS probe_day, count(*) AS probes,
    count(*) FILTER (healthy) AS healthy_probes, count(*) FILTER (NOT service_ok) AS service_failures,
    avg(healthy::INT) AS availability, count(*) FILTER (flipped) AS flips
FROM (SELECT *, healthy <> lag(healthy) OVER (PARTITION BY connector ORDER BY ts, probe_id) AS flipped FROM probes)
GROUP BY ALL"""


def _failure_runs_cte(relation: str, partition_key: str, is_healthy: str) -> str:
    """Build the `failing` CTE: failed probes with their `run` number and the next successful probe's timestamp."""
    return f"""failing AS (
        SELECT *, count(*) FILTER ({is_healthy}) OVER w AS run,
            min(ts) FILTER ({is_healthy}) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
        FROM {relation} WINDOW w AS (PARTITION BY {partition_key} ORDER BY ts, probe_id) QUALIFY NOT {is_healthy})"""


_OUTAGES = f"""{PROBES}, {_failure_runs_cte("probes", "connector", "healthy")},
    outages AS (
        SELECT connector, first(probe_id ORDER BY ts, probe_id) AS first_probe_id, min(ts) AS started_at,
            recovered_at, count(*) AS failed_probes
        FROM failing GROUP BY connector, run, recovered_at)"""

CONNECTOR_OUTAGES = f"""
WITH {_OUTAGES}
SELECT *, CAST({floor_div("epoch_us(recovered_at) - epoch_us(started_at)", 1_000_000)} AS BIGINT) AS seconds_to_recover
FROM outages"""

SERVICE_OUTAGES_BY_CLUSTER = f"""
WITH {PROBES},
    placed AS (SELECT * FROM probes JOIN connectors USING (connector) WHERE cluster_name IS NOT NULL),
    {_failure_runs_cte("placed", "cluster_name", "service_ok")}
SELECT cluster_name, first(probe_id ORDER BY ts, probe_id) AS first_probe_id, min(ts) AS started_at, recovered_at,
    count(*) AS down_probes, count(*) - count(service_status) AS unanswered_probes,
    count(DISTINCT connector) AS connector_count
FROM failing GROUP BY cluster_name, run, recovered_at"""

CONNECTOR_LATEST_STATUS = f"""
WITH {PROBES},
    latest AS (
        SELECT *, max(ts) FILTER (healthy) OVER (PARTITION BY connector) AS last_healthy_ts,
            epoch_us(max(ts) OVER ()) - epoch_us(ts) AS age_us
        FROM probes QUALIFY row_number() OVER (PARTITION BY connector ORDER BY ts DESC, probe_id DESC) = 1)
SELECT connector, slot_name IS NOT NULL AS registered, cluster_name, probe_id AS last_probe_id,
    ts AS last_probe_ts, last_healthy_ts,
    CASE WHEN probe_id IS NULL THEN 'never_probed' WHEN age_us > 6 * 3600 * 1000000::BIGINT THEN 'stale'
        WHEN healthy THEN 'healthy' ELSE 'failing' END AS status
FROM latest FULL JOIN connectors USING (connector)"""

TASK_FAILURE_CAUSES = f"""
WITH {PROBES},
    sightings AS (
        SELECT connector, ts, string_split({text("task", "trace")}, chr(10)) AS lines
        FROM (SELECT connector, ts, unnest(tasks) AS task FROM probes) WHERE {text("task", "state")} = 'FAILED'),
    causes AS (
        SELECT *, coalesce(([line[12:] FOR line IN lines IF starts_with(line, 'Caused by: ')])[-1], lines[1]) AS cause
        FROM sightings)
SELECT coalesce(nullif(trim(split_part(cause, ':', 1), ' '), ''), 'unknown') AS root_cause, count(*) AS sightings,
    count(DISTINCT connector) AS connector_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM causes GROUP BY ALL"""

OUTAGE_CHANGE_BACKLOG = f"""
WITH {_OUTAGES}, {HISTORY},
    live AS (SELECT id, lsn, ts_ms, commit_ms::HUGEINT AS commit_ms FROM history WHERE {IS_CHANGE} AND op <> 'r')
SELECT first_probe_id, started_at, recovered_at, count(DISTINCT (id, lsn)) FILTER (id IS NOT NULL) AS change_count,
    count(DISTINCT id) AS customers, max(try_cast(ts_ms - commit_ms AS BIGINT)) AS max_lag_ms
FROM (SELECT * FROM outages WHERE connector = 'sales-main') LEFT JOIN live
    ON commit_ms * 1000 >= epoch_us(started_at) AND (recovered_at IS NULL OR commit_ms * 1000 < epoch_us(recovered_at))
GROUP BY ALL"""

CAPTURE_STALL_DETECTION = f"""
WITH {HISTORY}, {PROBES},
    overdue AS (
        SELECT commit_ms + 300000 AS due_ms, min(ts_ms) AS handled_ms FROM history
        WHERE {IS_CHANGE} AND op <> 'r' AND {in_range("commit_ms")} AND {in_range("ts_ms")}
        GROUP BY id, lsn, commit_ms HAVING handled_ms > due_ms),
    starts AS (
        SELECT DISTINCT due_ms AS start_ms FROM overdue one
        WHERE NOT EXISTS (FROM overdue other WHERE other.due_ms < one.due_ms AND other.handled_ms >= one.due_ms)),
    stretches AS (
        SELECT {moment("start_ms")} AS started_at, {moment("max(handled_ms)")} AS ended_at, count(*) AS overdue_changes
        FROM overdue ASOF JOIN starts ON due_ms >= start_ms GROUP BY start_ms)
SELECT started_at, ended_at, overdue_changes, count(ts) AS probes, min(ts) FILTER (NOT healthy) AS detected_at,
    CASE WHEN bool_or(NOT healthy) THEN 'detected' WHEN count(ts) = 0 THEN 'unprobed' ELSE 'missed' END AS verdict
FROM stretches LEFT JOIN (FROM probes WHERE connector = 'sales-main') ON ts >= started_at AND ts < ended_at
GROUP BY started_at, ended_at, overdue_changes"""
