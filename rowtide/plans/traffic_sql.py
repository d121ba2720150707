"""DuckDB reference queries for the exact traffic plans."""

from rowtide.plans.sql_parts import (
    EVENTS,
    HISTORY,
    IS_CHANGE,
    day,
    floor_div,
    in_range,
    integer,
    moment,
)

CHANGE_VOLUME_ROLLUP = f"""
SELECT ['day_op', 'day', NULL, 'total'][grouping(event_day, op) + 1] AS grain, event_day, op,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    CAST(coalesce(sum(coalesce(strlen(before_json), 0) + coalesce(strlen(after_json), 0)), 0) AS BIGINT) AS image_bytes
FROM (SELECT *, {day("ts_ms")} AS event_day FROM bronze_history) GROUP BY ROLLUP (event_day, op)"""

_LIVE = f"live AS (SELECT * FROM history WHERE {IS_CHANGE} AND op <> 'r' AND {in_range('commit_ms')})"

CAPTURE_LAG_PERCENTILES = f"""
WITH {HISTORY}, {_LIVE},
    lags AS (SELECT commit_ms, min(ts_ms) - commit_ms AS lag FROM live
        WHERE {in_range("ts_ms")} GROUP BY id, lsn, commit_ms),
    hours AS (SELECT commit_ms // 3600000 AS hour, list(lag ORDER BY lag) AS sorted FROM lags GROUP BY ALL)
SELECT {moment("hour * 3600000")} AS commit_hour, len(sorted) AS change_count,
    len([lag FOR lag IN sorted IF lag < 0]) AS negative_lags,
    sorted[(50 * len(sorted) + 99) // 100] AS p50_ms, sorted[(95 * len(sorted) + 99) // 100] AS p95_ms,
    sorted[(99 * len(sorted) + 99) // 100] AS p99_ms, sorted[-1] AS max_ms
FROM hours"""

CHANGE_VOLUME_SPIKES = f"""
WITH counts AS (
        SELECT topic, CAST({floor_div("epoch_us(record_ts)", 3_600_000_000)} AS BIGINT) AS hour, count(*) AS found
        FROM topic_records GROUP BY ALL),
    hours AS (SELECT topic, unnest(range(min(hour), max(hour) + 1)) AS hour FROM counts GROUP BY topic),
    series AS (
        SELECT topic, hour, coalesce(found, 0) AS records,
            CASE WHEN count(*) OVER w = 24 THEN median(coalesce(found, 0)) OVER w END AS baseline
        FROM hours LEFT JOIN counts USING (topic, hour)
        WINDOW w AS (PARTITION BY topic ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT topic, {moment("hour * 3600000")} AS hour_start, records, baseline,
    CASE WHEN baseline IS NULL THEN 'warming_up' WHEN records > 3 * baseline THEN 'spike'
        WHEN 3 * records < baseline THEN 'drop' ELSE 'normal' END AS flag
FROM series"""

CHANGE_VOLUME_FORECAST = f"""
WITH {HISTORY}, {_LIVE},
    counts AS (SELECT commit_ms // 3600000 AS hour, count(DISTINCT (id, lsn, commit_ms)) AS found
        FROM live GROUP BY ALL),
    series AS (
        SELECT hour, coalesce(found, 0) AS changes, avg(hour) OVER w AS mean_hour,
            avg(coalesce(found, 0)) OVER w AS level
        FROM (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM counts) LEFT JOIN counts USING (hour)
        WINDOW w AS (PARTITION BY hour % 24)),
    fit AS (SELECT regr_slope(changes - level, hour - mean_hour) AS slope, count(*) AS hours, max(hour) AS last
        FROM series),
    errors AS (SELECT sqrt(avg((changes - level - slope * (hour - mean_hour)) ** 2)) AS residual_rms FROM series, fit)
SELECT {moment("(hour + 24) * 3600000")} AS hour_start, level + slope * (hour + 24 - mean_hour) AS expected_changes,
    residual_rms, hours AS training_hours
FROM series, fit, errors WHERE hour > last - 24 AND hours >= 48"""

CONSUMER_GROUP_LAG = """
WITH positions AS (
        SELECT group_name, topic, partition_no,
            first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
        FROM consumer_offsets GROUP BY ALL),
    followed AS (
        SELECT group_name, topic, partition_no FROM positions
        UNION
        SELECT group_name, topic, partitions.partition_no
        FROM positions JOIN (SELECT DISTINCT topic, partition_no FROM topic_records) partitions USING (topic)),
    marked AS (
        SELECT *, log_offset IS NOT NULL AND (next_offset IS NULL OR log_offset >= next_offset) AS unread,
            (SELECT max(epoch_us(record_ts)) FROM topic_records) - epoch_us(record_ts) AS age_us
        FROM followed LEFT JOIN positions USING (group_name, topic, partition_no)
            LEFT JOIN (SELECT topic, partition_no, log_offset, record_ts FROM topic_records)
                USING (topic, partition_no))
SELECT group_name, topic, partition_no, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (unread) AS unread_records, min(record_ts) FILTER (unread) AS oldest_unread_ts,
    count(*) FILTER (unread AND age_us > 144 * 3600 * 1000000::BIGINT) AS at_risk_records
FROM marked GROUP BY ALL"""

CONSUMER_CONSISTENT_CUT = f"""
WITH {EVENTS},
    positions AS (
        SELECT group_name, topic, partition_no, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next
        FROM consumer_offsets GROUP BY ALL),
    changes AS MATERIALIZED (
        SELECT group_name, topic, id, lsn, {integer("env", "source.txId")} AS tx_id,
            coalesce(bool_or(log_offset < next), false) AS is_read
        FROM events JOIN (SELECT DISTINCT group_name, topic FROM positions) USING (topic)
            LEFT JOIN positions USING (group_name, topic, partition_no)
        WHERE lsn IS NOT NULL AND tx_id IS NOT NULL GROUP BY ALL),
    transactions AS MATERIALIZED (
        SELECT group_name, min(lsn) AS first_lsn, max(lsn) AS last_lsn, bool_and(is_read) AS whole,
            bool_or(is_read) AS begun
        FROM changes GROUP BY group_name, tx_id),
    barriers AS (
        SELECT group_name, min(first_lsn) FILTER (NOT whole) AS barrier, count(*) FILTER (begun AND NOT whole) AS torn
        FROM transactions GROUP BY ALL),
    cuts AS (
        SELECT group_name, max(lsn) AS safe_lsn FROM changes cut JOIN barriers USING (group_name)
        WHERE (barrier IS NULL OR lsn < barrier) AND NOT EXISTS (
            FROM transactions t
            WHERE first_lsn < last_lsn AND t.group_name = cut.group_name AND first_lsn <= lsn AND lsn < last_lsn)
        GROUP BY ALL)
SELECT group_name, safe_lsn, count(*) FILTER (lsn <= safe_lsn) AS safe_changes,
    count(*) FILTER (is_read) - safe_changes AS held_changes, count(*) FILTER (NOT is_read) AS unread_changes,
    coalesce(max(torn), 0) AS torn_transactions
FROM (SELECT DISTINCT group_name FROM positions) LEFT JOIN changes USING (group_name)
    LEFT JOIN cuts USING (group_name) LEFT JOIN barriers USING (group_name)
GROUP BY group_name, safe_lsn"""
