"""Connector fleet metrics derived from health probes: availability, outages and root causes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import as_text
from rowtide.functions.times import (
    timestamp_to_date,
    floor_div,
    valid_epoch_or_null,
    seconds_between,
)
from rowtide.operators.changes import get_live_changes
from rowtide.operators.health import (
    PROBE_ORDER,
    is_http_ok,
    probe_outcomes,
    with_status,
)
from rowtide.operators.sequences import Sequences, first_after, last_before, sum_before
from rowtide.operators.skew import last_per_key, lookup_join

STALE_AFTER = timedelta(hours=6)
ALLOWED_WAIT = timedelta(minutes=5)
CAUSE_PREFIX = "Caused by: "


def daily_availability(probes: DataFrame) -> DataFrame:
    """Compute the fraction of healthy probes and the number of health transitions per connector and day."""
    outcomes = probe_outcomes(probes, "service_ok").distinct()
    with_previous = Sequences.of(outcomes, ["connector"], PROBE_ORDER).scan(
        was_healthy=last_before("healthy")
    )
    return with_previous.rows.groupBy(
        "connector", F.expr(f"{timestamp_to_date('ts')} AS probe_day")
    ).agg(
        F.expr("count(*) AS probes"),
        F.expr("count_if(healthy) AS healthy_probes"),
        F.expr("count_if(NOT service_ok) AS service_failures"),
        F.expr("count_if(healthy) / count(*) AS availability"),
        F.expr("count_if(healthy <> was_healthy) AS flips"),
    )


def _failing_runs(outcomes: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Return one row per run of consecutive unhealthy probes, grouped by key and recovery probe."""
    with_recovery = Sequences.of(outcomes, [key], PROBE_ORDER).scan(
        recovery=first_after("IF(healthy, struct(ts, probe_id), NULL)")
    )
    return (
        with_recovery.rows.where("NOT healthy")
        .groupBy(key, "recovery")
        .agg(
            F.expr("min(struct(ts, probe_id)).probe_id AS first_probe_id"),
            F.expr("min(ts) AS started_at"),
            F.expr("recovery.ts AS recovered_at"),
            *map(F.expr, aggregates),
        )
        .drop("recovery")
    )


def connector_outages(probes: DataFrame) -> DataFrame:
    """Return each connector's runs of consecutive failed probes, with the time to recovery if resolved."""
    runs = _failing_runs(
        probe_outcomes(probes).distinct(), "connector", "count(*) AS failed_probes"
    )
    return runs.selectExpr(
        "*", f"{seconds_between('started_at', 'recovered_at')} AS seconds_to_recover"
    )


def service_outages(probes: DataFrame, connectors: DataFrame) -> DataFrame:
    """Return each cluster's runs of consecutive service-down probes, across all of its connectors."""
    service_checks = probes.selectExpr(
        "probe_id",
        "connector",
        "ts",
        f"{is_http_ok('service_status')} AS healthy",
        "service_status IS NULL AS unanswered",
    ).distinct()
    clusters = connectors.where("cluster_name IS NOT NULL").select(
        "connector", "cluster_name"
    )
    return _failing_runs(
        lookup_join(service_checks, clusters, ["connector"], "inner"),
        "cluster_name",
        "count(*) AS down_probes",
        "count_if(unanswered) AS unanswered_probes",
        "count(DISTINCT connector) AS connector_count",
    )


def status_board(
    probes: DataFrame, connectors: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return the latest status of every connector that is registered, probed or both."""
    latest_probe_us = probes.selectExpr("max(unix_micros(ts))").first()[0] or 0
    stale_cutoff_us = latest_probe_us - stale_after // timedelta(microseconds=1)
    latest = last_per_key(
        probe_outcomes(probes),
        ["connector"],
        PROBE_ORDER,
        "max(IF(healthy, ts, NULL)) AS last_healthy_ts",
    )
    registered = connectors.selectExpr(
        "connector", "cluster_name", "true AS registered"
    )
    return latest.join(registered, "connector", "full").selectExpr(
        "connector",
        "registered IS NOT NULL AS registered",
        "cluster_name",
        "probe_id AS last_probe_id",
        "ts AS last_probe_ts",
        "last_healthy_ts",
        f"""CASE WHEN ts IS NULL THEN 'never_probed' WHEN unix_micros(ts) < {stale_cutoff_us}L THEN 'stale'
            WHEN healthy THEN 'healthy' ELSE 'failing' END AS status""",
    )


def failed_tasks(probes: DataFrame) -> DataFrame:
    """Return one row per probe and FAILED task, with the task's array index (`place`) and `trace`.

    Probes are not deduplicated.
    """
    # Skip parsing bodies that cannot contain FAILED, literally or Unicode-escaped, which is most of them.
    candidates = probes.where(r"contains(body, 'FAILED') OR contains(body, r'\u')")
    tasks = with_status(candidates, "trace").selectExpr(
        "probe_id", "connector", "ts", "posexplode(tasks) AS (place, task)"
    )
    return tasks.where(f"{as_text('task.state')} = 'FAILED'").selectExpr(
        "probe_id", "connector", "ts", "place", f"{as_text('task.trace')} AS trace"
    )


def root_cause_line(trace: str) -> str:
    """Build SQL for a stack trace's innermost `Caused by:` line without the prefix, or else its first line."""
    causes = (
        rf"filter(split({trace}, '\n'), line -> startswith(line, '{CAUSE_PREFIX}'))"
    )
    innermost = f"substr(try_element_at({causes}, -1), {len(CAUSE_PREFIX) + 1})"
    return rf"coalesce({innermost}, substring_index({trace}, '\n', 1))"


def failure_causes(probes: DataFrame) -> DataFrame:
    """Count failed task observations by the root cause exception in their stack trace."""
    exception = f"trim(substring_index({root_cause_line('trace')}, ':', 1))"
    failures = failed_tasks(probes).selectExpr(
        "probe_id",
        "connector",
        "ts",
        "place",
        f"coalesce(nullif({exception}, ''), 'unknown') AS root_cause",
    )
    return (
        failures.distinct()
        .groupBy("root_cause")
        .agg(
            F.expr("count(*) AS sightings"),
            F.expr("count(DISTINCT connector) AS connector_count"),
            F.expr("min(ts) AS first_seen"),
            F.expr("max(ts) AS last_seen"),
        )
    )


def outage_backlog(probes: DataFrame, connector: str, bronze: DataFrame) -> DataFrame:
    """Count the changes committed during each outage of a connector and report their maximum lag.

    Outage starts and commits are unioned into one timeline, where each commit is matched to the
    latest preceding outage start. This avoids a range join between changes and outages.
    """

    def ceil_millis_expr(timestamp: str) -> str:
        return floor_div(f"unix_micros({timestamp}) + 999", 1000)

    outages = connector_outages(
        probes.where(F.col("connector") == connector)
    ).selectExpr(
        f"{ceil_millis_expr('started_at')} AS at_ms",
        "struct(started_at, first_probe_id, recovered_at) AS outage",
    )
    commits = get_live_changes(bronze).groupBy(
        "id", "lsn", F.col("commit_ms").alias("at_ms")
    )
    commits = commits.agg(F.expr("max(ts_ms) AS handled_ms"))
    timeline = outages.unionByName(commits, True).selectExpr(
        "*", "outage IS NULL AS is_commit"
    )
    # Changes in a bulk transaction share one commit time; `lsn` and `id` let them be split across chunks.
    outage_events = (
        Sequences.of(timeline, [], ["at_ms", "is_commit", "lsn", "id", "outage"])
        .scan(last_outage=last_before("outage"))
        .rows.selectExpr(
            "coalesce(outage, last_outage) AS outage",
            "is_commit",
            "at_ms",
            "id",
            "lsn",
            "handled_ms",
        )
        .where(
            f"""NOT is_commit OR (outage IS NOT NULL
                AND coalesce(at_ms < {ceil_millis_expr("outage.recovered_at")}, true))"""
        )
    )
    per_id = outage_events.groupBy("outage", "id").agg(
        F.expr("count(DISTINCT lsn) AS changes"),
        F.expr("max(try_subtract(handled_ms, at_ms)) AS lag"),
    )
    return per_id.groupBy(
        "outage.first_probe_id", "outage.started_at", "outage.recovered_at"
    ).agg(
        F.expr("sum(changes) AS change_count"),
        F.expr("count(id) AS customers"),
        F.expr("max(lag) AS max_lag_ms"),
    )


def capture_stalls(
    bronze: DataFrame,
    probes: DataFrame,
    connector: str,
    allowed_wait: timedelta = ALLOWED_WAIT,
) -> DataFrame:
    """Find intervals in which a change was overdue for capture, and whether the connector's probes detected them.

    Capture deadlines, capture times and probes are unioned into one timeline. A running count of
    overdue changes identifies the intervals, which avoids joining intervals to each other or to probes.
    """
    changes = get_live_changes(bronze).where(
        f"{valid_epoch_or_null('commit_ms')} IS NOT NULL AND {valid_epoch_or_null('ts_ms')} IS NOT NULL"
    )
    timings = changes.groupBy("id", "lsn", "commit_ms").agg(
        F.expr(
            f"commit_ms * 1000 + {allowed_wait // timedelta(microseconds=1)}L AS due_us"
        ),
        F.expr("min(ts_ms) * 1000 AS handled_us"),
    )
    deltas = timings.where("handled_us > due_us").selectExpr(
        "stack(2, due_us, 1, handled_us, -1) AS (at_us, step)"
    )
    outcomes = probe_outcomes(probes.where(F.col("connector") == connector)).distinct()
    timeline = deltas.unionByName(
        outcomes.selectExpr("unix_micros(ts) AS at_us", "0 AS step", "healthy"), True
    )
    timeline = timeline.groupBy("at_us").agg(
        F.expr("sum(step) AS step"),
        F.expr("count_if(step > 0) AS fell_due"),
        F.expr("count(healthy) AS probes"),
        F.expr("bool_or(NOT healthy) AS failed"),
    )
    stall_start = "IF(open = 0, at_us, NULL)"
    in_stall = "open + step > 0"
    stalled = (
        Sequences.of(timeline, [], ["at_us"])
        .scan(open=sum_before("step"))
        .where("open > 0 OR step > 0")
        .scan(since_us=last_before(stall_start))
    )
    stalls = stalled.rows.groupBy(
        F.expr(f"timestamp_micros(coalesce({stall_start}, since_us)) AS started_at")
    ).agg(
        F.expr("timestamp_micros(max(at_us)) AS ended_at"),
        F.expr("sum(fell_due) AS overdue_changes"),
        F.expr(f"sum(IF({in_stall}, probes, 0)) AS probes"),
        F.expr(
            f"timestamp_micros(min(IF({in_stall} AND failed, at_us, NULL))) AS detected_at"
        ),
    )
    verdict = "CASE WHEN detected_at IS NOT NULL THEN 'detected' WHEN probes = 0 THEN 'unprobed' ELSE 'missed' END"
    return stalls.selectExpr("*", f"{verdict} AS verdict")


def alert_changes(outcomes: DataFrame) -> DataFrame:
    """Return the probes that raise or resolve an alert, which requires two consecutive matching outcomes.

    `outcomes` must be deduplicated `probe_outcomes`. A row with a non-null `alerted` carries state from
    history that is not replayed: whether the connector had an active alert after that probe.
    """
    alert_state = "coalesce(alerted, IF(healthy = was_healthy, NOT healthy, NULL))"
    return (
        Sequences.of(outcomes, ["connector"], PROBE_ORDER)
        .scan(was_healthy=last_before("healthy"))
        .where(f"{alert_state} IS NOT NULL")
        .scan(was_alerted=last_before(alert_state))
        .rows.where("alerted IS NULL AND healthy = coalesce(was_alerted, false)")
        .selectExpr(
            "probe_id", "connector", "ts", "IF(healthy, 'resolved', 'raised') AS alert"
        )
    )
