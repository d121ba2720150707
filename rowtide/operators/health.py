"""Health checks over recorded probes of a connector service.

A probe contains two HTTP status codes (null on timeout) and the connector's status document. The
checks work on both batch and streaming DataFrames, and malformed probes still receive a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide.functions.documents import (
    as_integer,
    as_text,
    with_column_evaluated_once,
    value_at,
    with_parsed_json,
)
from rowtide.operators.skew import last_per_key

RUNNING = "'RUNNING'"
PROBE_ORDER = ["ts", "probe_id"]


def is_http_ok(http_code: str) -> str:
    """Build a SQL predicate that is true if the status code is non-null and not 4xx or 5xx."""
    return f"coalesce({http_code} NOT BETWEEN 400 AND 599, false)"


def with_status(probes: DataFrame, *task_fields: str) -> DataFrame:
    """Add `connector_state`, `status_document` and `tasks` (null unless it is a JSON array).

    Each task has `id`, `state` and `task_fields` as VARIANTs.
    """
    task_schema = ", ".join(
        f"{name}: VARIANT" for name in ("id", "state", *task_fields)
    )
    parsed = with_parsed_json(probes, "body", "status_document")
    parsed = with_column_evaluated_once(
        parsed,
        "connector_state",
        as_text(value_at("status_document", "connector.state")),
    )
    return with_column_evaluated_once(
        parsed,
        "tasks",
        value_at("status_document", "tasks", f"ARRAY<STRUCT<{task_schema}>>"),
    )


def with_health_checks(probes: DataFrame) -> DataFrame:
    """Add health check columns: the service must respond, and the connector and all tasks must be running.

    `fault` is the first failed connector check, regardless of service status; `bad_task_id` and
    `bad_state` give the details. An empty task list passes, but a missing one fails.
    """
    is_not_running = f"NOT ({as_text('task.state')} <=> {RUNNING})"
    checked = with_column_evaluated_once(
        with_status(probes), "bad_tasks", f"filter(tasks, task -> {is_not_running})"
    )
    checked = checked.selectExpr(
        "*",
        f"{is_http_ok('service_status')} AS service_ok",
        f"""CASE WHEN NOT {is_http_ok("connector_status")} THEN 'http'
            WHEN connector_state IS NULL THEN 'malformed'
            WHEN connector_state <> {RUNNING} THEN 'connector'
            WHEN bad_tasks IS NULL THEN 'malformed'
            WHEN size(bad_tasks) > 0 THEN 'task' END AS fault""",
    )
    return checked.selectExpr(
        *probes.columns,
        "service_ok",
        "fault",
        f"IF(fault = 'task', {as_integer('get(bad_tasks, 0).id')}, NULL) AS bad_task_id",
        f"""CASE fault WHEN 'task' THEN {as_text("get(bad_tasks, 0).state")}
            WHEN 'connector' THEN connector_state END AS bad_state""",
        """CASE WHEN NOT service_ok THEN 'service_unavailable'
            WHEN fault IS NOT NULL THEN 'connector_unhealthy' ELSE 'healthy' END AS verdict""",
        "service_ok AND fault IS NULL AS healthy",
    )


def health_check(probes: DataFrame) -> DataFrame:
    """Return one verdict per probe. When streaming, deduplication keeps all seen probe ids in state."""
    columns = [
        "probe_id",
        "connector",
        "service_ok",
        "fault",
        "bad_task_id",
        "bad_state",
        "verdict",
    ]
    return with_health_checks(probes).select(*columns).distinct()


def readiness_check(probes: DataFrame) -> DataFrame:
    """Check that a newly registered connector and its first listed task are running.

    Unlike the health check, this ignores the remaining tasks and fails on an empty task list.
    """
    states = with_status(probes).selectExpr(
        "probe_id",
        "connector",
        "coalesce(connector_state, 'UNKNOWN') AS connector_state",
        f"coalesce({as_text('get(tasks, 0).state')}, 'UNKNOWN') AS task_state",
    )
    is_ready = f"connector_state = {RUNNING} AND task_state = {RUNNING}"
    return states.distinct().selectExpr("*", f"{is_ready} AS ready")


def latest_probes(probes: DataFrame) -> DataFrame:
    """Return the latest probe for each connector."""
    return last_per_key(probes, ["connector"], PROBE_ORDER)


def probe_outcomes(probes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `probe_id`, `connector`, `ts`, `healthy` and `extra_columns`, without deduplicating."""
    return with_health_checks(probes).select(
        "probe_id", "connector", "ts", "healthy", *extra_columns
    )
