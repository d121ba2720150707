"""Tests for the health and readiness checks, which differ on empty task lists and on tasks after the first."""

from rowtide.operators.health import health_check, readiness_check
from rowtide.operators.outages import connector_outages
from tests.builders import PROBES_SCHEMA, bag, make_df, probe, status

UNHEALTHY = "connector_unhealthy"

# Synthetic cases: HTTP status codes, body, expected (verdict, fault, bad_task_id, bad_state), expected readiness.
CASES = [
    ((200, 200), status("RUNNING", "RUNNING"), ("healthy", None, None, None), True),
    ((302, 600), status("RUNNING"), ("healthy", None, None, None), False),
    (
        (200, 200),
        status("PAUSED", "FAILED"),
        (UNHEALTHY, "connector", None, "PAUSED"),
        False,
    ),
    (
        (200, 200),
        status("RUNNING", "FAILED", "PAUSED"),
        (UNHEALTHY, "task", 0, "FAILED"),
        False,
    ),
    (
        (200, 200),
        status("RUNNING", "RUNNING", "running"),
        (UNHEALTHY, "task", 1, "running"),
        True,
    ),
    ((200, 200), status("RUNNING", None), (UNHEALTHY, "task", 0, None), False),
    (
        (200, 200),
        '{"connector":{"state":"RUNNING"}}',
        (UNHEALTHY, "malformed", None, None),
        False,
    ),
    (
        (200, 200),
        status("RUNNING", "RUNNING")[:-1],
        (UNHEALTHY, "malformed", None, None),
        False,
    ),
    ((200, 404), "{}", (UNHEALTHY, "http", None, None), False),
    (
        (503, 200),
        status("RUNNING", "RUNNING"),
        ("service_unavailable", None, None, None),
        True,
    ),
    ((None, None), None, ("service_unavailable", "http", None, None), False),
]


def test_health_and_readiness_checks(spark):
    probes = make_df(
        spark,
        PROBES_SCHEMA,
        [probe(i, body, codes=codes) for i, (codes, body, *_) in enumerate(CASES)] * 2,
    )
    health_df = (
        health_check(probes)
        .orderBy("probe_id")
        .select("verdict", "fault", "bad_task_id", "bad_state")
    )
    assert [tuple(row) for row in health_df.collect()] == [case[2] for case in CASES]
    assert [
        row.ready for row in readiness_check(probes).orderBy("probe_id").collect()
    ] == [case[3] for case in CASES]


def test_outage_ends_at_next_healthy_probe(spark):
    probes = [
        probe(probe_id, status() if outcome == "+" else None)
        for probe_id, outcome in enumerate("--++-+--")
    ]
    outages = connector_outages(make_df(spark, PROBES_SCHEMA, probes))
    expected = {(0, 2, 120), (4, 1, 60), (6, 2, None)}
    assert (
        set(bag(outages, "first_probe_id", "failed_probes", "seconds_to_recover"))
        == expected
    )
