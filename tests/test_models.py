"""Models detect patterns injected into synthetic data and generalize to held-out data."""

import random
import string
from datetime import timedelta

import pytest

from rowtide.functions.times import timestamp_literal, utc_datetime
from rowtide.models import failure_risk
from rowtide.models.trace_templates import assign_failure_kinds, summarize_failure_kinds
from rowtide.models.traffic_forecast import forecast_changes
from rowtide.models.unusual_changes import score_customer_days
from rowtide.sources.tables import load_table
from rowtide.storage.scratch import materialize
from tests.builders import (
    PROBES_SCHEMA,
    START,
    bag,
    make_bronze_df,
    collect_sorted_column,
    event,
    make_df,
    probe,
    status,
)


def test_risk_model_holdout_auc_is_near_or_above_latency_baseline(
    spark, data_root, tmp_path
):
    probes_df = load_table(spark, str(data_root / "sf0.1"), "health_probes")
    cutoff = utc_datetime(2025, 3, 19)
    examples_df = materialize(failure_risk.build_probe_examples(probes_df))
    failure_risk.train(examples_df, cutoff, f"{tmp_path}/model")
    scored_df = failure_risk.score(
        examples_df.where(f"ts >= {timestamp_literal(cutoff)}"), f"{tmp_path}/model"
    )
    latency_df = probes_df.selectExpr(
        "probe_id", "DOUBLE(coalesce(elapsed_ms, 0)) AS risk"
    ).distinct()
    baseline = failure_risk.evaluate_predictions(
        scored_df.drop("risk").join(latency_df, "probe_id")
    )
    assert failure_risk.evaluate_predictions(scored_df).area_under_roc >= max(
        0.55, baseline.area_under_roc - 0.01
    )


def test_features_do_not_leak_future_data(spark):
    states = ["RUNNING", "FAILED", "RUNNING", "RUNNING", "FAILED", "RUNNING"]
    probes = [
        probe(probe_id, status(state), elapsed_ms=probe_id * 10)
        for probe_id, state in enumerate(states)
    ]
    partial_df, full_df = (
        failure_risk.build_probe_examples(make_df(spark, PROBES_SCHEMA, history))
        for history in (probes[:4], probes)
    )
    assert bag(partial_df.drop("fails_soon")) == bag(
        full_df.where("probe_id < 4").drop("fails_soon")
    )


def test_label_counts_only_later_failures_within_horizon(spark, tmp_path):
    healthy_probes = [
        probe(probe_id, status(), minute=minute)
        for probe_id, minute in enumerate([39, 40, 400])
    ]
    examples_df = failure_risk.build_probe_examples(
        make_df(spark, PROBES_SCHEMA, [*healthy_probes, probe(9, None, minute=400)])
    )
    failure_risk.train(examples_df, START, f"{tmp_path}/model")
    scored_df = failure_risk.score(examples_df, f"{tmp_path}/model")
    assert set(bag(scored_df, "probe_id", "fails_soon", "risk")) == {
        (0, False, 0.5),
        (1, True, 0.5),
        (2, False, 0.5),
    }


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def get_change_count(hour):
        return 1 + hour + (20 if hour % 24 == 9 else 0)

    events = [
        event(n, hour, minute=60 * hour)
        for hour in range(50)
        for n in range(get_change_count(hour))
    ]
    forecast = (
        forecast_changes(make_bronze_df(spark, *events)).orderBy("hour_start").collect()
    )
    assert [row.expected_changes for row in forecast] == pytest.approx(
        [get_change_count(hour) for hour in range(50, 74)]
    )
    assert forecast[0].residual_rms == pytest.approx(0, abs=1e-5)
    assert forecast_changes(
        make_bronze_df(spark, event(1, 1), event(1, 2, minute=46 * 60))
    ).isEmpty()


def test_traces_are_grouped_by_template(spark):
    # The exceptions and their messages are synthetic.
    rng = random.Random(3)
    template_counts = {
        (
            "a.Busy: slot <*> is held by process <*>",
            "a.Busy: slot <*> is held by process <*>",
        ): 40,
        ("a.Denied: user <*> may not read table <*>", "b.Socket: reset by peer"): 30,
        (
            "a.Denied: user <*> may not read table <*>",
            "b.Expired: ticket <*> is too old",
        ): 20,
        ("a.Denied: the login of <*> has run out", "b.Socket: reset by peer"): 12,
    }

    def render_template(template):
        values = (
            rng.choice(["", "_7"]).join(rng.choices(string.ascii_lowercase, k=5))
            for _ in range(2)
        )
        return template.replace("<*>", "{}").format(*values)

    traces = [
        render_template(message)
        + "\n\tat c.D.run" * rng.randrange(4)
        + ("" if cause == message else f"\nCaused by: {render_template(cause)}")
        for (message, cause), count in template_counts.items()
        for _ in range(count)
    ]
    probes = [
        probe(n, status("RUNNING", "FAILED", trace=trace))
        for n, trace in enumerate([*traces, None])
    ]
    summary_rows = summarize_failure_kinds(
        assign_failure_kinds(make_df(spark, PROBES_SCHEMA, probes * 2))
    ).collect()
    expected = template_counts | {("(no trace)", "(no trace)"): 1}
    assert {
        (row.message_template, row.cause_template): row.sightings
        for row in summary_rows
    } == expected


def test_flags_injected_anomalies_but_not_consistently_high_volume_account(spark):
    rng, events = random.Random(4), []
    for row_id in range(120):
        row = {"balance_cents": 0, "email": "a", "country": "DE"}
        for day in range(6):
            anomaly_id = row_id if day == 3 else None
            for _ in range(
                60 if row_id == 7 or anomaly_id == 1 else rng.randrange(1, 3)
            ):
                row["balance_cents"] += (
                    10**9 if anomaly_id == 2 else rng.randrange(100, 900)
                )
                row |= {"email": "b", "country": "FR"} if anomaly_id == 3 else {}
                events.append(event(row_id, len(events), minute=day * 1440, **row))
    findings_df = score_customer_days(make_bronze_df(spark, *events)).where(
        "finding IS NOT NULL"
    )
    assert set(bag(findings_df, "id", "finding")) == {
        (1, "runaway_writer"),
        (2, "balance_jump"),
        (3, "odd_edit"),
    }
    assert set(collect_sorted_column(findings_df, "change_day")) == {
        (START + timedelta(days=3)).date()
    }
