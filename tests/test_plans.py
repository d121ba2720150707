"""Every plan runs on sample, edge-case and empty tables and matches its reference SQL."""

import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowtide.plans import all_plans
from tests.builders import LARGE_DATA_CONF, get_physical_plan, session_settings
from tests.expected import assert_matches_sql, load_expected_sql

PLANS = all_plans()
STATEMENTS = load_expected_sql()

# Maps each data directory fixture to the Spark configuration to run it with.
SCENARIOS = {"sample_dir": {}, "odd_dir": LARGE_DATA_CONF, "empty_dir": {}}

# These plans have approximate or open-ended results and are tested separately.
PLANS_WITHOUT_SQL = {
    "approx_changed_customers",
    "approx_hot_keys_stream",
    "approx_record_size_quantiles",
    "change_log_key_sample",
    "connector_failure_forecast",
    "failure_trace_clusters",
    "typed_table_with_schema_evolution",
    "unusual_change_scores",
}


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Return a data directory and futures for the selected plans, which run on it concurrently to save time."""
    data_dir = request.getfixturevalue(request.param)
    selected_plans = {
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames
    }

    thread_state = threading.local()

    def run_plan(name):
        thread_state.steps = []
        result_df = PLANS[name](spark, data_dir)
        return (
            "".join([*thread_state.steps, get_physical_plan(result_df)]),
            result_df.toArrow(),
        )

    def with_plan_capture(action):
        """Wrap an action to capture its physical plan, since a materialized result shows only a scan."""

        def capture_and_run(df):
            if hasattr(thread_state, "steps"):
                thread_state.steps.append(get_physical_plan(df))
            return action(df)

        return capture_and_run

    dataframe_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, SCENARIOS[request.param]
    ):
        patch.setattr(
            dataframe_class, "checkpoint", with_plan_capture(dataframe_class.checkpoint)
        )
        patch.setattr(
            dataframe_class,
            "write",
            property(with_plan_capture(dataframe_class.write.fget)),
        )
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                name: pool.submit(run_plan, name) for name in selected_plans
            }


@pytest.mark.parametrize("name", PLANS)
def test_plan_avoids_unscalable_operators_and_matches_sql(runs, name):
    data_dir, futures = runs
    physical_plans, result_table = futures[name].result()
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in physical_plans
    if name not in PLANS_WITHOUT_SQL:
        assert_matches_sql(result_table, STATEMENTS[name], data_dir)


def test_every_plan_has_docstring_and_reference_sql_or_exemption():
    assert all(inspect.getdoc(plan) for plan in PLANS.values())
    assert set(PLANS) - set(STATEMENTS) == PLANS_WITHOUT_SQL


@pytest.mark.parametrize(
    "plan",
    [
        "customers_version_history",
        "status_transitions",
        "unavailable_notes_fill",
        "unusual_change_scores",
    ],
)
def test_ordered_scans_do_not_checkpoint_or_sort_row_images(
    spark, empty_dir, checkpointed, plan
):
    PLANS[plan](spark, empty_dir)
    assert checkpointed
    for df in checkpointed:
        sort_nodes = [
            line for line in get_physical_plan(df).splitlines() if "Sort " in line
        ]
        assert "after_json" not in str([df.columns, sort_nodes])
