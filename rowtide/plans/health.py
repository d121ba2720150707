"""Connector health monitoring, based on recorded probes."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import timestamp_literal, utc_datetime
from rowtide.models import failure_risk, trace_templates
from rowtide.operators import health, outages
from rowtide.plans import inputs
from rowtide.sources.tables import load_table
from rowtide.storage.parquet import write_parquet
from rowtide.storage.paths import SharedPath
from rowtide.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def connector_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each probe that the service responded and the connector and all its tasks are running.

    Returns one result per probe, with the first failure found. An unparseable response also counts as a
    failure.
    """
    return health.health_check(inputs.probes(spark, data_dir))


def connector_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the post-registration check to each probe: the connector and its first task must be running.

    Only the status document is checked. A missing state defaults to `UNKNOWN`, so a connector without
    tasks is not ready.
    """
    return health.readiness_check(inputs.probes(spark, data_dir))


def connector_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each connector's daily availability and flapping.

    Availability is the share of healthy probes. State transitions distinguish one long outage from many short ones.
    """
    return outages.daily_availability(inputs.probes(spark, data_dir))


def connector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed probes into outages and compute the time to recovery.

    An outage ends at the connector's next healthy probe; an ongoing outage has no recovery time.
    """
    return outages.connector_outages(inputs.probes(spark, data_dir))


def service_outages_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service-wide outages and count the affected connectors.

    Probes from all connectors in a cluster are combined, which gives more precise outage boundaries than
    the probes of any single connector.
    """
    probes = load_table(spark, data_dir, "health_probes")
    return outages.service_outages(probes, load_table(spark, data_dir, "connectors"))


def connector_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connector's latest status, flagging those that are unregistered, unprobed or stale.

    A connector that is no longer probed would otherwise look healthy forever. It becomes stale once its
    last probe is six hours behind the latest probe across all connectors.
    """
    return outages.status_board(
        inputs.probes(spark, data_dir), load_table(spark, data_dir, "connectors")
    )


def task_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed tasks by the root cause in their stack traces.

    The outer exception is usually just a wrapper, so the cause comes from the innermost `Caused by` line.
    """
    return outages.failure_causes(inputs.probes(spark, data_dir))


def outage_change_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change backlog for each outage of the customers connector.

    An off-peak outage may cause no backlog. Returns the number of changes committed and customers
    affected during each outage, and the maximum capture delay.
    """
    probes = inputs.probes(spark, data_dir)
    return outages.outage_backlog(probes, "sales-main", inputs.bronze(spark, data_dir))


def capture_stall_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which committed changes waited over five minutes for capture.

    A connector can stall while still reporting as running. Each interval records whether the customers
    connector's health check detected the stall, missed it, or did not probe at all.
    """
    return outages.capture_stalls(
        inputs.bronze(spark, data_dir), inputs.probes(spark, data_dir), "sales-main"
    )


def connector_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the probes before 19 March 2025, and score the failure risk of each later healthy probe.

    The target is a failed probe within the next six hours. The model is saved along with its
    evaluation metrics.
    """
    output_dir = new_scratch_path(spark, "failure_risk")
    cutoff = utc_datetime(2025, 3, 19)
    examples = materialize(
        failure_risk.build_probe_examples(inputs.probes(spark, data_dir))
    )
    failure_risk.train(examples, cutoff, f"{output_dir}/model")
    holdout = examples.where(f"ts >= {timestamp_literal(cutoff)}")
    predictions = write_parquet(
        failure_risk.score(holdout, f"{output_dir}/model"), f"{output_dir}/scores"
    )
    metrics = failure_risk.evaluate_predictions(predictions)
    SharedPath(spark, f"{output_dir}/quality.json").create_text(
        json.dumps(metrics._asdict())
    )
    log.info("the model in %s scored %s", output_dir, metrics)
    return predictions


def failure_trace_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed tasks by stack trace, write the assignments, and list the clusters with their templates.

    Names and numbers make nearly every trace unique. The templates are learned from the traces, so a
    new kind of failure forms its own cluster.
    """
    assignments = trace_templates.assign_failure_kinds(inputs.probes(spark, data_dir))
    return trace_templates.summarize_failure_kinds(
        write_parquet(assignments, new_scratch_path(spark, "failure_kinds"))
    )
