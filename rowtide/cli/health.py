"""Commands for checking connector health from recorded probes."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.cli.options import (
    OUTPUT_OPTION,
    MAX_DISPLAY_ROWS,
    STREAM_OPTIONS,
    checkpoint,
    command,
    optional_arg,
    required_arg,
    session,
)
from rowtide.operators.health import health_check, latest_probes, readiness_check
from rowtide.schemas import PROBE_SCHEMA
from rowtide.sources.topics import stream_folder
from rowtide.streaming.alerts import HealthAlerts, HealthVerdicts

PROBES = required_arg("--probes", "recorded probes, as Parquet")
CONNECTOR = optional_arg("--connector", "check only this connector")


@command("health", PROBES, CONNECTOR)
def health(args: Namespace) -> int:
    """Fail unless each connector's latest probe shows the service, the connector and all tasks running."""
    return _report_checks(
        health_check(_load_latest_probes(args)), passed="verdict = 'healthy'"
    )


@command("ready", PROBES, CONNECTOR)
def ready(args: Namespace) -> int:
    """Fail unless each connector's latest probe shows the connector and its first task running."""
    return _report_checks(readiness_check(_load_latest_probes(args)), passed="ready")


@command("watch", PROBES, OUTPUT_OPTION, *STREAM_OPTIONS)
def watch(args: Namespace) -> None:
    """Stream probes from a directory and maintain the health verdict and alert tables."""
    spark = session(args)
    checkpoint_root = checkpoint(args)
    probes_df = stream_folder(spark, args.probes, PROBE_SCHEMA)
    verdicts_run = HealthVerdicts(spark, f"{args.output}/verdicts").start(
        probes_df, checkpoint_root / "verdicts"
    )
    (
        verdicts_run
        + HealthAlerts(spark, args.output).start(probes_df, checkpoint_root / "alerts")
    ).wait()


def _load_latest_probes(args: Namespace) -> DataFrame:
    reader = session(args).read.schema(PROBE_SCHEMA).option("recursiveFileLookup", True)
    probes_df = reader.parquet(args.probes)
    return latest_probes(
        probes_df.where(F.col("connector") == args.connector)
        if args.connector
        else probes_df
    )


def _report_checks(checks_df: DataFrame, passed: str) -> int:
    """Print the check results. Return 1 if any connector failed or none were checked, otherwise 0."""
    total, failed = checks_df.selectExpr("count(*)", f"count_if(NOT {passed})").first()
    print(f"{total - failed} of {total} connectors passed")
    if failed:
        checks_df.where(f"NOT {passed}").orderBy("connector").show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    return 1 if failed or not total else 0
