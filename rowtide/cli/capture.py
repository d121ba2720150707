"""Commands for generating change events from database tables and the transaction log."""

from __future__ import annotations

import os
from argparse import ArgumentTypeError, Namespace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rowtide.cli.options import (
    KEY_OPTION,
    NEW_OUTPUT_OPTION,
    OUTPUT_OPTION,
    STREAM_OPTIONS,
    checkpoint,
    command,
    moment,
    optional_arg,
    pair,
    repeatable_arg,
    required_arg,
    session,
)
from rowtide.jobs.capture import CaptureSettings, SourceDatabase, run_capture
from rowtide.operators.capture import (
    TableName,
    images_to_changes,
    changes_to_bronze,
    diff_tables,
)
from rowtide.operators.events import Envelope
from rowtide.sinks.topics import open_target
from rowtide.sources.database import Database
from rowtide.sources.topics import open_source
from rowtide.storage.parquet import write_parquet
from rowtide.streaming.capture import ContinuousCapture, InitialSnapshot

# Read credentials from the environment because command-line arguments are visible to other users.
CREDENTIAL_VARIABLES = {"user": "ROWTIDE_DB_USER", "password": "ROWTIDE_DB_PASSWORD"}


def table_name(argument: str) -> TableName:
    parts = argument.split(".")
    if len(parts) != len(TableName._fields) or not all(parts):
        raise ArgumentTypeError(f"{argument!r} is not named as database.schema.table")
    return TableName(*parts)


@command(
    "capture",
    required_arg("--database", "name of the database in the log"),
    required_arg("--include", "schema.table names between commas"),
    required_arg("--topic-prefix", "topics are named prefix.schema.table"),
    required_arg("--target", "kafka://host:port, or a folder"),
    required_arg("--progress", "durable folder for this job's progress"),
    required_arg("--log", "the decoded database log, as Parquet"),
    repeatable_arg("--export", "a table's snapshot as TABLE=PATH", type=pair),
    repeatable_arg(
        "--empty", "a schema.table that starts without rows, and so needs no export"
    ),
    optional_arg(
        "--jdbc-url", "where to take the snapshot of tables without an export"
    ),
    optional_arg("--taken-at", "when the exports were taken", type=moment),
    optional_arg(
        "--envelope",
        "the form of the events",
        default="flat",
        choices=["flat", "wrapped"],
    ),
    optional_arg(
        "--max-lsn-span",
        "publish a backlog in steps of this many log positions",
        type=int,
    ),
    KEY_OPTION,
)
def capture(args: Namespace) -> None:
    """Publish an initial snapshot of the included tables, then incremental changes from the log."""
    settings = CaptureSettings(
        args.database,
        args.include,
        args.topic_prefix,
        Envelope(args.envelope),
        args.key,
        args.max_lsn_span,
    )
    if args.export and not args.taken_at:
        raise ValueError(
            "--export needs --taken-at, or past states could not be restored"
        )
    target = open_target(args.target)
    spark = session(args)
    snapshot_ts = args.taken_at or datetime.now(timezone.utc)
    source = SourceDatabase(
        _load_snapshots(spark, settings, args),
        snapshot_ts,
        spark.read.parquet(args.log),
        args.empty,
    )
    run_capture(settings, source, target, args.progress)


@command(
    "relay",
    required_arg("--connectors", "the registered connectors, as Parquet"),
    required_arg(
        "--log", "folder in which the decoded database log arrives, as Parquet"
    ),
    repeatable_arg(
        "--export", "a table's snapshot as DATABASE.SCHEMA.TABLE=PATH", type=pair
    ),
    repeatable_arg(
        "--empty", "a database.schema.table that starts without rows", type=table_name
    ),
    required_arg("--taken-at", "when the exports were taken", type=moment),
    optional_arg("--topics", "kafka://host:port, or a folder (OUTPUT/topics)"),
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
)
def relay(args: Namespace) -> None:
    """Run continuous log capture for all connectors and ingest their topics into OUTPUT/bronze."""
    spark = session(args)
    topics_uri = args.topics or f"{args.output}/topics"
    exports = {
        table_name(table): spark.read.parquet(path) for table, path in args.export
    }
    job = ContinuousCapture(
        spark, args.output, open_target(topics_uri), open_source(topics_uri)
    )
    initial_snapshot = InitialSnapshot(exports, args.taken_at, args.empty)
    job.start(
        spark.read.parquet(args.connectors),
        initial_snapshot,
        args.log,
        checkpoint(args),
    ).wait()


@command(
    "diff",
    required_arg("--table", "database.schema.table", type=table_name),
    required_arg("--old", "the earlier export, as Parquet"),
    required_arg("--new", "the later export, as Parquet"),
    required_arg("--taken-at", "time of the later export", type=moment),
    required_arg("--lsn", "the events' log position, above all earlier ones", type=int),
    KEY_OPTION,
    NEW_OUTPUT_OPTION,
)
def diff(args: Namespace) -> None:
    """Write the diff between two table snapshots as bronze events, for use when no log is available."""
    spark = session(args)
    diff_df = diff_tables(
        spark.read.parquet(args.old), spark.read.parquet(args.new), args.key
    )
    changes_df = images_to_changes(diff_df, args.table, args.taken_at, args.lsn)
    write_parquet(changes_to_bronze(changes_df, args.key), args.output)


def _load_snapshots(
    spark: SparkSession, settings: CaptureSettings, args: Namespace
) -> dict[str, DataFrame]:
    tables = {table: spark.read.parquet(path) for table, path in args.export}
    if args.jdbc_url:
        credentials = {
            option: os.environ[name]
            for option, name in CREDENTIAL_VARIABLES.items()
            if name in os.environ
        }
        database = Database(args.jdbc_url, credentials)
        tables |= {
            name: database.read_table(spark, name, args.key)
            for name in settings.tables
            if name not in tables
        }
    return tables
