"""Commands for maintaining bronze data and restoring tables from it."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from rowtide.cli.options import (
    NEW_OUTPUT_OPTION,
    OUTPUT_OPTION,
    SOURCE_OPTIONS,
    command,
    moment,
    optional_arg,
    repeatable_arg,
    required_arg,
    session,
    source,
)
from rowtide.jobs import maintenance
from rowtide.jobs.warehouse import SalesWarehouse
from rowtide.operators.bronze import sample_by_id
from rowtide.operators.state import rows_as_of
from rowtide.sources.bronze import read_bronze
from rowtide.storage.parquet import write_parquet
from rowtide.storage.tables import VersionedTable
from rowtide.streaming.ingest import read_rejects

BRONZE = repeatable_arg("--bronze", "a location of one table's history", required=True)


@command(
    "restore",
    BRONZE,
    required_arg("--moment", "what was committed up to then counts", type=moment),
    NEW_OUTPUT_OPTION,
)
def restore(args: Namespace) -> None:
    """Write a point-in-time snapshot of a table."""
    write_parquet(rows_as_of(_load_bronze(args), args.moment), args.output)


@command("compact", BRONZE, OUTPUT_OPTION)
def compact(args: Namespace) -> None:
    """Compact bronze into a versioned table, dropping redelivered and all-null rows."""
    maintenance.compact_bronze(
        _load_bronze(args), VersionedTable(session(args), args.output)
    )


@command(
    "trim",
    BRONZE,
    required_arg("--cutoff", "history from before then expires", type=moment),
    NEW_OUTPUT_OPTION,
)
def trim(args: Namespace) -> None:
    """Write bronze without expired history, retaining the events needed to rebuild later states."""
    maintenance.trim_bronze(_load_bronze(args), args.cutoff, args.output)


@command(
    "sample",
    BRONZE,
    optional_arg(
        "--share", "the share of ids to draw (%(default)s)", type=float, default=0.1
    ),
    optional_arg(
        "--seed", "the same seed draws the same ids (%(default)s)", type=int, default=0
    ),
    NEW_OUTPUT_OPTION,
)
def sample(args: Namespace) -> None:
    """Write the full change history for a sample of ids, for testing consumers."""
    write_parquet(sample_by_id(_load_bronze(args), args.share, args.seed), args.output)


@command(
    "backfill",
    *SOURCE_OPTIONS,
    required_arg("--topic", "the table's topic"),
    BRONZE,
    OUTPUT_OPTION,
)
def backfill(args: Namespace) -> None:
    """Append a topic's events to the output, skipping those already in bronze or the output."""
    records_df = source(args).read(session(args), [args.topic])
    print(
        f"added {maintenance.backfill_bronze(args.output, records_df, args.bronze).count()} events"
    )


@command(
    "unarchive",
    required_arg("--archive", "the output of the archive command"),
    NEW_OUTPUT_OPTION,
)
def unarchive(args: Namespace) -> None:
    """Rebuild bronze from a text archive, writing to OUTPUT/bronze and OUTPUT/rejects."""
    maintenance.replay_archive(
        session(args), args.archive, f"{args.output}/bronze", f"{args.output}/rejects"
    )


@command(
    "redrive",
    required_arg("--quarantine", "the malformed records of the ingest command"),
    OUTPUT_OPTION,
)
def redrive(args: Namespace) -> None:
    """Repair records with encoding errors, writing them to OUTPUT/bronze and the rest to OUTPUT/rejects."""
    spark = session(args)
    rejects_df = read_rejects(spark, args.quarantine)
    bronze_table, rejects_table = (
        VersionedTable(spark, f"{args.output}/{name}") for name in ("bronze", "rejects")
    )
    maintenance.redrive_rejects(rejects_df, bronze_table, rejects_table)


@command(
    "erase",
    required_arg("--table", "the output of the compact command"),
    required_arg("--audit", "folder for the erased ids and their row counts"),
)
def erase(args: Namespace) -> int:
    """Erase non-key fields from deleted rows' images. If older directories retain the data, list them and fail."""
    spark = session(args)
    try:
        maintenance.erase_deleted(
            VersionedTable(spark, args.table), VersionedTable(spark, args.audit)
        )
    except maintenance.IncompleteErasureError as error:
        print(*error.folders, sep="\n")
        return 1
    return 0


@command(
    "warehouse",
    *SOURCE_OPTIONS,
    required_arg("--load", "this load's number, counted upwards from 0", type=int),
    required_arg("--export", "the customers before the first load, as Parquet"),
    OUTPUT_OPTION,
)
def warehouse(args: Namespace) -> None:
    """Load a batch of records into bronze and typed tables, validate them, and publish a daily sales mart."""
    spark = session(args)
    SalesWarehouse(spark, args.output, spark.read.parquet(args.export)).load(
        source(args).read(spark), args.load
    )


def _load_bronze(args: Namespace) -> DataFrame:
    return read_bronze(session(args), *args.bronze)
