"""Commands for consuming CDC topics."""

from __future__ import annotations

import logging
from argparse import Namespace

from rowtide.cli.options import (
    KEY_OPTION,
    OUTPUT_OPTION,
    MAX_DISPLAY_ROWS,
    SOURCE_OPTIONS,
    STREAM_OPTIONS,
    checkpoint,
    command,
    optional_arg,
    repeatable_arg,
    session,
    source,
    flag_arg,
)
from rowtide.operators.events import Envelope
from rowtide.schemas import POSITION_COLUMNS
from rowtide.streaming.archive import start_archive
from rowtide.streaming.console import labelled_lines, start_console_sink, value_lines
from rowtide.streaming.ingest import INGEST_HOUR_EXPR, BronzeIngest
from rowtide.streaming.replica import Replica

log = logging.getLogger(__name__)

TOPICS = repeatable_arg("--topic", "a topic to read, instead of all")


@command(
    "ingest",
    *SOURCE_OPTIONS,
    TOPICS,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    KEY_OPTION,
    optional_arg(
        "--quarantine", "folder for malformed records (the output's name with _rejects)"
    ),
    optional_arg(
        "--envelope",
        "the form of the events",
        default="auto",
        choices=[envelope.value for envelope in Envelope],
    ),
    flag_arg("--positions", "also store topic, partition and offset"),
    repeatable_arg(
        "--partition-by", "a level of folders", choices=["topic", "ingest_hour"]
    ),
    optional_arg(
        "--parse-tasks",
        "shuffle each batch to this many tasks, if it comes in too few files",
        type=int,
    ),
)
def ingest(args: Namespace) -> None:
    """Append change events from topics to a bronze Parquet directory."""
    extra_columns = [
        name for name in POSITION_COLUMNS if args.positions or name in args.partition_by
    ]
    if "ingest_hour" in args.partition_by:
        extra_columns.append(INGEST_HOUR_EXPR)
    job = BronzeIngest(
        source(args),
        args.topic,
        args.output,
        quarantine=args.quarantine,
        envelope=Envelope(args.envelope),
        key=args.key,
        extra_columns=extra_columns,
        partition_by=args.partition_by,
        parse_tasks=args.parse_tasks,
    )
    run = job.start(session(args), checkpoint(args))
    try:
        run.wait()
    finally:
        log.info("this run: %s", run.balance)


@command("archive", *SOURCE_OPTIONS, TOPICS, OUTPUT_OPTION, *STREAM_OPTIONS)
def archive(args: Namespace) -> None:
    """Append all raw record values from topics to text files."""
    start_archive(
        session(args), source(args), args.topic, args.output, checkpoint(args)
    ).wait()


@command(
    "follow",
    *SOURCE_OPTIONS,
    TOPICS,
    *STREAM_OPTIONS,
    flag_arg("--labelled", "show tombstones instead of skipping them"),
    optional_arg(
        "--lines",
        "records to print per batch (%(default)s)",
        type=int,
        default=MAX_DISPLAY_ROWS,
    ),
)
def follow(args: Namespace) -> None:
    """Print a limited number of records from each micro-batch."""
    records_df = source(args).stream(session(args), args.topic)
    lines_df = labelled_lines(records_df) if args.labelled else value_lines(records_df)
    start_console_sink(lines_df, checkpoint(args), lines_per_batch=args.lines).wait()


@command("replicate", *SOURCE_OPTIONS, TOPICS, OUTPUT_OPTION, *STREAM_OPTIONS)
def replicate(args: Namespace) -> None:
    """Maintain a replica table with the latest image of each row in the topics."""
    spark = session(args)
    records_df = source(args).stream(spark, args.topic)
    Replica(spark, args.output).start(records_df, checkpoint(args)).wait()
