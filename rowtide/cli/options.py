"""Command declaration helpers and shared CLI options."""

from __future__ import annotations

import inspect
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from rowtide.session import build_session, object_store_settings
from rowtide.sources.topics import TopicSource, open_source
from rowtide.streaming.runner import TRIGGER_INTERVAL, Checkpoint

MAX_DISPLAY_ROWS = 20

Handler = Callable[[Namespace], int | None]
Option = tuple[str, dict[str, Any]]


class Command(NamedTuple):
    name: str
    summary: str
    handler: Handler
    options: tuple[Option, ...]


def command(name: str, *options: Option) -> Callable[[Handler], Command]:
    """Declare a function as a CLI command. Its docstring is the help text and its return value is the exit code."""
    return lambda handler: Command(name, inspect.getdoc(handler), handler, options)


def optional_arg(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def required_arg(flag: str, help_text: str, **kwargs: Any) -> Option:
    return optional_arg(flag, help_text, required=True, **kwargs)


def repeatable_arg(flag: str, help_text: str, **kwargs: Any) -> Option:
    return optional_arg(
        flag, f"{help_text}; may be repeated", action="append", default=[], **kwargs
    )


def flag_arg(flag: str, help_text: str) -> Option:
    return optional_arg(flag, help_text, action="store_true")


def pair(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{argument!r} lacks an equals sign")
    return key, value


def moment(argument: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(argument)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


SOURCE_OPTIONS = (
    required_arg("--source", "kafka://host:port, or a folder of Parquet records"),
    repeatable_arg(
        "--source-option",
        "a reader option as KEY=VALUE, such as maxOffsetsPerTrigger",
        type=pair,
    ),
)
OUTPUT_OPTION = required_arg("--output", "folder to write to")
NEW_OUTPUT_OPTION = required_arg(
    "--output", "folder to write to, which must not exist yet"
)
KEY_OPTION = optional_arg(
    "--key", "the integer column that identifies a row (%(default)s)", default="id"
)
STREAM_OPTIONS = (
    required_arg("--checkpoint", "durable folder for this job's progress"),
    flag_arg("--drain", "take in what has arrived, then stop"),
    optional_arg(
        "--interval", "time between commits (%(default)s)", default=TRIGGER_INTERVAL
    ),
)


def session(args: Namespace) -> SparkSession:
    object_store_conf = (
        object_store_settings(args.object_store) if args.object_store else {}
    )
    return build_session(args.master, {**object_store_conf, **dict(args.conf)})


def source(args: Namespace) -> TopicSource:
    return open_source(args.source, **dict(args.source_option))


def checkpoint(args: Namespace) -> Checkpoint:
    return Checkpoint(args.checkpoint, args.drain, args.interval)
