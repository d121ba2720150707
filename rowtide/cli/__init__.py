"""Capture database changes, ingest them into bronze, and monitor the connectors."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from rowtide.cli import bronze, capture, health, plans, topics
from rowtide.cli.options import Command, pair


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 if a check fails, and 2 if the configuration is invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    try:
        return args.handler(args) or 0
    except ValueError as error:
        parser.exit(2, f"rowtide: {error}\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=pair,
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--object-store", metavar="URL", help="endpoint that serves s3a:// paths"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    members = (
        member
        for module in (capture, topics, bronze, health, plans)
        for member in vars(module).values()
    )
    for command in (member for member in members if isinstance(member, Command)):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(handler=command.handler)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser
