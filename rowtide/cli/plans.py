"""Commands for listing and running the built-in plans."""

from __future__ import annotations

import inspect
import textwrap
from argparse import Namespace

from rowtide.cli.options import (
    MAX_DISPLAY_ROWS,
    command,
    optional_arg,
    required_arg,
    session,
    flag_arg,
)
from rowtide.plans import all_plans


@command("list", flag_arg("--long", "also say what each one returns, and why"))
def list_plans(args: Namespace) -> None:
    """List the plans available to the run command."""
    plans = sorted(all_plans().items())
    if args.long:
        print(
            "\n\n".join(
                f"{name}\n{textwrap.indent(inspect.getdoc(plan), '    ')}"
                for name, plan in plans
            )
        )
    else:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(plan).splitlines()[0]}"
                for name, plan in plans
            )
        )


@command(
    "run",
    required_arg("--plan", "a name from the list command"),
    required_arg("--data", "folder with one NAME.parquet per table"),
    optional_arg("--output", "new folder for the result"),
)
def run_plan(args: Namespace) -> None:
    """Run a plan on a directory of tables, and write the result or show its first rows."""
    plans = all_plans()
    if args.plan not in plans:
        raise ValueError(f"there is no plan named {args.plan}; see `rowtide list`")
    result_df = plans[args.plan](session(args), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)
