"""Command-line interface. Each command runs one job to completion, so any scheduler can run it."""

import argparse
import logging
import sys
from collections.abc import Sequence

from farebox.cli.commands import COMMANDS
from farebox.cli.options import OPTIONS
from farebox.session import temporary_tables

# Input errors, which are clearer as a short message than as a stack trace.
_INPUT_ERRORS = (FileNotFoundError, ValueError)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="farebox", description="Taxi trip pipelines on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        with temporary_tables():
            args.run(args)
    except _INPUT_ERRORS as error:
        print(f"farebox: {error}", file=sys.stderr)
        return 1
    return 0
