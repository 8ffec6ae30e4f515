"""CLI that exposes each command in :mod:`tallyloom.commands` as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from tallyloom.commands import COMMANDS
from tallyloom.plans import find_queries
from tallyloom.session import build_session


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    hints = typing.get_type_hints(command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        # For an optional type such as ``int | None``, parse the value as the first type in the union.
        arg_type = (typing.get_args(hint) or [hint])[0]
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        converter = date.fromisoformat if arg_type is date else arg_type
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser], commands: Sequence[Callable]
) -> None:
    """Register each function as a subcommand, with an option for every parameter after the Spark session."""
    for command in commands:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = add_parser(
            name, help=_docstring_summary(command), description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)


def run_command(command: Callable, **options) -> None:
    """Run a subcommand in a Spark session named after it, with logging enabled for job counts and metrics."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    command(build_session(f"tallyloom {command.__name__}"), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Run Tallyloom's queries and jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    add_commands(subparsers.add_parser, COMMANDS)
    return parser


def print_queries() -> None:
    """Print the name and summary of each built-in query, grouped by domain."""
    for domain, queries in groupby(
        find_queries().values(), key=lambda query: query.__module__.split(".")[2]
    ):
        print(domain)
        for query in queries:
            print(f"  {query.__name__:34} {_docstring_summary(query)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    if options["command"] is None:
        print_queries()
    else:
        run_command(**options)
