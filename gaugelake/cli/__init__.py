"""Run the telemetry platform's streaming, reporting and maintenance jobs."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugelake.cli import audits, reads, streams, upkeep
from gaugelake.cli.command import Call, Command
from gaugelake.session import build_session
from gaugelake.sources.csv_folder import write_csv

_EXIT_USAGE_ERROR = 2
_MAX_DISPLAY_ROWS = 50


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand for each ``Command`` in the command modules."""
    parser = ArgumentParser(prog="gaugelake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, reads, audits, upkeep):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(subcommands.add_parser(member.name, help=member.summary))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Job failures propagate as exceptions."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(f"gaugelake {args.command.name}", args.master)
    try:
        _output_result(args.command.run(Call(spark, args)), getattr(args, "csv", None))
    except ValueError as error:
        print(f"gaugelake: {error}", file=sys.stderr)
        return _EXIT_USAGE_ERROR
    return 0


def _output_result(result: object, csv_dir: str | None) -> None:
    if isinstance(result, DataFrame) and csv_dir:
        write_csv(result, csv_dir)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False))
