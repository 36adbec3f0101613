"""Run the ingest job, bar jobs, store maintenance, dashboard views and predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickwright.cli.commands import COMMANDS
from tickwright.plans.catalog import all_queries
from tickwright.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Every subcommand except ``list`` sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="tickwright", description=__doc__, allow_abbrev=False
    )
    parser.add_argument("--log-level", choices=("INFO", "WARNING"), default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    subparsers.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, using the given Spark session or creating one."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tickwright").setLevel(args.log_level)
        args.run(spark or build_session(), args)
