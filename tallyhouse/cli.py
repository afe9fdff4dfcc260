"""Command-line interface: parse arguments, start Spark and dispatch to a function in ``commands``."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import date, timedelta
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import commands
from tallyhouse.domain import LOOKBACK_DAYS
from tallyhouse.functions.instants import utc
from tallyhouse.queries.catalog import find_queries
from tallyhouse.session import build_session
from tallyhouse.sources.inputs import ParquetLog
from tallyhouse.sources.warehouse import Warehouse


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def properties_file(path: str) -> dict[str, str]:
    """Read ``key=value`` properties from a local file. Using a file keeps passwords out of the process list."""
    lines = [
        line
        for line in Path(path).read_text().splitlines()
        if line.strip() and not line.startswith("#")
    ]
    return dict(line.split("=", 1) for line in lines)


_POSITIONALS = {
    "job": {"choices": commands.STREAMS, "help": "the job to run"},
    "name": {
        "choices": find_queries(),
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "statement": {"help": "a statement in Spark SQL"},
}
_OPTIONS = {
    "warehouse": {"required": True, "help": "the folder in which tables are kept"},
    "log": {"help": "a Parquet log to read instead of the warehouse's own"},
    "messages": {
        "required": True,
        "help": "Parquet file or folder of the producer's messages",
    },
    "lines": {"required": True, "help": "Parquet file or folder of JSON lines"},
    "rules": {"required": True, "help": "Parquet file or folder of test rules"},
    "source": {"required": True, "help": "Parquet file or folder to read"},
    "folder": {"required": True, "help": "the folder of exported JSON lines"},
    "tables": {
        "required": True,
        "help": "a folder that holds each input table as <name>.parquet",
    },
    "database": {
        "required": True,
        "help": "the database in Spark's catalog; it is created if missing",
    },
    "url": {"required": True, "help": "the database's JDBC address"},
    "table": {"required": True, "help": "the log's table in the database"},
    "properties": {
        "type": properties_file,
        "default": {},
        "help": "a file of key=value lines, such as the password",
    },
    "as_of": {
        "type": utc,
        "help": "the time of the run in ISO 8601, UTC unless it has a zone (default: now)",
    },
    "days_back": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "how far the marts reach back (default: %(default)s)",
    },
    "first": {"type": date.fromisoformat, "required": True, "help": "the first date"},
    "last": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last date, included",
    },
    "delivery": {
        "type": int,
        "required": True,
        "help": "a number that is stored with the rows this delivery writes",
    },
    "every": {
        "type": seconds,
        "help": "seconds between micro-batches (default: catch up and stop)",
    },
    "health_window": {
        "type": seconds,
        "help": "also judge only so many recent seconds, and alert on each new fault",
    },
    "live_only": {
        "action": "store_true",
        "help": "keep the log's rows and ignore the backfill",
    },
    "clear": {
        "action": "store_true",
        "help": "replace everything in the log instead of appending",
    },
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per command, deriving its arguments from the function signature."""
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Analytics and data-quality jobs for a shop's event log.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands.COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in signature(command).parameters:
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            elif name != "spark":
                subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
        if signature(command).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                help="rows to print (default: %(default)s)",
            )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected command and show its result, if any, or write it to ``--output``."""
    params = {**vars(args), "spark": spark}
    if "warehouse" in params:
        params["warehouse"] = Warehouse(spark, args.warehouse)
    if "log" in params:
        params["log"] = (
            ParquetLog(spark, args.log) if args.log else params["warehouse"].raw_log
        )

    result = args.command(
        **{name: params[name] for name in signature(args.command).parameters}
    )
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark configuration, such as the master URL, comes from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _format_query_list() -> str:
    return "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}"
        for name, query in find_queries().items()
    )
