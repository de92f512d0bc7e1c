"""Command-line interface: one subcommand per report or job, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import NoneType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.audits import audit_normalized_export
from reelmart.plans.sql_names import register_sql_names
from reelmart.registry import Query, discover_queries
from reelmart.session import build_session
from reelmart.sources.formats import FORMATS, export
from reelmart.sources.normalized import open_normalized
from reelmart.sources.publishing import read_published
from reelmart.sources.tables import Source, open_tables

LAYOUTS = {
    "flat": open_tables,
    "normalized": open_normalized,
    "installed": lambda spark, folder: read_published(spark, folder).as_tables(),
}


def sql(spark: SparkSession, source: Source, *, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables, views and routines."""
    register_sql_names(spark, source)
    return spark.sql(statement)


def audit_export(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all key, domain and NOT NULL constraints of a 16-table normalized export."""
    return audit_normalized_export(spark, open_tables(spark, source).folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print the first rows of its result or export the full result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    query = options["command"]
    spark = build_session(options["master"])
    query_kwargs = {
        param.name: options[param.name] for param in _get_query_parameters(query)
    }
    try:
        result_df = query(spark, _load_source(spark, options), **query_kwargs)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"reelmart: {error}\n")
    if options["export"]:
        export(result_df, options["export"], options["format"])
    else:
        result_df.show(options["rows"], truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the queries' signatures and docstrings."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("source", help="folder that holds the tables")
    common.add_argument(
        "--layout", choices=LAYOUTS, default="flat", help="how they are laid out"
    )
    common.add_argument(
        "--after", metavar="OUTPUT", help="prefer the tables that a job published"
    )
    common.add_argument(
        "--export", metavar="FOLDER", help="write the result to this new folder"
    )
    common.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the export"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print without --export"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    parser = argparse.ArgumentParser(
        prog="reelmart", description="Film-rental analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in {
        **discover_queries(),
        "audit_export": audit_export,
        "sql": sql,
    }.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=query)
        for param in _get_query_parameters(query):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_option_kwargs(param)
            )
    return parser


def _load_source(spark: SparkSession, options: dict) -> Source:
    source = LAYOUTS[options["layout"]](spark, options["source"])
    return (
        read_published(spark, options["after"]).as_tables(source)
        if options["after"]
        else source
    )


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _build_option_kwargs(param: inspect.Parameter) -> dict:
    if param.name == "output":
        return {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job publishes",
        }
    if param.default is param.empty:
        return {"required": True}
    param_type = param.annotation
    base_kwargs = {"default": param.default, "help": "default: %(default)s"}
    if param_type is bool:
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Literal:
        return {**base_kwargs, "choices": get_args(param_type)}
    param_type = next(
        (arg for arg in get_args(param_type) if arg is not NoneType), param_type
    )
    parsers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Decimal: _parse_amount,
    }
    return {**base_kwargs, "type": parsers.get(param_type, param_type)}


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text}") from None
