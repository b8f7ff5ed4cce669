"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starwright import jobs
from starwright.errors import WarehouseError
from starwright.session import build_session
from starwright.sources.catalog import register_tables
from starwright.sources.warehouse import Location, Warehouse, qualify_table_name


def adopt(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Register a plain folder's <table>.parquet tables in a warehouse without copying them."""
    warehouse = Warehouse.create(spark, location)
    warehouse.adopt(folder)
    return tables(spark, warehouse)


def tables(spark: SparkSession, location: Location) -> DataFrame:
    """List a warehouse's tables, with row counts where available."""
    row_counts = sorted(
        (qualify_table_name(name), table.rows)
        for name, table in Warehouse.open(spark, location).tables.items()
    )
    return spark.createDataFrame(row_counts, "table_name string, row_count bigint")


def sql(spark: SparkSession, location: Location, statement: str) -> DataFrame:
    """Run a Spark SQL query against a warehouse. Table names may optionally be qualified by layer."""
    register_tables(Warehouse.open(spark, location))
    return spark.sql(statement)


def unused_folders(spark: SparkSession, location: Location) -> DataFrame:
    """List folders orphaned by superseded or failed writes, which can be deleted once no running job needs them."""
    return spark.createDataFrame(
        zip(Warehouse.open(spark, location).unused_folders()), "folder string"
    )


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            # Keyword-only parameters take objects such as DataFrames, which can only be passed from Python.
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif name == "load_date":
            # With a default date, a second load would be treated as correcting the first and overwrite its versions.
            parser.add_argument(
                "--load-date", required=True, **_argument_type_options(parameter)
            )
        else:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **_argument_type_options(parameter),
            )


def _argument_type_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {date: date.fromisoformat, int: int, float: float}.get(
            parameter.annotation, str
        )
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwright", description="Build, check and query an order-line warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (
        adopt,
        tables,
        sql,
        unused_folders,
        *(getattr(jobs, name) for name in jobs.__all__),
    ):
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            command.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result. Exit with status 1 if the command or any check fails."""
    options = vars(_parser().parse_args(argv))
    command, master, num_rows = (
        options.pop(name) for name in ("command", "master", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        result = command(build_session(master), **options)
    except WarehouseError as error:
        raise SystemExit(f"starwright: {error}") from error
    result.show(num_rows, truncate=False)
    if "passed" in result.columns and (
        failed_count := result.filter("NOT passed").count()
    ):
        raise SystemExit(f"starwright: {failed_count} of the checks failed")
