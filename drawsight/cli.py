"""Command-line interface. Each job and query is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from drawsight.plans.fraud import jobs as fraud_jobs
from drawsight.plans.fraud import queries as fraud_queries
from drawsight.plans.personas import jobs as persona_jobs
from drawsight.plans.personas import queries as persona_queries
from drawsight.plans.risk import jobs as risk_jobs
from drawsight.plans.risk import queries as risk_queries
from drawsight.plans.risk.registry import NoModelError
from drawsight.plans.sales import intake
from drawsight.plans.sales import jobs as sales_jobs
from drawsight.plans.sales import queries as sales_queries
from drawsight.session import build_session
from drawsight.sources import jobs as table_jobs
from drawsight.sources.jdbc import Database, DatabaseTable
from drawsight.sources.schema import SchemaError
from drawsight.sources.tables import Location
from drawsight.streaming import inference, sales, scorings

JOB_MODULES = (sales_jobs, intake, risk_jobs, persona_jobs, fraud_jobs, table_jobs)
STREAM_MODULES = (sales, scorings, inference)
QUERY_MODULES = (sales_queries, risk_queries, persona_queries, fraud_queries)

_EPILOG = (
    "A table is a Parquet path or JDBC_URL#TABLE. To choose how a read is divided, add :COLUMN or :CONDITION;CONDITION."
    " A database is a JDBC_URL."
)
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_commands(
    modules: Sequence[ModuleType] = (*JOB_MODULES, *STREAM_MODULES, *QUERY_MODULES)
) -> dict[str, Callable]:
    """Return the public functions in ``modules`` that take a ``spark`` parameter, keyed by command name."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(available: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``available``."""
    parser = argparse.ArgumentParser(
        prog="drawsight", description=__doc__, epilog=_EPILOG
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in available.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=docstring, epilog=_EPILOG
        )
        _add_options(subparser, function)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="print that many rows (default: 20)",
        )
        subparser.add_argument(
            "--jdbc-options",
            metavar="FILE",
            help="a JSON file with the database user and password",
        )
        subparser.add_argument(
            "--jdbc-connections",
            metavar="COUNT",
            type=int,
            default=Database.connections,
            help="the most open at once",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    available: Mapping[str, Callable] | None = None,
) -> None:
    """Run a command from ``available`` (by default, the library's commands), then save or print its result."""
    available = available or discover_commands()
    parsed_args = vars(build_parser(available).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("drawsight").setLevel(logging.INFO)
    function = available[parsed_args["command"]]
    kwargs = _build_kwargs(function, parsed_args)
    try:
        result = function(spark or build_session(), **kwargs)
    except (SchemaError, NoModelError, FileExistsError) as error:
        raise SystemExit(f"drawsight: {error}") from error
    if isinstance(result, DataFrame) and parsed_args["save"]:
        result.write.parquet(parsed_args["save"])
    elif isinstance(result, DataFrame):
        result.show(parsed_args["show"], truncate=False)
    else:
        print(result)


def _iter_parameters(function: Callable) -> Iterator[tuple[str, Any, Any]]:
    hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name != "spark":
            yield name, hints[name], parameter.default


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, prefix: str = ""
) -> None:
    for name, hint, default in _iter_parameters(function):
        if _is_option_group(hint):
            _add_options(parser, hint, f"{name}_")
            continue
        option = f"--{prefix}{name}".replace("_", "-")
        if hint is bool:
            parser.add_argument(option, action="store_true")
            continue
        container_type = typing.get_origin(hint)
        element_type = (typing.get_args(hint) or [hint])[0]
        required = default is inspect.Parameter.empty
        parser.add_argument(
            option,
            type=_PARSERS.get(element_type, str),
            nargs="+" if container_type in (Sequence, Mapping) else None,
            metavar="NAME=VALUE" if container_type is Mapping else None,
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {default}",
        )


def _build_kwargs(
    function: Callable, parsed_args: Mapping[str, Any], prefix: str = ""
) -> dict[str, Any]:
    kwargs = {}
    for name, hint, _ in _iter_parameters(function):
        if _is_option_group(hint):
            kwargs[name] = hint(**_build_kwargs(hint, parsed_args, f"{name}_"))
        elif prefix + name in parsed_args:
            kwargs[name] = _convert_argument(
                parsed_args[prefix + name], hint, parsed_args
            )
    return kwargs


def _is_option_group(hint: Any) -> bool:
    return dataclasses.is_dataclass(hint) and hint is not Database


def _convert_argument(value: Any, hint: Any, parsed_args: Mapping[str, Any]) -> Any:
    if typing.get_origin(hint) is Mapping:
        pairs = (entry.partition("=") for entry in value)
        return {
            key: _convert_argument(text, typing.get_args(hint)[1], parsed_args)
            for key, _, text in pairs
        }
    if hint is Database:
        options = (
            json.loads(Path(parsed_args["jdbc_options"]).read_text(encoding="utf-8"))
            if parsed_args["jdbc_options"]
            else {}
        )
        return Database(value, options, parsed_args["jdbc_connections"])
    if hint == Location and value.startswith("jdbc:"):
        url, _, table_spec = value.rpartition("#")
        if not url:
            raise SystemExit(f"A database location needs a table. {_EPILOG}")
        table_name, _, partition_spec = table_spec.partition(":")
        partitioning = (
            {"predicates": partition_spec.split(";")}
            if ";" in partition_spec
            else {"split_by": partition_spec or None}
        )
        return DatabaseTable(
            _convert_argument(url, Database, parsed_args), table_name, **partitioning
        )
    return value
