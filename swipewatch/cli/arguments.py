"""CLI argument parsing. Each command's options are derived from its function signature."""

import argparse
import inspect
import re
from datetime import datetime, timedelta
from typing import Any

from swipewatch.cli.commands import COMMANDS
from swipewatch.plans import named_queries

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _not_empty(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _time_span(text: str) -> timedelta:
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise argparse.ArgumentTypeError("expected a span like 10s, 20m, 6h or 7d")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def _query_name(text: str) -> str:
    if text not in named_queries():
        raise argparse.ArgumentTypeError(
            "no such query; the command 'queries' lists them"
        )
    return text


def _location_option(help_text: str) -> dict[str, Any]:
    return {"type": _not_empty, "metavar": "LOCATION", "help": help_text}


def _timestamp_option(help_text: str) -> dict[str, Any]:
    return {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": f"{help_text} (ISO 8601, UTC)",
    }


def _duration_option(help_text: str) -> dict[str, Any]:
    return {"type": _time_span, "metavar": "SPAN", "help": help_text}


def _flag_option(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


_OPTIONS = {
    "source": _location_option(
        "the topic: kafka://broker:port/topic, or a folder of Parquet messages"
    ),
    "feed": _location_option("the typed feed, in Parquet"),
    "reviews": _location_option("the verdicts on transactions, in Parquet"),
    "alerts": _location_option("the alert table: a Parquet folder or a JDBC URL"),
    "refused_alerts": _location_option(
        "the folder for alerts that break the table's constraints"
    ),
    "held_back": _location_option(
        "the folder for late and future-dated messages and refused totals"
    ),
    "warehouse": _location_option("the warehouse folder"),
    "metrics": _location_option("the ingress metrics: a Parquet folder or a JDBC URL"),
    "database": _location_option("a JDBC URL"),
    "model": _location_option("the folder of the fraud model"),
    "checkpoint": _location_option(
        "the folder in which this job keeps its progress and state"
    ),
    "data": _location_option(
        "a data folder, which holds each input table as NAME.parquet"
    ),
    "output": _location_option("the folder to write to"),
    "as_of": _timestamp_option("the time to report for; by default now"),
    "before": _timestamp_option("leave alone the folders that end after this time"),
    "cutoff": _timestamp_option("learn from what was known before this time"),
    "since": _timestamp_option("leave out what is dated before this time"),
    "every": _duration_option(
        "the time between two deliveries, like 10s (default: %(default)s)"
    ),
    "grace": _duration_option(
        "report the last window that ended at least this long ago, like 20m"
    ),
    "id_memory": _duration_option(
        "remember ids per window of this length, like 1d; by default for good"
    ),
    "clock_tolerance": _duration_option(
        "hold back messages dated this far past their arrival, like 2m"
    ),
    "exact_travel": _flag_option(
        "alert on travel also across deliveries and window edges"
    ),
    "clean_warehouse": _flag_option(
        "as --exact-travel, and keep travel fraud out of the warehouse"
    ),
    "once": _flag_option("process what waits now, then stop"),
    "threshold": {
        "type": float,
        "help": "high spend is above this amount (default: %(default)s)",
    },
    "count": {"type": int, "help": "how many rows to show (default: %(default)s)"},
    "name": {"type": _query_name, "metavar": "NAME", "help": "the query to run"},
}
_POSITIONAL = {"name"}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    settings = _OPTIONS[parameter.name]
    flag = f"--{name.replace('_', '-')}"
    if name in _POSITIONAL:
        parser.add_argument(name, **settings)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **settings)
    else:
        parser.add_argument(flag, default=parameter.default, **settings)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-transaction monitoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser
