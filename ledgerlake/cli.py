"""Command-line interface: ``ledgerlake JOB DATA_DIR [options]``. A job's keyword-only parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from ledgerlake.operators.schema_change import SchemaHalt
from ledgerlake.operators.table_checks import ChecksFailed
from ledgerlake.plans.silver import STORED_SILVER_SETTING
from ledgerlake.session import build_session, overridden

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans.medallion",
    "plans.warehouse",
    "plans.feeds",
    "plans.reports",
    "plans.intake",
    "plans.ledger",
    "plans.quality",
    "plans.monitoring",
    "plans.governance",
    "plans.text",
    "plans.models",
    "streaming",
)

# argparse settings by parameter type. Parameters of other types, such as a model, can only be passed from Python.
OPTION_STYLES: Mapping[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    Sequence[str]: {"nargs": "*"},
    Sequence[date]: {"nargs": "*", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    tuple[str, str]: {"nargs": 2, "metavar": ("TABLE", "COLUMN")},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
}


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"ledgerlake.{package}.jobs") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(packages: Sequence[str] = JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerlake",
        description="Payments analytics and data quality on Apache Spark.",
        epilog="@FILE reads further arguments from a file, one per line, which keeps secrets off the command line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the job's input")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many result rows",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--silver",
            metavar="PATH",
            help="read Silver from this stored table, not from the feed",
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> int:
    """Run one job and return the exit code: 1 if its input is missing or invalid, or a strict check fails."""
    options = vars(build_parser(packages).parse_args(argv))
    job, show, save, silver = (
        options.pop(name) for name in ("job", "show", "save", "silver")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    spark = build_session(f"ledgerlake {job.__name__}")
    try:
        with overridden(spark, {STORED_SILVER_SETTING: silver} if silver else {}):
            result_df = job(spark, **options)
    except (ChecksFailed, SchemaHalt, FileNotFoundError, ValueError) as error:
        print(f"{job.__name__}: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    if save:
        result_df.write.parquet(save)
        result_df = spark.read.parquet(save)
    if show:
        result_df.show(show, truncate=40)
    return 0


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        annotation = parameter.annotation
        default = parameter.default
        style = OPTION_STYLES.get(
            get_args(annotation)[0]
            if get_origin(annotation) is UnionType
            else annotation
        )
        if parameter.kind is not parameter.KEYWORD_ONLY or style is None:
            continue
        required = default is parameter.empty
        display_default = (
            " ".join(map(str, default)) if isinstance(default, tuple) else default
        )
        help_text = None if required or not default else f"default: {display_default}"
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=help_text,
            **style,
        )
