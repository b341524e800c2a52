"""Command-line interface with one subcommand per entry point. Keyword-only parameters become options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabinmart.analytics import queries as analytics
from cabinmart.functions.clock import utc_now
from cabinmart.learning import queries as learning
from cabinmart.models import queries as models
from cabinmart.monitoring import queries as monitoring
from cabinmart.plans import queries as plans
from cabinmart.plans import replays
from cabinmart.quality import queries as quality
from cabinmart.quality.report import DataQualityError, raise_on_error
from cabinmart.session import build_session
from cabinmart.sources.lake import Lake
from cabinmart.streaming import queries as streaming

log = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        plans,
        models,
        quality,
        monitoring,
        analytics,
        learning,
        streaming,
        replays,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# These jobs exit with code 1 if any of their checks has the status 'error'.
_CHECK_JOBS = (
    quality.staging_test_report,
    quality.mart_test_report,
    monitoring.source_freshness,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cabinmart").setLevel(logging.INFO)
    spark = spark or build_session(args.master)

    job = JOBS[args.job]
    job_kwargs = _build_kwargs(job, args)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, args.output, **job_kwargs)
    else:
        result = job(spark, args.input, **job_kwargs)
        if args.output:
            result = Lake(spark, args.output).save_report(args.job, result)
    result.show(args.show, truncate=False)

    if job in _CHECK_JOBS:
        try:
            raise_on_error(result)
        except DataQualityError as exc:
            log.error("%s", exc)
            return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabinmart", description="Warehouse jobs for a flight-seat marketplace."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        requires_output = "output_dir" in inspect.signature(job).parameters
        subparser.add_argument(
            "--input",
            required=True,
            metavar="DATA_DIR",
            help="folder of the input tables",
        )
        subparser.add_argument(
            "--output",
            required=requires_output,
            metavar="OUTPUT_DIR",
            help="folder to keep results in",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
        )
        _add_options(subparser, job)
    return parser


def _get_options(target: Callable) -> dict[str, tuple[object, object]]:
    """Return the type and default of each keyword-only job parameter or settings dataclass field."""
    type_hints = typing.get_type_hints(target)
    return {
        name: (type_hints[name], parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY or dataclasses.is_dataclass(target)
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (annotation, default) in _get_options(target).items():
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(annotation):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            value_type = (typing.get_args(annotation) or (annotation,))[0]
            # Require explicit dates so a scheduled run never silently falls back to a hard-coded default.
            required = default is inspect.Parameter.empty or isinstance(default, date)
            parser.add_argument(
                flag,
                type={date: _day, datetime: _moment}.get(value_type, value_type),
                nargs="+" if typing.get_origin(annotation) is Sequence else None,
                required=required,
                default=default,
                metavar=value_type.__name__.upper(),
                help=None if required or default is None else "default: %(default)s",
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            annotation(**_build_kwargs(annotation, args))
            if dataclasses.is_dataclass(annotation)
            else getattr(args, name)
        )
        for name, (annotation, _) in _get_options(target).items()
    }


def _day(text: str) -> date:
    return utc_now().date() if text == "today" else date.fromisoformat(text)


def _moment(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)
