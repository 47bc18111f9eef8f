"""Command-line interface: ``python -m retailtide JOB --data FOLDER [options]``.

Each job is a subcommand, and its keyword-only parameters are exposed as options.
"""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from retailtide.plans.charts import queries as charts
from retailtide.plans.daily import queries as daily
from retailtide.plans.feed import queries as feed
from retailtide.plans.flow import queries as flow
from retailtide.plans.ingest import queries as ingest
from retailtide.plans.ingest import upkeep
from retailtide.plans.intraday import queries as intraday
from retailtide.plans.research import queries as research
from retailtide.plans.screens import queries as screens
from retailtide.session import start_session
from retailtide.streaming import queries as streams

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "store": "folder to write to; a new one in the shared folder if not given",
    "landing": "folder of landed files to read instead of the data folder's table",
    "as_of": "use the newest snapshot at or before this Gregorian date and time",
    "on_duplicate": "skip keys that are already stored, or fail with an error",
    "every_seconds": "keep polling the landing folder this often instead of ending",
    "tickers": "tickers, separated by commas",
    "list_name": "a list in the data folder's ticker_lists",
    "at_limit": "true to ask for a last trade at the upper limit",
}


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return get_public_functions(
        feed, ingest, flow, screens, charts, intraday, daily, research, streams
    )


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Job] | None = None
) -> None:
    """Run one job and either write its result to a new directory or show its first rows."""
    args = _build_parser(
        commands or get_jobs() | get_public_functions(upkeep)
    ).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("retailtide").setLevel(logging.INFO)

    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(start_session(args.master), args.data, **options)
    if args.output is None:
        result.show(args.rows, truncate=False)
    else:
        result.write.format(args.format).option("header", True).save(args.output)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument("--output", help="new folder for the whole result")
    common_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        "retailtide", description="Retail order-flow analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.partition("\n")[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )
        subparser.set_defaults(job=job)
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_get_option_parser(option.annotation),
                default=option.default,
                help=f"{_OPTION_HELP.get(option.name, '')} (default: %(default)s)",
            )
    return parser


def get_public_functions(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_parser(annotation: typing.Any) -> Callable[[str], typing.Any]:
    """Return a parser for an option's annotated type. ``none`` sets an optional value to None."""
    value_type, *optional = typing.get_args(annotation) or (annotation,)

    def option(text: str) -> typing.Any:
        if optional and text == "none":
            return None
        if typing.get_origin(value_type) is Sequence:
            return text.split(",")
        if value_type is bool:
            return bool(("false", "true").index(text))
        return (
            value_type.fromisoformat(text)
            if issubclass(value_type, datetime.date)
            else value_type(text)
        )

    return option
