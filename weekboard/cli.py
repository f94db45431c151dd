"""Command-line interface with one subcommand per job and its keyword arguments as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException

from weekboard.catalog import JOBS, Job
from weekboard.functions.recurrence import WEEKDAYS
from weekboard.session import build_session
from weekboard.settings import SettingsError

# Timestamp options that default to the current time. Other dates and timestamps must be explicit.
_OPTIONS_DEFAULTING_TO_NOW = ("as_of", "cutoff")


def _parse_timestamp(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        timestamp = None
    if timestamp is None or timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            f"expected an instant like 2024-01-17T15:00:00Z, not {text!r}"
        )
    return timestamp


def _parse_weekday_alias(text: str) -> tuple[str, int]:
    alias, _, day = text.lower().partition("=")
    if day not in WEEKDAYS:
        raise argparse.ArgumentTypeError(
            f"expected an alias like wensday=wednesday, not {text!r}"
        )
    return alias, WEEKDAYS.index(day) + 1


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    value_type = (typing.get_args(type_hint) or (type_hint,))[0]
    if name == "weekday_aliases":
        kwargs = {
            "type": _parse_weekday_alias,
            "nargs": "+",
            "action": "extend",
            "default": list(default),
        }
        kwargs |= {"metavar": "SPELLING=DAY", "help": "further spellings of weekdays"}
    elif name in _OPTIONS_DEFAULTING_TO_NOW:
        kwargs = {
            "type": _parse_timestamp,
            "default": datetime.now(timezone.utc),
            "help": "default: now",
        }
    elif value_type in (datetime, date):
        kwargs = {
            "type": _parse_timestamp if value_type is datetime else date.fromisoformat,
            "required": bool(default),
        }
    elif value_type is bool:
        kwargs = {"action": "store_true"}
    else:
        kwargs = {
            "type": value_type,
            "default": default,
            "nargs": "+" if isinstance(default, tuple) else None,
        }
        kwargs["help"] = None if default is None else "default: %(default)s"
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _get_keyword_defaults(job: Job) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(run=job)
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="folder of input tables"
    )
    if "output_dir" in inspect.signature(job).parameters:
        parser.add_argument(
            "--output", required=True, metavar="DIR", help="folder for tables and files"
        )
    parser.add_argument(
        "--result", metavar="DIR", help="new folder for the returned rows, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, metavar="N", help="print this many of the returned rows"
    )
    for name, default in _get_keyword_defaults(job).items():
        if dataclasses.is_dataclass(default):
            for field, type_hint in typing.get_type_hints(type(default)).items():
                _add_option(parser, field, type_hint, getattr(default, field))
        else:
            _add_option(parser, name, typing.get_type_hints(job)[name], default)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="weekboard", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed command line."""
    arg_values = vars(args)
    job_kwargs = {"output_dir": arg_values["output"]} if "output" in arg_values else {}
    for name, default in _get_keyword_defaults(args.run).items():
        if dataclasses.is_dataclass(default):
            fields = {
                field.name: arg_values[field.name]
                for field in dataclasses.fields(default)
            }
            job_kwargs[name] = dataclasses.replace(default, **fields)
        else:
            job_kwargs[name] = arg_values[name]
    return job_kwargs


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job. Rows are printed only on request, since some contain passwords."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if not ("output" in args or args.result or args.show):
        parser.error(f"{args.job} writes nothing by itself; give --result or --show")
    try:
        job_kwargs = build_job_kwargs(args)
        result_df = args.run(
            build_session(f"weekboard {args.job}"), args.input, **job_kwargs
        )
    except SettingsError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"no such input: {error.getMessageParameters()['path']}")
    if args.result:
        result_df.write.parquet(args.result)
    if args.show:
        result_df.show(args.show, truncate=40)
