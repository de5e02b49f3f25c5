"""Command-line interface: ``python -m gridops JOB DATA_DIR [options]``.

Options are generated from each job's keyword-only parameters, so the CLI stays in sync with the job signatures.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from gridops import jobs
from gridops.session import build_session
from gridops.timeframe import as_utc, parse_span


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    datetime: _parse_datetime,
    timedelta: parse_span,
}


def _keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _iter_job_options(job: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each option. Dataclass parameters expand to one option per field."""
    for parameter in _keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield field.name, field.type, getattr(parameter.default, field.name)
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else (annotation,)
    )
    item_types = [
        get_args(value_type)[0]
        for value_type in allowed_types
        if get_origin(value_type) is Sequence
    ]
    value_type = item_types[0] if item_types else allowed_types[0]

    def parse_value(text: str) -> Any:
        return (
            None
            if text == "none" and NoneType in allowed_types and not item_types
            else _OPTION_PARSERS[value_type](text)
        )

    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif value_type in _OPTION_PARSERS:
        required = default is inspect.Parameter.empty
        parser.add_argument(
            flag,
            type=parse_value,
            nargs="*" if item_types else None,
            default=default,
            required=required,
            help=None if required else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridops",
        epilog="Times are ISO 8601 or 'now'; lengths of time are like 10sec, 30min, 12hours or 2days.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in sorted(jobs.__all__):
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-as",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for option in _iter_job_options(job):
            _add_option(subparser, *option)
    return parser


def build_job_kwargs(job: Callable, options: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed CLI options into keyword arguments for `job`."""

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if dataclasses.is_dataclass(parameter.default):
            field_names = [
                field.name for field in dataclasses.fields(parameter.default)
            ]
            return dataclasses.replace(
                parameter.default,
                **{name: getattr(options, name) for name in field_names}
            )
        return getattr(options, parameter.name, parameter.default)

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _keyword_parameters(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridops").setLevel(logging.INFO)
    job = getattr(jobs, options.job)
    result_df: DataFrame = job(
        build_session(), options.data_dir, **build_job_kwargs(job, options)
    )
    if options.save_as:
        result_df.write.parquet(options.save_as)
    else:
        result_df.show()
