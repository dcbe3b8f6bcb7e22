"""Command-line interface: ``greenbar job|stream|query NAME --option ...``.

Each command's options are generated from the signature of the function it runs.
"""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greenbar.catalog import JOBS, QUERIES, STREAMS
from greenbar.functions.layout import Field, Layout
from greenbar.sources.parquet import sink_parquet
from greenbar.streaming.runner import StreamJob

_ARGUMENT_PARSERS = {str: str, int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one if needed."""
    options = vars(_build_parser().parse_args(argv))
    result_handler = options.pop("finish")
    function = options.pop("function")
    kwargs = {name: options.pop(name) for name in _get_parameters(function)}
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"greenbar {function.__name__}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    result_handler(function(spark, **kwargs), **options)


def _finish_job(_result: DataFrame) -> None:
    """Do nothing: a job has already published its outputs by the time it returns."""


def _finish_stream(job: StreamJob, interval: str | None) -> None:
    if interval is None:
        job.catch_up()
    else:
        job.start(interval)
        job.spark.streams.awaitAnyTermination()


def _finish_query(result: DataFrame, save_as: str | None, show: int) -> None:
    if save_as is None:
        result.show(show, truncate=False)
    else:
        sink_parquet(result, save_as)


def _build_parser() -> argparse.ArgumentParser:
    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval", help="keep running and look this often: '1 minute'"
    )
    query_options = argparse.ArgumentParser(add_help=False)
    query_options.add_argument(
        "--save-as", help="write the result as a Parquet table at this path"
    )
    query_options.add_argument(
        "--show", type=int, default=20, help="otherwise print so many rows"
    )

    parser = argparse.ArgumentParser(prog="greenbar")
    subparsers = parser.add_subparsers(required=True)
    for group_name, summary, registry, parents, result_handler in (
        ("job", "run a job and publish its outputs", JOBS, [], _finish_job),
        ("stream", "process arriving files", STREAMS, [stream_options], _finish_stream),
        (
            "query",
            "compute a result from a data folder",
            QUERIES,
            [query_options],
            _finish_query,
        ),
    ):
        group = subparsers.add_parser(group_name, help=summary)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for name, function in registry.items():
            docstring = inspect.getdoc(function)
            command = commands.add_parser(
                name,
                help=docstring.splitlines()[0],
                description=docstring,
                parents=parents,
            )
            command.set_defaults(function=function, finish=result_handler)
            for parameter in _get_parameters(function).values():
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )
    return parser


def _get_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return dict(list(inspect.signature(function).parameters.items())[1:])


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    """Build ``add_argument`` kwargs for a parameter. Dataclasses and layouts are passed as JSON."""
    default = date.today() if parameter.name == "run_date" else parameter.default
    if parameter.annotation is bool:
        return {"action": "store_true"}
    if isinstance(default, Layout):
        return {
            "default": default,
            "type": lambda text: Layout(*(Field(*field) for field in json.loads(text))),
            "help": 'JSON list of fields, such as [["custno", 1, 11], ["addref", 12, 6, "packed"]]',
        }
    if dataclasses.is_dataclass(default):
        return {
            "default": default,
            "type": lambda text: dataclasses.replace(default, **json.loads(text)),
            "help": f"JSON object with the fields of {type(default).__name__} to change",
        }
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if default is parameter.empty:
        return {"type": _ARGUMENT_PARSERS[param_type], "required": True}
    return {
        "type": _ARGUMENT_PARSERS[param_type],
        "default": default,
        "help": f"default: {default}",
    }
