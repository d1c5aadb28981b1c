"""Command-line interface. Each job in ``shelfrank.plans`` is a subcommand, and its keyword arguments are options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from shelfrank.plans import (
    accounts,
    features,
    feed,
    imports,
    indexes,
    nightly,
    profiles,
    recall,
    recommend,
    samples,
    streams,
    training,
    vectors,
)
from shelfrank.runtime import build_session

_MODULES = (
    imports,
    indexes,
    accounts,
    profiles,
    samples,
    features,
    vectors,
    training,
    nightly,
    recall,
    recommend,
    feed,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank", description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the source tables")
        subparser.add_argument(
            "--result-dir",
            help="new folder to write the result to, instead of showing its start",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "store_dir":
                subparser.add_argument(
                    "--store-dir",
                    help="folder for what jobs write; by default a new scratch folder",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                for option in _expand_parameter(parameter):
                    _add_option(subparser, option)
    return parser


def _expand_parameter(parameter: inspect.Parameter) -> list[inspect.Parameter]:
    """Expand a dataclass parameter into one option per field. Any other parameter maps to a single option."""
    if not is_dataclass(parameter.default):
        return [parameter]
    return [
        parameter.replace(
            name=field.name,
            annotation=field.type,
            default=getattr(parameter.default, field.name),
        )
        for field in fields(parameter.default)
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type, *nullable = typing.get_args(parameter.annotation) or [
        parameter.annotation
    ]

    def value(text: str) -> object:
        return None if nullable and not text else value_type(text)

    argument_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **argument_kwargs
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    job = discover_jobs(modules)[options.pop("job")]
    result_dir = options.pop("result_dir")
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(parameter.default):
            overrides = {
                option.name: options.pop(option.name)
                for option in _expand_parameter(parameter)
            }
            options[name] = replace(parameter.default, **overrides)
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
