"""Command-line interface. Each job is a subcommand whose arguments and help come from its signature and docstring."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from types import ModuleType, UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from shelfwork.functions.money import as_share
from shelfwork.models import (
    property_price,
    review_outcome,
    sales_forecast,
    tag_suggestions,
)
from shelfwork.plans import (
    adhoc,
    clients,
    crawl,
    estimates,
    harvest,
    listings,
    loading,
    priority,
    refreshes,
    review_reports,
    tags,
    warehouse,
    wiki,
)
from shelfwork.session import build_session
from shelfwork.streaming import crawl as crawl_streams
from shelfwork.streaming import sales as sales_streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    priority,
    review_reports,
    clients,
    tags,
    estimates,
    adhoc,
    loading,
    refreshes,
    warehouse,
    crawl,
    wiki,
    harvest,
    listings,
    sales_streams,
    crawl_streams,
    review_outcome,
    sales_forecast,
    tag_suggestions,
    property_price,
)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job from `modules`, and show or save its result."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwork").setLevel(logging.INFO)
    job = discover_jobs(modules)[options["job"]]
    result = job(build_session(options["master"]), **_build_job_arguments(job, options))
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=60)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find the public functions that take a `spark` parameter and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser, expanding dataclass parameters into one option per field."""
    parser = argparse.ArgumentParser(
        prog="shelfwork",
        description="Catalog, sales and web-page analytics on Spark.",
        epilog="@FILE reads further arguments from a file, one per line; use it for passwords.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter, param_type in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field, hint in get_type_hints(param_type).items():
                    _add_option(
                        subparser,
                        field,
                        _unwrap_optional(hint),
                        getattr(parameter.default, field, None),
                    )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, param_type, parameter.default)
            else:
                subparser.add_argument(parameter.name)
        subparser.add_argument(
            "--master",
            help="Spark master; by default the one that spark-submit gives, or local",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def _get_job_parameters(job: Job) -> list[tuple[inspect.Parameter, type]]:
    hints = get_type_hints(job)
    parameters = inspect.signature(job).parameters
    return [
        (parameter, _unwrap_optional(hints[name]))
        for name, parameter in parameters.items()
        if name != "spark"
    ]


def _unwrap_optional(hint: type) -> type:
    return get_args(hint)[0] if isinstance(hint, UnionType) else hint


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> None:
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Mapping:
        kwargs = {"action": _Pairs, "nargs": "*", "metavar": "KEY=VALUE"}
    elif get_origin(param_type) is Sequence:
        kwargs = {"type": _get_type_converter(get_args(param_type)[0]), "nargs": "*"}
    else:
        kwargs = {"type": _get_type_converter(param_type)}
    required = default is inspect.Parameter.empty
    help_text = "required" if required else f"default: {default}".replace("%", "%%")
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **kwargs
    )


def _get_type_converter(param_type: type) -> Callable[[str], object]:
    if dataclasses.is_dataclass(param_type):
        return lambda text: param_type(**json.loads(text))
    return {date: date.fromisoformat, Decimal: as_share}.get(param_type, param_type)


def _build_job_arguments(job: Job, options: Mapping[str, object]) -> dict[str, object]:
    arguments = {}
    for parameter, param_type in _get_job_parameters(job):
        if dataclasses.is_dataclass(param_type):
            overrides = {
                f.name: options[f.name]
                for f in dataclasses.fields(param_type)
                if f.name in options
            }
            if overrides:
                base = parameter.default
                arguments[parameter.name] = (
                    dataclasses.replace(base, **overrides)
                    if base
                    else param_type(**overrides)
                )
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if any("=" not in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
