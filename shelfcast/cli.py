"""Run a job from the command line: ``python -m shelfcast JOB --data-dir IN --output-dir OUT``."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.plans import (
    backtests,
    boosting,
    comparisons,
    evaluation,
    features,
    forecasts,
    incremental,
    ingestion,
    insights,
    panels,
    reports,
    scenarios,
)
from shelfcast.session import build_session
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming import jobs as streams

log = logging.getLogger(__name__)

JOB_MODULES = (
    ingestion,
    incremental,
    panels,
    features,
    reports,
    insights,
    forecasts,
    evaluation,
    backtests,
    boosting,
    comparisons,
    scenarios,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take a session and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def _with_overrides(settings: object, text: str) -> object:
    """Return a copy of the ``settings`` dataclass with fields overridden from a JSON object."""
    try:
        return dataclasses.replace(settings, **json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_argument_spec(parameter: inspect.Parameter) -> dict[str, object] | None:
    """Return ``add_argument`` kwargs for a job parameter, or None if the CLI cannot set it."""
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if default is None:
        return {} if parameter.annotation == "str | None" else None
    base_spec = {"help": f"default: {default}"}
    if isinstance(default, tuple):
        return base_spec | {"nargs": "+", "type": type(default[0])}
    if isinstance(default, datetime.date):
        return base_spec | {"type": datetime.date.fromisoformat}
    if isinstance(default, (int, float, str)):
        return base_spec | {"type": type(default)}
    if dataclasses.is_dataclass(default):
        return base_spec | {
            "metavar": "JSON",
            "type": partial(_with_overrides, default),
        }
    return None


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per supported parameter."""
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.split("\n\n")[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("--output-dir", required=True)
        for parameter in inspect.signature(job).parameters.values():
            arg_spec = (
                None
                if parameter.name in ("spark", "output_dir")
                else _get_argument_spec(parameter)
            )
            if arg_spec is not None:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **arg_spec
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and show the first rows of its result.

    If the job takes no ``output_dir``, its result is written to ``results/<job name>``.
    """
    options = vars(build_parser(modules).parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(f"shelfcast {name}")
    job = discover_jobs(modules)[name]

    start_time = time.monotonic()
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, output_dir=output_dir, **options)
    else:
        result_df = Workspace(spark, output_dir).write(
            job(spark, **options), f"results/{name}"
        )
    result_df.show()
    log.info("%s took %.1f s", name, time.monotonic() - start_time)
