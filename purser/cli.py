"""Run one job from an input folder to an output folder."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from purser import plans, streaming
from purser.session import build_session
from purser.sources import files
from purser.sources.stored import write_table

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first two parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
        and not name.startswith("_")
    }


def available_jobs() -> Jobs:
    """Return all jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="purser", description=__doc__)
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="the folder of the input tables",
        )
        command.add_argument(
            "--output",
            required=True,
            help="gets the job's files, and its rows as 'result'",
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if "grid" in parameters:
            command.add_argument(
                "--grid",
                type=json.loads,
                help='the settings to try, such as {"c": [0.1, 1]}',
            )
        if "formulas" in parameters:
            command.add_argument(
                "--formula",
                dest="formulas",
                action="append",
                help="as 'survived ~ C(sex) + age'",
            )
        if "pairs" in parameters:
            command.add_argument(
                "--pair",
                dest="pairs",
                action="append",
                nargs=2,
                type=int,
                help="column positions",
            )
        if "every" in parameters:
            command.add_argument(
                "--every", help="keep running and look for data at this interval"
            )
        if "model_dir" in parameters:
            command.add_argument(
                "--model",
                dest="model_dir",
                required=True,
                help="the folder of the saved model",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job selected on the command line, write its result as Parquet and show the first rows."""
    options = vars(_build_parser(jobs or available_jobs()).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    spark = build_session(
        dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    write_table(job(spark, **options), files.join(output_dir, "result")).show()
