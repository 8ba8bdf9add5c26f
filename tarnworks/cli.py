"""Command-line interface: ``python -m tarnworks JOB --source FOLDER ...``. Job parameters map to CLI options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Collection, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnworks import plans, streaming
from tarnworks.functions.times import Period
from tarnworks.jobs import JOBS
from tarnworks.models import offline
from tarnworks.operators.inference import CallPolicy
from tarnworks.session import build_session
from tarnworks.sources.key_ranges import RangeListing
from tarnworks.workspace import scratch_scope

logger = logging.getLogger(__name__)

JOB_PACKAGES = (plans, streaming)

# Maps a parameter's type annotation to its argparse converter and metavar.
OPTION_TYPES = {
    "str": (str, "TEXT"),
    "datetime": (str, "INSTANT"),
    "int": (int, "N"),
    "float": (float, "X"),
    "Period": (lambda text: Period(*text.split("/")), "START/END"),
    "CallPolicy": (lambda text: CallPolicy(**json.loads(text)), "JSON"),
    "RangeListing": (lambda text: RangeListing(**json.loads(text)), "JSON"),
    "Sequence[str]": (lambda text: text.split(","), "A,B"),
    "Sequence[float]": (lambda text: [float(part) for part in text.split(",")], "X,Y"),
    "Mapping": (json.loads, "JSON"),
    "ChatModel": (pkgutil.resolve_name, "MODULE:FACTORY"),
    "EmbeddingModel": (pkgutil.resolve_name, "MODULE:FACTORY"),
    "Converter": (pkgutil.resolve_name, "MODULE:FACTORY"),
    "TableFunction": (pkgutil.resolve_name, "MODULE:FUNCTION"),
}

SHARED_HELP = {
    "source": "the input tables: a folder, or catalog:NAMESPACE",
    "output": "the folder where results are published, with their run log",
    "landing": "the folder in which new Parquet files arrive",
    "folder": "the folder of files to read",
    "namespace": "the catalog database, created if it is missing",
    "every": 'keep running at this interval, such as "5 minutes"',
    "period": "two ISO 8601 instants, the second left out; UTC unless they have an offset",
    "policy": 'limits on model calls, such as {"tasks": 8, "threads": 4}',
    "listing": 'list an S3 folder by ranges of keys: {} or, to spare old ranges, {"longest_pause": 11}',
    "on_fail": "stop or report",
}


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Callable]:
    """Import all modules in ``packages`` and return their registered jobs, keyed by name and ordered by module."""
    jobs = {}
    for package in packages:
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
            jobs |= {
                name: job for name, job in JOBS.items() if job.__module__ == module.name
            }
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tarnworks", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarnworks").setLevel(logging.INFO)
    _warn_on_offline_defaults(job, options)
    spark = SparkSession.getActiveSession() or build_session(job.__name__)
    with scratch_scope(spark):
        result = job(spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None and save_path:
            result.write.parquet(save_path)
        elif result is not None:
            result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter. Types other than ``bool`` and ``OPTION_TYPES`` are Python-only."""
    flag = "--" + parameter.name.replace("_", "-")
    type_name = (
        "Mapping"
        if parameter.annotation.startswith("Mapping")
        else parameter.annotation.split(" | ")[0]
    )
    if type_name == "bool":
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=argparse.SUPPRESS
        )
    elif type_name in OPTION_TYPES:
        converter, metavar = OPTION_TYPES[type_name]
        required = parameter.default is parameter.empty
        help_text = SHARED_HELP.get(parameter.name, "")
        if not required and parameter.default is not None:
            help_text += f" (default: {getattr(parameter.default, '__name__', parameter.default)})"
        parser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            required=required,
            default=argparse.SUPPRESS,
            help=help_text,
        )


def _warn_on_offline_defaults(job: Callable, provided_options: Collection[str]) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if (
            name not in provided_options
            and inspect.getmodule(parameter.default) is offline
        ):
            logger.warning(
                "No --%s was given, so the offline stand-in %s is used",
                name,
                parameter.default.__name__,
            )
