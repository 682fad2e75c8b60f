"""Run a job by name: ``tallyhouse SUBJECT JOB [options]``.

The jobs of a subject are the public functions of its ``queries`` and ``feeds`` modules, and a job's
options are that function's parameters.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.functions.time import TimeRange
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

Job = Callable[..., DataFrame]

JOB_MODULES = ("queries", "feeds")

# Maps a job parameter's type annotation to its argparse settings.
OPTION_TYPES = {
    "str": {"type": str},
    "str | None": {"type": lambda text: text or None},
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "TimeRange": {"type": TimeRange.parse, "metavar": "START..END"},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[TimeRange]": {
        "type": TimeRange.parse,
        "metavar": "START..END",
        "nargs": "+",
    },
}


def main(argv: Sequence[str] | None = None, subject: ModuleType | None = None) -> None:
    """Run one job, and write its result to ``--output`` or show its first rows."""
    options = vars(build_parser(subject).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    database = options.pop("database", None)
    spark = build_session(f"tallyhouse {job.__name__}")
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark
    if options.get("warehouse"):
        options["warehouse"] = Warehouse(spark, database, options["warehouse"])
    result_df = job(**options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def build_parser(subject: ModuleType | None = None) -> argparse.ArgumentParser:
    """Build a parser with nested subject and job subcommands, or only the jobs of ``subject``."""
    if subject is not None:
        parser = argparse.ArgumentParser(
            prog=subject.__name__, description=_summary(subject)
        )
        _add_jobs(parser, subject)
        return parser
    parser = argparse.ArgumentParser(prog="tallyhouse", description=_summary(plans))
    subparsers = parser.add_subparsers(metavar="SUBJECT", required=True)
    for name in _submodule_names(plans):
        package = importlib.import_module(f"{plans.__name__}.{name}")
        _add_jobs(subparsers.add_parser(name, help=_summary(package)), package)
    return parser


def _add_jobs(parser: argparse.ArgumentParser, package: ModuleType) -> None:
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in _discover_jobs(package):
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=_summary(job), description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        _add_options(
            job_parser, job, default_database=package.__name__.rpartition(".")[2]
        )


def _add_options(
    parser: argparse.ArgumentParser, job: Job, default_database: str
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        required = parameter.default is inspect.Parameter.empty
        if name == "warehouse":
            parser.add_argument(
                "--warehouse", required=required, help="folder of saved tables"
            )
            parser.add_argument(
                "--database", default=default_database, help="their database"
            )
        elif name != "spark":
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
                **OPTION_TYPES[parameter.annotation],
            )
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module_name in _submodule_names(package):
        if module_name in JOB_MODULES:
            module = importlib.import_module(f"{package.__name__}.{module_name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    yield function


def _submodule_names(package: ModuleType) -> list[str]:
    return [module_info.name for module_info in pkgutil.iter_modules(package.__path__)]


def _summary(obj: object) -> str:
    return (inspect.getdoc(obj) or "").partition("\n")[0]
