"""Run any job from the command line. Options are derived from the job's function signature."""

import argparse
import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from farestage import plans
from farestage.session import build_session


def discover_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``modules`` by name, defaulting to :mod:`farestage.plans`."""
    modules = modules or (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="farestage", description="Bus-ticket analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, source_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(source_param.name)
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_kwargs(param)
            )
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run the job named in ``argv``, then show its first rows or write the result as Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=100)


def _get_argument_kwargs(param: inspect.Parameter) -> dict:
    arg_type = param.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    kwargs = {"default": param.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return kwargs | {"action": "store_true"}
    if get_origin(arg_type) is Sequence:
        return kwargs | {"nargs": "+"}
    return kwargs | {
        "type": datetime.date.fromisoformat if arg_type is datetime.date else arg_type
    }
