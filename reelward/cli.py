"""Run a job on a folder of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from reelward import plans, streaming
from reelward.session import build_session
from reelward.sources.tables import InputError, write_table

Job = Callable[..., DataFrame]

# argparse settings by type annotation. Only job parameters of these types become CLI flags.
_ARGPARSE_OPTIONS = {
    "int": {"type": int},
    "str": {"type": str},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Find public functions that require only ``spark`` and ``input_dir`` and return a DataFrame.

    Searches the given modules, or all batch and streaming job modules by default.
    """
    modules = modules or [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run the job named in ``argv``. Write its result if ``--output`` is set, otherwise show it."""
    jobs = find_jobs(modules)
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_dir = options.pop("output")
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("reelward").setLevel(logging.INFO)
    try:
        result = jobs[name](build_session(), options.pop("input"), **options)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if output_dir is None:
        result.show(truncate=60)
    else:
        write_table(result, f"{output_dir}/results", name)


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "input_dir"]
        and signature.return_annotation == "DataFrame"
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelward", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="the folder for the job's tables and its result"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            kwargs = _ARGPARSE_OPTIONS.get(param.annotation.removesuffix(" | None"))
            if kwargs and param.name != "output_dir":
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=param.default, help="(%(default)s)", **kwargs
                )
    return parser
