"""The command line: list the jobs, or run one on a folder of tables."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from foldstack import plans
from foldstack.session import build_session
from foldstack.sources.storage import write_table

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    required = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required == ["spark", "data_dir"] and not name.startswith(("_", "read_"))


def jobs() -> dict[str, Job]:
    """The functions under ``foldstack.plans`` that need only a session and an input folder, readers aside."""
    modules = (
        importlib.import_module(m.name)
        for m in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    members = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {name: function for name, function in members if _is_job(name, function)}


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Keyword arguments from ``name=value`` texts, where a value is JSON or else plain text.

    For a parameter that holds settings, a JSON object changes only the fields that it names.
    """

    def changed(default: Any, value: Any) -> Any:
        if dataclasses.is_dataclass(default) and isinstance(value, dict):
            return dataclasses.replace(
                default,
                **{k: changed(getattr(default, k, None), v) for k, v in value.items()},
            )
        return value

    defaults = {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    }
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it takes {list(defaults) or 'none'}"
            )
        try:
            value = json.loads(text)
        except json.JSONDecodeError:
            value = text
        options[name] = changed(defaults[name], value)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    available = jobs()
    listing = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(available.items())
    )
    parser = argparse.ArgumentParser(
        prog="foldstack",
        epilog=f"jobs:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=available, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", metavar="DIR", help="the folder for whatever the job itself stores"
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="store the result as Parquet instead of showing its head",
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="change an option of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set it"
    )
    arguments = parser.parse_args(argv)

    job = available[arguments.job]
    output = [f"output_dir={json.dumps(arguments.output)}"] if arguments.output else []
    try:
        options = parse_job_options(job, [*arguments.set, *output])
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldstack").setLevel(logging.INFO)
    result = job(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.result:
        write_table(result, arguments.result)
    else:
        result.show(truncate=60)
