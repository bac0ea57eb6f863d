"""Run a job from a TOML settings file: `python -m linkaudit JOB SETTINGS`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
import tomllib
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from linkaudit import plans
from linkaudit.errors import InputError, require_known
from linkaudit.operators.rule_settings import Rules
from linkaudit.plans.publishing import publishing
from linkaudit.session import build_session
from linkaudit.sinks.result_sets import Results
from linkaudit.sinks.tables import FORMATS, write_review_tables
from linkaudit.sources.catalog import Inputs
from linkaudit.sources.delimited import ReadOptions
from linkaudit.streaming import jobs as streams
from linkaudit.streaming.runner import Pace

# TOML sections that are parsed into config objects rather than left as dicts.
_SECTIONS = {
    "inputs": Inputs,
    "read": ReadOptions,
    "rules": Rules,
    "results": Results,
    "pace": Pace,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public job module functions that take `spark, inputs` first."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in (*map(importlib.import_module, module_names), streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function)[:2] == ["spark", "inputs"]
    }


def load_settings(path: str, job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Load a job's keyword arguments from a TOML file keyed by parameter name."""
    try:
        with open(path, "rb") as file:
            settings = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"cannot read the settings in {path}: {error}") from error
    require_known(
        "settings", settings, dict.fromkeys([*_get_parameter_names(job)[1:], "output"])
    )
    if "inputs" not in settings:
        raise InputError(f"{path} has no [inputs] table")
    return _parse_sections(settings)


def _parse_sections(settings: dict[str, Any]) -> dict[str, Any]:
    for name in settings.keys() & _SECTIONS.keys():
        if not isinstance(settings[name], dict):
            raise InputError(f"{name} must be a table of settings, as in [{name}]")
        require_known(
            f"settings in [{name}]",
            settings[name],
            _get_parameter_names(_SECTIONS[name]),
        )
        settings[name] = _SECTIONS[name](**_parse_sections(settings[name]))
    return settings


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    parser = argparse.ArgumentParser(
        prog="linkaudit",
        description="Run a job and show the first rows of its result.",
        epilog="jobs:\n"
        + "\n".join(f"  {name}\n      {text}" for name, text in summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", help="one of the jobs listed below")
    parser.add_argument(
        "settings", help="a TOML file with the job's inputs and settings"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--save", choices=FORMATS, help="also write the result under `output`"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    jobs = discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkaudit").setLevel(logging.INFO)
    try:
        if args.job not in jobs:
            raise InputError(f"unknown job {args.job!r}; --help lists the jobs")
        job = jobs[args.job]
        settings = load_settings(args.settings, job)
        output_dir = settings.get("output")
        if args.save and not output_dir:
            raise InputError("--save needs an `output` folder in the settings")
        spark = build_session()
        result_df = job(
            spark,
            **{
                name: settings[name]
                for name in settings.keys() & _get_parameter_names(job)
            },
        )
        if args.save:
            with publishing(spark, output_dir, f"{args.job}-result") as version_dir:
                result_df = write_review_tables(
                    result_df, f"{version_dir}/rows", args.save
                )
    except InputError as error:
        print(f"linkaudit: {error}", file=sys.stderr)
        return 2
    result_df.show(args.rows, truncate=60)
    return 0
