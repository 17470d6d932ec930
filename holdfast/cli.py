"""Command-line interface for listing jobs and running one on a data directory."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from holdfast.catalog import JOB_PACKAGES, Job, get_all_jobs, get_package_jobs
from holdfast.runtime import build_session
from holdfast.sources.tables import publish_table


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    parser = argparse.ArgumentParser(prog="holdfast", description="List or run jobs.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", help="a name from 'holdfast list'")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "--out", help="the folder for the job's tables and reports, and its result"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job or of its configuration, such as prediction_day=30",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(format_job_listing(packages))
        return
    job = get_all_jobs(packages).get(args.job)
    if job is None:
        parser.error(f"there is no job named {args.job}; see 'holdfast list'")
    try:
        job_kwargs = build_job_arguments(job, dict(args.set), args.out)
    except ValueError as error:
        parser.error(str(error))
    result = job(build_session(), args.data_dir, **job_kwargs)
    if args.out:
        result = publish_table(result, f"{args.out}/results/{args.job}")
    result.show(args.show, truncate=False)


def format_job_listing(packages: Sequence[str] = JOB_PACKAGES) -> str:
    """List the jobs grouped by package, each with the first line of its docstring."""
    lines = []
    for package in packages:
        lines.append(f"{package.rpartition('.')[2]}:")
        for name, job in get_package_jobs(package).items():
            lines.append(f"  {name:<28} {inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def build_job_arguments(
    job: Job, settings: Mapping[str, Any], out_dir: str | None
) -> dict[str, Any]:
    """Map each setting to the job parameter or config field with the same name."""
    unused_settings = dict(settings)
    job_kwargs = {}
    _, _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "out_dir":
            job_kwargs["out_dir"] = out_dir
        elif dataclasses.is_dataclass(parameter.default):
            field_names = [
                field.name for field in dataclasses.fields(parameter.default)
            ]
            overrides = {
                name: unused_settings.pop(name)
                for name in field_names
                if name in unused_settings
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
        elif parameter.name in unused_settings:
            job_kwargs[parameter.name] = unused_settings.pop(parameter.name)
    if unused_settings:
        raise ValueError(
            f"{job.__name__} has no setting named {', '.join(unused_settings)}"
        )
    return job_kwargs


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, where the value is a number, JSON list, ``YYYY-MM-DD`` date or path."""
    name, _, value = text.partition("=")
    if "/" in value:
        return name, value
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    raise argparse.ArgumentTypeError(
        f"{text!r} does not set a number, a list, a date or a path"
    )
