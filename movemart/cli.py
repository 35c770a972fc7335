"""Command line: ``python -m movemart JOB --data-dir DIR --output-dir DIR``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from movemart.jobs import Job, all_jobs
from movemart.session import build_session
from movemart.sinks.folders import staging_area
from movemart.sinks.table import publish

DATA_DIR_HELP = "folder of the inputs; for the raw order tables also catalog:DB"


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "movemart"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("--data-dir", required=True, help=DATA_DIR_HELP)
        subparser.add_argument(
            "--output-dir", required=True, help="folder to publish tables in"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "output_dir"):
            continue
        option = f"--{name.replace('_', '-')}"
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            subparser.add_argument(option, type=converter, default=parameter.default)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    program: str = "movemart",
) -> None:
    """Run the selected job from ``jobs``, which defaults to the order mart jobs.

    If the job has no ``output_dir`` parameter, its result is published under the job's name.
    """
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs, program).parse_args(argv))
    job_name = options.pop("job")
    job = jobs[job_name]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("movemart").setLevel(logging.INFO)
    spark = build_session()
    with staging_area(spark):
        if "output_dir" in inspect.signature(job).parameters:
            result = job(spark, **options)
        else:
            output_dir = options.pop("output_dir")
            result = publish(job(spark, **options), output_dir, job_name)
        result.show(truncate=40)
