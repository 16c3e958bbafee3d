"""Command-line interface for schedulers: run a job by name, retry on errors and exit non-zero on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from time import sleep
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from daybrief.dates import get_report_date
from daybrief.plans import (
    audience,
    content,
    drilldown,
    estimates,
    ingest,
    kpis,
    live,
    messenger,
    operations,
    predictions,
    report,
    retention,
    volumes,
)
from daybrief.plans.defaults import REPORT_DATE
from daybrief.session import build_session
from daybrief.sources.jdbc import Database
from daybrief.storage.partitions import replace_table
from daybrief.storage.workspace import output_folder

RETRIES = 2
RETRY_DELAY_SECONDS = 300

_AREAS = (
    report,
    retention,
    kpis,
    audience,
    content,
    messenger,
    ingest,
    operations,
    live,
    estimates,
    predictions,
)
_DIAGNOSTICS = (drilldown, volumes)
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json.loads,
}

log = logging.getLogger("daybrief")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the ``daybrief.plans`` modules, keyed by name."""
    return {
        name: member
        for module in _AREAS + _DIAGNOSTICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    now: datetime, jobs: Mapping[str, Job] | None = None
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature.

    Report dates default to the day before ``now``.
    """
    parser = argparse.ArgumentParser(
        prog="daybrief", description="Product analytics for a feed and a messenger."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder within which the job has its own",
        )
        subparser.add_argument(
            "--retries",
            type=int,
            default=RETRIES,
            help="further attempts after a failure",
        )
        subparser.add_argument(
            "--retry-delay",
            type=float,
            default=RETRY_DELAY_SECONDS,
            help="seconds between attempts",
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            _add_option(subparser, parameter, now)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, now: datetime
) -> None:
    if parameter.name in ("spark", "output", "database"):
        return
    if parameter.name == "data_dir":
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="the folder that holds the tables",
        )
        return
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS.get(get_origin(param_type) or param_type, param_type),
        default=(
            get_report_date(now)
            if parameter.default is REPORT_DATE
            else parameter.default
        ),
        required=required,
        help=None if required else "default: %(default)s",
    )


def run_job(
    spark: SparkSession, job: Job, output: str, options: Mapping[str, Any]
) -> None:
    """Run a job. Unless it writes its own output, overwrite the table ``<output>/<job name>`` with its result."""
    parameters = inspect.signature(job).parameters
    if "database" in parameters:
        options = {**options, "database": Database.from_environment()}
    if "output" in parameters:
        job(spark, output=output, **options)
    else:
        replace_table(job(spark, **options), output_folder(spark, output, job.__name__))


def run_with_retries(
    attempt: Callable[[], None],
    retries: int = RETRIES,
    delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Call ``attempt``, retrying up to ``retries`` times. An exception from the final attempt propagates."""
    for attempt_number in range(1, retries + 1):
        try:
            return attempt()
        except Exception:
            log.exception(
                "attempt %d failed; trying again in %g seconds", attempt_number, delay
            )
            sleep(delay)
    return attempt()


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in ``argv`` and return the exit code. ``jobs`` defaults to ``discover_jobs()``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    jobs = jobs or discover_jobs()
    options = vars(build_parser(datetime.now(UTC), jobs).parse_args(argv))
    job_name, output, retries, delay = (
        options.pop(key) for key in ("job", "output", "retries", "retry_delay")
    )
    try:
        run_with_retries(
            lambda: run_job(build_session(), jobs[job_name], output, options),
            retries,
            delay,
        )
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0
