"""Command-line interface: `python -m showbill JOB SOURCE [options]`. Options are derived from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from showbill.plans.catalog import discover_jobs
from showbill.plans.targets import publish_table
from showbill.session import get_session

JobCatalog = Mapping[str, Callable]

_ARG_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser(catalog: JobCatalog | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `catalog`, which defaults to the booking jobs."""
    parser = argparse.ArgumentParser(
        prog="showbill", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (catalog or discover_jobs()).items():
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or the target of an earlier job"
        )
        subparser.add_argument("--target", help="the folder to publish to")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "source", "target"):
            continue
        arg_type, *_ = get_args(hints[name]) or [hints[name]]
        subparser.add_argument(
            "--" + name.replace("_", "-"),
            type=_ARG_PARSERS[arg_type],
            nargs="+" if get_origin(hints[name]) is Sequence else None,
            default=parameter.default,
            help="(default: %(default)s)",
        )


def main(argv: Sequence[str] | None = None, catalog: JobCatalog | None = None) -> None:
    """Run one job. If `--target` is set and the job does not write its own output, publish its result there."""
    options = vars(build_parser(catalog).parse_args(argv))
    name = options.pop("job")
    target = options.pop("target")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("showbill").setLevel(logging.INFO)
    spark = get_session()
    job = (catalog or discover_jobs())[name]
    if "target" in inspect.signature(job).parameters:
        result = job(spark, target=target, **options)
    elif target:
        result = publish_table(spark, target, name, job(spark, **options))
    else:
        result = job(spark, **options)
    if rows_to_show:
        result.show(rows_to_show, truncate=False)
