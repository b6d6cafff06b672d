"""Command-line entry point: run one job on a data folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import Any

from caretally.ingest.raw_exports import RawLayout
from caretally.jobs import PACKAGES, Job, discover_jobs
from caretally.options import DEFAULT_OPTIONS, RULE_CHOICES, ReportOptions
from caretally.session import build_session
from caretally.sources.folders import Folder
from caretally.sources.parquet import publish_tables

# Arguments that only some jobs accept.
JOB_ARGUMENTS = (
    "quarter_ends",
    "cutoffs",
    "layout",
    "leap_day_rule",
    "idle_limit",
    "prepared_dir",
)


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> None:
    """Run a job and show its first rows. A query-only job's result goes to ``--output-dir``, if set."""
    jobs = discover_jobs(packages)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = _build_job_arguments(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caretally").setLevel(logging.INFO)
    spark = build_session(f"caretally {args.job}")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output_dir and "output_dir" not in job_kwargs:
        result_df = publish_tables(
            {args.job: result_df}, Folder(spark, args.output_dir)
        )[args.job]
    result_df.show(args.show, truncate=40)


def _build_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    job_params = inspect.signature(job).parameters
    job_args = {
        name: getattr(args, name) for name in JOB_ARGUMENTS if getattr(args, name)
    }
    if unsupported := [name for name in job_args if name not in job_params]:
        raise ValueError(f"{args.job} takes no {' or '.join(unsupported)}")
    options = ReportOptions(
        **{field.name: getattr(args, field.name) for field in fields(DEFAULT_OPTIONS)}
    )
    common_args = {"options": options, "output_dir": args.output_dir}
    return {
        name: value for name, value in common_args.items() if name in job_params
    } | job_args


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="caretally",
        description="Funder reporting statistics for community care providers.",
        epilog="jobs:\n" + "\n".join(job_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    add("job", choices=jobs, metavar="JOB", help="one of the jobs listed below")
    add("data_dir", metavar="DATA_DIR", help="the folder that holds the job's inputs")
    add(
        "--output-dir",
        help="where results are kept; without it, nothing outlives the run",
    )
    add("--show", type=int, default=20, metavar="ROWS", help="how many rows to print")
    add(
        "--report-date",
        default=DEFAULT_OPTIONS.report_date,
        help="default %(default)s",
        **date_kwargs,
    )
    add(
        "--census-start",
        default=DEFAULT_OPTIONS.census_start,
        help="default %(default)s",
        **date_kwargs,
    )
    for rule, choices in RULE_CHOICES.items():
        flag = f"--{rule.replace('_', '-')}"
        add(
            flag,
            choices=choices,
            default=getattr(DEFAULT_OPTIONS, rule),
            help="default %(default)s",
        )
    add("--debug", action="store_true", help="use only the last 10,000 spells")
    add("--plain-csv", action="store_true", help="do not compress the count files")
    add("--quarter-ends", nargs="+", help="the quarters of a submission", **date_kwargs)
    add(
        "--cutoffs",
        nargs="+",
        help="the days before which deliveries end",
        **date_kwargs,
    )
    add(
        "--layout",
        type=_read_layout,
        metavar="JSON_FILE",
        help="the layout of raw exports",
    )
    add("--leap-day-rule", help="when a 29 February birthday is kept: feb28 or mar01")
    add(
        "--idle-limit",
        type=int,
        metavar="DAYS",
        help="how long care lasts without a visit",
    )
    add(
        "--prepared-dir", help="the prepared tables that corrected client files go into"
    )
    return parser


def _read_layout(path: str) -> RawLayout:
    return RawLayout(**json.loads(Path(path).read_text(encoding="utf-8")))
