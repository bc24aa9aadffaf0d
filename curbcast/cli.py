"""Command-line interface: ``python -m curbcast JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from curbcast.plans.catalog import JOBS
from curbcast.session import build_session
from curbcast.timeline import Span, as_datetime


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        sys.stdout.write(
            "".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in JOBS.items()
            )
        )
        return
    if args.data is None:
        parser.error("--data is required to run a job")
    job = JOBS[args.job]
    try:
        options = job_options(job, args)
    except (TypeError, ValueError) as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    result = job(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def job_options(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Timeline flags override fields of its default study or span."""
    signature = inspect.signature(job)
    flags = {
        name: getattr(args, name)
        for name in ("start", "end", "cutoff", "region", "validation_fraction")
    }
    options = {name: value for name, value in flags.items() if value is not None}

    def override_span(span: Span) -> Span:
        return Span(options.pop("start", span.start), options.pop("end", span.end))

    if "study" in signature.parameters:
        study = signature.parameters["study"].default
        span = override_span(study.span)
        options = {"study": replace(study, span=span, **options)}
    elif "span" in signature.parameters:
        options["span"] = override_span(signature.parameters["span"].default)
    if args.output is not None:
        options["output_dir"] = args.output
    options.update(args.set)
    signature.bind(None, args.data, **options)
    return options


def _parse_setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbcast", description="Run one forecasting job."
    )
    add = parser.add_argument
    add(
        "job",
        choices=["list", *JOBS],
        metavar="JOB",
        help="a job's name, or 'list' to see them all",
    )
    add("--data", metavar="FOLDER", help="the folder with the input tables")
    add("--output", metavar="FOLDER", help="where jobs keep their tables and models")
    add("--start", type=as_datetime, help="the first hour of the span")
    add("--end", type=as_datetime, help="the first hour after the span")
    add("--cutoff", type=as_datetime, help="the first hour of the holdout")
    add("--region", help="the holiday calendar")
    add(
        "--validation-fraction",
        type=float,
        help="the share of the hours before the cut-off that validates",
    )
    add(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other job parameter",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="without --save, how many rows to print",
    )
    return parser
