"""Command-line interface: ``python -m isotherm JOB --input DIR --output DIR [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from isotherm.plans import (
    baselines,
    climate,
    features,
    ingest,
    preparation,
    quality,
    rain,
    seasonal,
    sites,
    studies,
    temperature,
    verification,
)
from isotherm.session import build_session
from isotherm.sources.outputs import Workspace
from isotherm.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    sites,
    quality,
    climate,
    preparation,
    features,
    baselines,
    temperature,
    seasonal,
    rain,
    verification,
    studies,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run one job and show the first rows of its result.

    If the job has no ``output_dir`` parameter, its result is written to a ``result`` table.
    """
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    options = {name: _parse_value(text) for name, text in args.set}
    job_params = set(list(inspect.signature(job).parameters)[2:])
    if unknown_options := set(options) - (job_params - {"output_dir"}):
        parser.error(
            f"{args.job} has no parameter {', '.join(sorted(unknown_options))}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("isotherm").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = build_session(args.master, dict(args.conf))
    try:
        if "output_dir" in job_params:
            result = job(spark, args.input, output_dir=args.output, **options)
        else:
            result = Workspace(spark, args.job, args.output).write(
                "result", job(spark, args.input, **options)
            )
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if not args.quiet:
        result.show(truncate=False)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:31}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="isotherm",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_pair,
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--input", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the job writes to a folder of its name in here"
    )
    parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="a parameter of the job, as JSON or plain text",
    )
    parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="show neither reports nor the result"
    )
    return parser


def _parse_pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_value(text: str) -> object:
    try:
        return json.loads({"True": "true", "False": "false"}.get(text, text))
    except json.JSONDecodeError:
        return text
