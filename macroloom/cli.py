"""Run one job from an input folder to an output folder."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from macroloom.registry import get_all_jobs
from macroloom.session import build_session
from macroloom.sources.outputs import FORMAT_OPTIONS, OutputFolder, Table
from macroloom.sources.strictness import STRICT_SETTING
from macroloom.sources.tables import MissingInputError


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    result_format: str = "parquet",
    **options: object,
) -> OutputFolder:
    """Run a job. Jobs that accept ``output_dir`` write their own tables; other results are saved under the job name."""
    job_fn = get_all_jobs()[name]
    if "output_dir" in inspect.signature(job_fn).parameters:
        job_fn(spark, data_dir, output_dir=output_dir, **options)
    else:
        with OutputFolder(spark, output_dir).new_version() as version:
            version.replace(
                Table(name, result_format), job_fn(spark, data_dir, **options)
            )
    return OutputFolder(spark, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the job and print the paths of its output tables."""
    jobs = get_all_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(jobs[name]).splitlines()[0]}"
        for name in sorted(jobs)
    )
    parser = argparse.ArgumentParser(
        "macroloom",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "input_dir", metavar="INPUT_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "output_dir",
        metavar="OUTPUT_DIR",
        help="folder for this job's tables; reuse it between runs",
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="NAME=VALUE",
        help="parameters of the job",
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="for jobs that store no tables",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at an invalid date or a malformed CSV record",
    )
    args = parser.parse_intermixed_args(argv)
    try:
        inspect.signature(jobs[args.job]).bind(
            None, args.input_dir, **dict(args.options)
        )
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    spark = build_session()
    if args.strict:
        spark.conf.set(STRICT_SETTING, "true")
    try:
        output = run_job(
            spark,
            args.job,
            args.input_dir,
            args.output_dir,
            args.format,
            **dict(args.options),
        )
    except MissingInputError as error:
        parser.exit(1, f"macroloom: {error}\n")
    for name in output.table_names():
        print(name, *output.paths(Table(name)), sep="\t")


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` option, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
