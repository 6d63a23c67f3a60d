"""Command-line interface: ``python -m rigsight list`` and ``python -m rigsight run JOB --data DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rigsight.plans import (
    analysis,
    cleaning,
    deployment,
    diagnostics,
    exploration,
    forecasting,
    ingestion,
    live,
    probes,
    questions,
    scorecards,
    sequences,
    series,
)
from rigsight.workspace import Output

_AREAS = (
    analysis,
    ingestion,
    series,
    questions,
    cleaning,
    exploration,
    probes,
    diagnostics,
    forecasting,
    sequences,
    deployment,
    scorecards,
    live,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def _collect_jobs(modules: Sequence[ModuleType]) -> Jobs:
    return {job.__name__: job for module in modules for job in module.JOBS}


JOBS = _collect_jobs(_AREAS)

# Clean up unreferenced checkpoints, and cache generated code for reuse across jobs.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Jobs = JOBS,
) -> DataFrame:
    """Run a job by name. If ``output_dir`` is set, the result is also saved there under the job name."""
    job = jobs[name]
    if not output_dir:
        return job(spark, data_dir)
    output = Output(spark, output_dir)
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result = job(spark, data_dir, output_dir) if writes_tables else job(spark, data_dir)
    return (
        result
        if job in live.JOBS or output.holds(name, result)
        else output.save(name, result)
    )


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]


def _format_job_list(modules: Sequence[ModuleType]) -> str:
    lines = []
    for module in modules:
        lines += [
            _get_docstring_summary(module),
            *(
                f"  {job.__name__:<29}{_get_docstring_summary(job)}"
                for job in module.JOBS
            ),
            "",
        ]
    return "\n".join(lines)


def _build_parser(program: str, jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="List the jobs, or run one on a folder of data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input"
    )
    run_parser.add_argument("--output", help="the folder to write tables to")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _AREAS,
    program: str = "rigsight",
) -> None:
    """Run the CLI with the ``JOBS`` of the given modules."""
    jobs = _collect_jobs(modules)
    args = _build_parser(program, jobs).parse_args(argv)
    if args.command == "list":
        print(_format_job_list(modules), end="")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rigsight").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"{program} {args.job}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    run_job(spark, args.job, args.data, args.output, jobs).show(args.rows)
