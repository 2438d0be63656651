"""Command-line interface: ``helioframe list``, ``helioframe run`` and ``helioframe report``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from helioframe import jobs
from helioframe.plans.report.batch import run_batch_report
from helioframe.sources.results import export_csv

_BOOLEANS = {"true": True, "false": False}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Master and resource settings come from ``spark-submit`` or Spark's defaults."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="helioframe", description="Clean and analyse solar and weather readings."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over the tables of a network"
    )
    run_parser.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--output",
        help="folder to replace with the result; without it, the first rows are shown",
    )
    run_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_parser.set_defaults(command=_run)

    report_parser = subparsers.add_parser(
        "report", help="clean CSV files into silver and write the eight result tables"
    )
    report_parser.add_argument(
        "--bronze", required=True, help="a CSV file, or a folder of them"
    )
    report_parser.add_argument(
        "--silver", required=True, help="folder to replace with the prepared readings"
    )
    report_parser.add_argument(
        "--results", required=True, help="folder for the result tables"
    )
    report_parser.add_argument(
        "--run-log",
        help="Parquet table of timed runs; without it, this run's times are reported",
    )
    report_parser.set_defaults(command=_report)
    return parser


def _list(_: argparse.Namespace) -> None:
    print("\n".join(_describe_job(getattr(jobs, name)) for name in jobs.__all__))


def _describe_job(job: Callable[..., DataFrame]) -> str:
    options = "".join(
        f" [{option}={default}]" for option, default in _get_cli_options(job).items()
    )
    return f"{job.__name__}{options}\n    {inspect.getdoc(job).splitlines()[0]}"


def _run(args: argparse.Namespace) -> None:
    job = getattr(jobs, args.job)
    options = dict(_parse_option(job, assignment) for assignment in args.set)
    result_df = job(_get_spark_session(), args.tables, **options)
    if not args.output:
        result_df.show(truncate=False)
    elif args.format == "csv":
        export_csv(result_df, args.output)
    else:
        result_df.write.parquet(args.output, mode="overwrite")


def _report(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    run_log_df = spark.read.parquet(args.run_log) if args.run_log else None
    try:
        tables = run_batch_report(
            spark, args.bronze, args.silver, args.results, run_log_df
        )
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    for name, df in tables.items():
        print(name)
        df.show(truncate=False)


def _get_cli_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job options that can be set on the command line, with their defaults."""
    defaults = job.__kwdefaults__ or {}
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, bool | int | float | str | None)
    }


def _parse_option(job: Callable[..., DataFrame], assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    if name not in _get_cli_options(job):
        raise SystemExit(
            f"{job.__name__} has no option {name!r}. It has: {', '.join(_get_cli_options(job)) or 'none'}."
        )
    converters = {bool: lambda value: _BOOLEANS[value.lower()], int: int, float: float}
    try:
        return name, converters.get(job.__annotations__[name], str)(raw_value)
    except (KeyError, ValueError) as error:
        raise SystemExit(f"{raw_value!r} is not a valid value for {name}.") from error


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("helioframe")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
