"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import SOURCE_JOBS, WAREHOUSE_JOBS, Job
from orderloom.plans.reports.scripts import register_tables, run_script
from orderloom.session import start_session
from orderloom.sources.tables import Source, export_table

log = logging.getLogger("orderloom")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 0 on success, 1 on failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(start_session(f"orderloom {options.command}"), options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and the ``sql`` subcommand."""
    job_groups = {**SOURCE_JOBS, "Housekeeping": WAREHOUSE_JOBS}
    help_sections = [
        "SQL:\n  sql\n      Run a file of SQL statements on the named tables."
    ]
    for title, jobs in job_groups.items():
        entries = [
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        ]
        help_sections.append("\n".join([f"{title}:", *entries]))
    parser = argparse.ArgumentParser(
        prog="orderloom",
        epilog="\n\n".join(help_sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="command", metavar="JOB", required=True, help="one of those below"
    )
    for jobs in job_groups.values():
        for job in jobs:
            _add_job(
                subparsers.add_parser(job.__name__, description=inspect.getdoc(job)),
                job,
            )

    sql_parser = subparsers.add_parser(
        "sql", description="Run a file of SQL statements and show each result."
    )
    sql_parser.add_argument("script", type=Path)
    sql_parser.add_argument(
        "--warehouse", help="a warehouse whose stored tables the script may use"
    )
    _add_source(sql_parser)
    _add_output(sql_parser)
    sql_parser.set_defaults(run=_run_sql)
    return parser


def _add_job(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "source":
            _add_source(parser)
        elif name in ("target", "warehouse"):
            parser.add_argument(
                flag, required=True, help="the location of the warehouse"
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    _add_output(parser)
    parser.set_defaults(run=partial(_run_job, job))


def _add_source(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {"action": "append", "default": [], "type": _pair}
    parser.add_argument(
        "--source", required=True, help="a folder, warehouse, database name or JDBC URL"
    )
    parser.add_argument(
        "--source-format",
        default="parquet",
        help="a Spark file format, catalog or jdbc",
    )
    parser.add_argument(
        "--source-option",
        metavar="KEY=VALUE",
        help="an option for Spark's reader",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--source-name",
        metavar="TABLE=NAME",
        help="a table's name at the source",
        **key_value_kwargs,
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new folder or table instead"
    )
    parser.add_argument(
        "--output-format", default="parquet", help="a Spark file format or catalog"
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _build_source(options: argparse.Namespace) -> Source:
    return Source(
        options.source,
        options.source_format,
        dict(options.source_option),
        dict(options.source_name),
    )


def _run_job(job: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {
        name: _build_source(options) if name == "source" else getattr(options, name)
        for name in _get_job_parameters(job)
    }
    _output_result(job(spark, **kwargs), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_tables(spark, _build_source(options), options.warehouse)
    for index, result_df in enumerate(
        run_script(spark, options.script.read_text(encoding="utf-8-sig")), 1
    ):
        _output_result(result_df, options, f"_{index}")


def _output_result(
    result_df: DataFrame, options: argparse.Namespace, suffix: str = ""
) -> None:
    if not result_df.columns:
        return
    if options.output:
        export_table(result_df, options.output + suffix, options.output_format)
    elif options.show:
        result_df.show(options.show, truncate=False)
