"""Command-line interface for the training-data jobs: ``python -m orderloom.llm JOB --source FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from orderloom.llm import jobs
from orderloom.session import start_session
from orderloom.sources.tables import export_table

JOBS = (
    jobs.repetition_report,
    jobs.personal_data_report,
    jobs.language_report,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.url_verdicts,
    jobs.contamination_report,
    jobs.repeated_passage_report,
    jobs.training_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then show its first rows or write the full result."""
    parser = argparse.ArgumentParser(prog="orderloom.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--source", required=True, help="the folder of Parquet tables"
        )
        job_parser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(
        start_session(f"orderloom {options.job.__name__}"), options.source
    )
    if options.output:
        export_table(result_df, options.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
