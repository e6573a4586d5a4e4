"""Run one corpus job and write its result: ``python -m evenkeel.llm <job> --data <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from evenkeel.llm import jobs
from evenkeel.sources.scratch import tidy_scratch

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_fingerprints,
    jobs.document_duplicates,
    jobs.embedding_duplicates,
    jobs.document_fluency,
    jobs.personal_data_report,
    jobs.training_mix,
    jobs.token_round_trip,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active Spark session, creating one if needed."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "python -m evenkeel.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"evenkeel {args.job}").getOrCreate()
    )
    with tidy_scratch():
        jobs_by_name[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
