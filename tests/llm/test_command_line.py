"""Tests for running corpus jobs from the command line."""

from evenkeel.llm.__main__ import main
from tests.support import data_dir


def test_job_writes_complete_output(spark, output):
    main(["document_fingerprints", "--data", data_dir("sf0.001"), "--output", output])
    output_df = spark.read.parquet(output)
    assert output_df.columns == ["doc_id", "fingerprint"] and output_df.count() == 200
