"""Convert raw documents to a mixed, tokenized corpus in five stages, each reading the previous stage's output.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``, including any extra
ones. Empty input produces empty output. See the operator docstrings for details on nulls, long texts and duplicates.

Run it as ``python corpus_pipeline.py <folder with documents.parquet> <output folder>``, or with ``spark-submit``.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.bpe import encode_documents
from evenkeel.llm.jobs import load_vocabulary, read_table
from evenkeel.llm.language_id import (
    fit_language_classifier,
    filter_identified_languages,
)
from evenkeel.llm.minhash_dedup import drop_near_duplicates
from evenkeel.llm.mixing import mix_sources
from evenkeel.llm.pii import redact_personal_data
from evenkeel.sources.files import Journal, child_path
from evenkeel.sources.scratch import new_results_folder, tidy_scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the corpus's labelled languages. Null and letterless texts are dropped.

    A document's own label, null or not, is ignored at prediction time. Retained rows are unchanged.
    """
    return filter_identified_languages(docs, fit_language_classifier(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, downweighting large sources. Copies keep their id; null counts as a source."""
    return mix_sources(docs, report=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    The shuffled row order is preserved, except that long texts are encoded in chunks and come last.
    """
    return encode_documents(docs, load_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_duplicates),
    ("pii", redact),
    ("mixing", mix),
    ("bpe", tokenize),
]


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output, read back from Parquet.

    Each stage attempt writes to a new directory under ``output_dir``. Completed stages are recorded in
    ``output_dir/progress``, so an interrupted run resumes from its first incomplete stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    journal = Journal(spark, child_path(output_dir, "progress"))
    progress = journal.latest() or {}
    if progress.get("input") != sf_dir:
        progress = {"input": sf_dir}
    for name, stage in STAGES:
        if name not in progress:
            progress[name] = f"{name}_{uuid.uuid4().hex[:12]}"
            with tidy_scratch():
                stage(spark, docs, sf_dir).write.parquet(
                    child_path(output_dir, progress[name])
                )
            journal.append(progress)
        docs = spark.read.parquet(child_path(output_dir, progress[name]))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``build`` in a new folder under ``spark.checkpoint.dir``."""
    return build(spark, sf_dir, new_results_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a mixed corpus of token ids."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    tokens = build(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        args.data,
        args.output,
    )
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
