"""Corpus processing jobs for a directory containing the ``documents``, ``embeddings`` and ``pages`` tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table, applies an operator
to a whole table and returns its full result. A ``*_SQL`` constant next to a job is its reference implementation in
DuckDB SQL; the tests compare the two.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.bpe import ByteBpe, map_encodings
from evenkeel.llm.embedding_dedup import find_embedding_groups
from evenkeel.llm.expressions import stored_size, sanitize_text
from evenkeel.llm.fingerprints import fingerprint_documents
from evenkeel.llm.html_extraction import extract_main_text
from evenkeel.llm.language_id import fit_language_classifier, identify_languages
from evenkeel.llm.lm_scoring import score_documents
from evenkeel.llm.minhash_dedup import find_near_duplicate_groups
from evenkeel.llm.mixing import mix_sources
from evenkeel.llm.pii import find_personal_data
from evenkeel.llm.sharding import ShardTree, shard_documents

VOCABULARY_FILE = "byte_bpe_50k.json"
# PII types that are detected by pattern alone, without a context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return ByteBpe.from_file(os.path.join(tokenizer_dir, VOCABULARY_FILE))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for 16 equal shards, including each document's shard after adding a 17th in a new region."""
    tree = ShardTree.even(regions=2, racks_per_region=2, shards_per_rack=4)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        stored_size().alias("size"),
        F.crc32(sanitize_text().cast("binary")).alias("text_crc32"),
    )
    rebalanced_shard = (
        tree.with_shard("region-2", "rack-0")
        .place(F.col("doc_id"))["shard"]
        .alias("grown_shard")
    )
    return shard_documents(docs, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to evaluate accuracy."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    classifier = fit_language_classifier(docs.filter("NOT held_out"))
    return identify_languages(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte fingerprint for each document."""
    return fingerprint_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start : start + 4], ' ') AS shingle
    FROM split, generate_series(1, greatest(len(words) - 4, least(len(words), 1))) AS starts(start)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT c.doc_id, other_id FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS target FROM split
    UNION SELECT r.doc_id, other_id FROM reached r JOIN links l ON l.doc_id = target)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a stupid-backoff trigram model built from all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


BACKOFF_SCORES_SQL = f"""
WITH split AS ({_WORDS_SQL}),
placed AS (SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split),
trigrams AS (
    SELECT *, lag(w3) OVER text AS w2, lag(w3, 2) OVER text AS w1 FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM trigrams),
scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
            WHEN c1 > 0 THEN c1 / c0 ELSE 1 / (c0 + 1) END AS frequency
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(c1) AS n_words, count(*) FILTER (c1 = 0) AS n_unseen,
    coalesce(sum(backoffs), 0) AS n_backoffs, coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded text."""

    def summarize_tokens(tokenizer: ByteBpe, ids: np.ndarray) -> tuple[int, str, str]:
        decoded = tokenizer.decode(ids).encode()
        return (
            len(ids),
            hashlib.sha256(ids.astype("<u4")).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    report_type = pa.struct(
        {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return map_encodings(
        docs, load_vocabulary(), "report", summarize_tokens, report_type
    ).select("doc_id", "report.*")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest of the ``BASE_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled training epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
