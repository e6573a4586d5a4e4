"""Score documents with a stupid-backoff language model (Brants et al., 2007) stored entirely in Spark tables.

A word scores ``count(context + word) / count(context)`` for the longest context after which it was seen, times a
fixed backoff factor for each context word dropped. The job has three relational steps:

1. Explode each block of documents into n-grams, count them and hash-partition them into buckets.
2. In each bucket, aggregate the per-block counts into corpus totals and join them to each block's n-grams.
3. Group the joined counts by block, score each word and sum the scores per document.

There is one count table per n-gram length. Counts are pre-aggregated per block, so frequent n-grams cause no skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.errors import InputError
from evenkeel.llm.count_tables import CELL_SCHEMA, Partitioning, unpack_joined_counts
from evenkeel.llm.expressions import stored_size, sanitize_text
from evenkeel.llm.words import HashedWords, mark_run_starts
from evenkeel.llm.workers import ship_library
from evenkeel.operators.columns import require_columns, total

# Per-row overhead, added to the text size when sizing blocks.
ROW_BYTES = 32

_SCORE_SCHEMA = "n_words long, n_unseen long, n_backoffs long, log10_score double"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 2**22,
    fan_out: int = 256,
) -> DataFrame:
    """Score each document's full ``text`` using n-gram counts from an entire corpus.

    Without a ``corpus``, scoring is leave-one-out over ``docs``: a row's own n-grams are excluded from the counts,
    but those of its copies and of duplicate rows are not. Contexts never cross document boundaries. An
    out-of-vocabulary word backs off once more, to ``1 / (counted words + 1)``. ``block_bytes`` and ``fan_out``
    control task and row sizes and do not affect the result.

    Returns:
        One row per input row, including null and duplicate ids, with ``doc_id``, ``n_words``, ``n_unseen``,
        ``n_backoffs``, the summed ``log10_score`` and the per-word ``perplexity``. A null or blank text has no
        words, score 0 and null perplexity. A text longer than ``block_bytes`` only makes its block larger. Empty
        input gives empty output, and other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise InputError(
            "the order must be positive, and the backoff factor above 0 and at most 1"
        )
    if block_bytes < 1 or fan_out < 2:
        raise InputError("the block size must be positive, and the fan-out at least 2")
    ship_library(docs.sparkSession)
    blocks, n_blocks = _partition_into_blocks(docs, block_bytes)
    corpus_blocks, n_corpus_blocks = (
        (None, 0) if corpus is None else _partition_into_blocks(corpus, block_bytes)
    )
    partitioning = Partitioning.for_blocks(n_blocks + n_corpus_blocks, fan_out)
    model = _BackoffModel(
        order, backoff, partitioning, excludes_own_document=corpus is None
    )

    def explode_ngrams(df: DataFrame, weight: int) -> DataFrame:
        return df.groupBy("block").applyInArrow(
            lambda block: model.explode(block, weight), from_arrow_schema(CELL_SCHEMA)
        )

    if corpus is None:
        ngrams = explode_ngrams(blocks, weight=1)
    else:
        corpus_ngrams = explode_ngrams(corpus_blocks, weight=1).withColumn(
            "block", F.col("block") + n_blocks
        )
        ngrams = explode_ngrams(blocks, weight=0).union(corpus_ngrams)
    counts = partitioning.join_totals(ngrams).where(F.col("block") < n_blocks)
    scores = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(
            lambda block, joined_counts: model.score(block, joined_counts),
            StructType([blocks.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)]),
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _partition_into_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents partitioned by ``block``, and the number of blocks.

    Blocks are assigned by content hash, so the counting and scoring passes see the same assignment.
    """
    require_columns(docs, ["doc_id", "text"])
    total_bytes = docs.select(total(stored_size() + ROW_BYTES)).first()[0]
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    keyed_docs = docs.select(
        block_id.alias("block"),
        F.col("doc_id").alias("doc_id"),
        sanitize_text().alias("text"),
    )
    return keyed_docs.repartition("block"), n_blocks


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    partitioning: Partitioning
    excludes_own_document: bool

    def explode(self, block: pa.Table, weight: int) -> pa.Table:
        """Build count-table cells for a block's distinct n-grams, multiplying each count by ``weight``."""
        cells = []
        for n, _, keys in self._ngrams(HashedWords.of(block["text"].combine_chunks())):
            keys, counts = np.unique(keys, return_counts=True)
            cells.append(
                self.partitioning.cells(
                    n, block["block"][0].as_py(), keys, counts * weight
                )
            )
        return pa.concat_tables(cells)

    def score(self, block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        """Score a block's words using the corpus n-gram counts, and aggregate the results per document."""
        words = HashedWords.of(block["text"].combine_chunks())
        counts_by_order = self._counts_by_word(words, joined_counts)
        context_counts = next(counts_by_order)
        scores = 1 / (context_counts + 1)
        matched_order = np.zeros(len(context_counts), np.int64)
        for n, counts in enumerate(counts_by_order, 1):
            is_seen = counts > 0
            scores[is_seen], matched_order[is_seen] = (
                counts[is_seen] / np.maximum(context_counts, counts)[is_seen],
                n,
            )
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(words.position + 1, self.order) - matched_order

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(words.text_no, values, len(block)).astype(values.dtype)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_unseen": sum_by_document((matched_order == 0).astype(np.int64)),
                "n_backoffs": sum_by_document(backoffs),
                "log10_score": sum_by_document(
                    np.log10(scores) + backoffs * math.log10(self.backoff)
                ),
            }
        )

    def _ngrams(
        self, words: HashedWords
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length n with its n-grams' last-word indices and keys. A single 0-gram key counts all words."""
        yield 0, np.arange(len(words.hashes)), np.zeros(len(words.hashes), np.int64)
        for n, hashes in enumerate(words.ngram_hashes(self.order), 1):
            ends = np.flatnonzero(words.position >= n - 1)
            yield n, ends, self.partitioning.keys(hashes[ends])

    def _counts_by_word(
        self, words: HashedWords, joined_counts: pa.Table
    ) -> Iterator[np.ndarray]:
        """For each length, yield the count of the n-gram ending at each word. Joined counts unpack in key order."""
        for n, ends, keys in self._ngrams(words):
            counts = np.zeros(len(words.hashes), np.int64)
            if len(keys):
                sort_order = np.argsort(keys, kind="stable")
                ends = ends[sort_order]
                is_new_key = mark_run_starts(keys[sort_order])
                counts[ends] = unpack_joined_counts(
                    joined_counts.filter(joined_counts["table_no"].to_numpy() == n)
                )[np.cumsum(is_new_key) - 1]
                if self.excludes_own_document:
                    ngram_doc_groups = np.cumsum(
                        is_new_key | mark_run_starts(words.text_no[ends])
                    )
                    counts[ends] -= np.bincount(ngram_doc_groups)[ngram_doc_groups]
            yield counts
