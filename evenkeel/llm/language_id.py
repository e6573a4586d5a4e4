"""Identify languages with a string kernel.

The blended-spectrum presence kernel of two texts counts the character n-grams of lengths 1 to ``longest_ngram``
that occur in both, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2014). Each language has a
one-vs-rest kernel ridge regression. The regressions are restricted to the span of a few landmark texts (Nyström
approximation; Williams and Seeger, 2001), so neither fitting nor scoring needs the full kernel matrix.

Presence features saturate on long texts, so texts are scored in windows and the scores averaged, weighted by length.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.expressions import let, uniform, sanitize_text
from evenkeel.llm.workers import map_column
from evenkeel.operators.columns import require_columns

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
WINDOWS_PER_PRODUCT = 64
# Each training window is augmented with a copy truncated to one of these lengths, so short texts score reliably too.
SNIPPET_CHARS = (12, 24, 48, 96, 192)
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Kernel feature map that hashes n-grams into ``2 ** hash_bits`` buckets. Use more bits for many languages."""

    longest_ngram: int = 4
    hash_bits: int = 15
    window_chars: int = 1024

    def windows(self, text: str) -> list[np.ndarray]:
        """Split a text into equal windows of lowercase code points, collapsing each non-word run to one space."""
        if not any(map(str.isalpha, text)):
            return []
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        is_word_char = _word_character_mask()[codes]
        codes = np.where(is_word_char, codes, _SPACE)[
            is_word_char | np.append(True, is_word_char[:-1])
        ]
        stride = math.ceil(len(codes) / math.ceil(len(codes) / self.window_chars))
        return [
            codes[start : start + stride + self.longest_ngram - 1]
            for start in range(0, len(codes), stride)
        ]

    def presence(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        """Build a binary n-gram feature matrix with one row per window. Dot products of rows count shared n-grams."""
        features = np.zeros((len(windows), 2**self.hash_bits), np.float32)
        codes = np.concatenate(windows)
        row_offsets = np.repeat(
            np.arange(len(windows)) << self.hash_bits,
            [len(window) for window in windows],
        )
        hashes = np.zeros_like(codes)
        for offset in range(min(self.longest_ngram, len(codes))):
            hashes = hashes[: len(codes) - offset]
            hashes = ((hashes ^ (hashes >> 15)) + codes[offset:]) * _HASH_MULTIPLIER
            flat_indices = row_offsets[offset:] + (hashes >> (32 - self.hash_bits))
            features.reshape(-1)[
                flat_indices[row_offsets[offset:] == row_offsets[: len(hashes)]]
            ] = 1
        return features

    def unit_rows(self, windows: Sequence[np.ndarray]) -> np.ndarray:
        """Return L2-normalized ``presence`` features, so that the dot product of two rows is their kernel value."""
        features = self.presence(windows)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier with one column of ``weights`` per language.

    Each column sums the landmark feature vectors, weighted by their fitted coefficients. Multiplying a text's
    features by the weights gives the same scores as evaluating the kernel against every landmark, at far less cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    kernel: SpectrumKernel

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's predicted language and its regression score, clipped to [0, 1]."""
        score_sums = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        # Append a column of ones so that the same matrix multiplication also counts each window's n-grams.
        weights = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        indexed_windows = (
            (i, window)
            for i, text in enumerate(texts)
            for window in self.kernel.windows(text)
        )
        for batch in batched(indexed_windows, WINDOWS_PER_PRODUCT):
            text_indices, windows = map(list, zip(*batch))
            window_sizes = np.array([len(window) for window in windows])
            products = self.kernel.presence(windows) @ weights
            np.add.at(
                score_sums,
                text_indices,
                products[:, :-1] / np.sqrt(products[:, -1:]) * window_sizes[:, None],
            )
            np.add.at(lengths, text_indices, window_sizes)
        for scores, length in zip(score_sums, lengths):
            if length and self.languages:
                yield self.languages[scores.argmax()], min(
                    max(scores.max() / length, 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0


def fit_language_classifier(
    train_docs: DataFrame,
    sample_size: int = 4000,
    landmarks: int = 512,
    ridge: float = 0.1,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageClassifier:
    """Fit a classifier that predicts ``lang`` from ``text``. Rows with a null label or no letters are ignored.

    Args:
        sample_size: maximum number of training documents, split equally among the languages. Documents are sampled
            by a hash of id and text, and one window of each is collected to the driver.
        landmarks: number of sampled windows to use as the basis of the kernel approximation.
        ridge: L2 regularization strength.
    """
    if min(sample_size, landmarks, ridge) <= 0:
        raise InputError(
            "the sample size, the number of landmarks and the ridge must be positive"
        )
    examples = []
    for i, (lang, text) in enumerate(
        _sample_by_language(train_docs, sample_size, kernel.window_chars - 2)
    ):
        for window in kernel.windows(text):
            examples += [
                (lang, window),
                (lang, window[-SNIPPET_CHARS[i % len(SNIPPET_CHARS)] :]),
            ]
    languages = tuple(sorted({lang for lang, _ in examples}))
    if not languages:
        return LanguageClassifier(
            (), np.zeros((2**kernel.hash_bits, 0), np.float32), kernel
        )

    basis = kernel.unit_rows([window for _, window in examples[::2][:landmarks]])
    active_features = np.flatnonzero(basis.any(axis=0))
    basis = basis[:, active_features]
    gram = ridge * (basis @ basis.T).astype(float)
    moments = np.zeros((len(basis), len(languages)))
    for batch in batched(examples, WINDOWS_PER_PRODUCT):
        labels, windows = zip(*batch)
        kernel_values = (
            kernel.unit_rows(windows)[:, active_features] @ basis.T
        ).astype(float)
        gram += kernel_values.T @ kernel_values
        moments += kernel_values.T @ np.array(
            [[label == language for language in languages] for label in labels]
        )
    coefficients = np.linalg.lstsq(gram, moments, rcond=1e-10)[0]

    # Quantize to multiples of a power of two so that sums are exact and scores don't depend on batch position.
    weights = np.zeros((2**kernel.hash_bits, len(languages)), np.float32)
    weights[active_features] = (
        np.round(basis.T @ coefficients.astype(np.float32) * 2**14) / 2**14
    )
    return LanguageClassifier(languages, weights, kernel)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], predicted from each row's full, untruncated ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the classifier has no
    languages. Texts in an unknown script score near 0. Ties go to the language that sorts first. Rows are scored
    independently without a shuffle, so duplicates are preserved and empty input gives empty output. Existing
    ``lang_pred`` and ``score`` columns are overwritten; all other columns pass through unchanged.
    """
    return docs.withColumn(
        "lang_pred", _predict_language(docs, classifier)
    ).withColumns(
        {"lang_pred": F.col("lang_pred")["lang"], "score": F.col("lang_pred")["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.35
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_languages`` predicts a language with at least ``min_score``.

    Prose in a known language scores near 1, and random letters about 0.25. Texts that are null or have no letters
    are always dropped. If the classifier has no languages, all other rows are kept.
    """
    if not classifier.languages:
        return docs.filter(F.col("text").rlike(HAS_LETTER))

    def is_confident(prediction: Column) -> Column:
        return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)

    return docs.filter(let(_predict_language(docs, classifier), is_confident))


def _predict_language(docs: DataFrame, classifier: LanguageClassifier) -> Column:
    """Return a struct column of ``lang`` and ``score``.

    The broadcast weights have one row per hash bucket, regardless of corpus size.
    """
    require_columns(docs, ["text"])
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(classifier)
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
    return map_column(
        spark,
        sanitize_text(),
        lambda texts: model_bc.value.predict(texts.to_pylist()),
        result_type,
    )


def _sample_by_language(
    train_docs: DataFrame, sample_size: int, window_chars: int
) -> list[tuple[str, str]]:
    """Collect a stratified sample of up to ``sample_size`` (language, text window) pairs, interleaved by language."""
    require_columns(train_docs, ["doc_id", "text", "lang"])
    valid_docs = train_docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(HAS_LETTER)
    )
    counts = valid_docs.groupBy("lang").count().take(sample_size + 1)
    if len(counts) > sample_size:
        raise InputError(
            f"a sample of {sample_size} documents cannot hold all languages"
        )
    if not counts:
        return []
    quota = sample_size // len(counts)
    # Downsample each language to about twice its quota, so a common language cannot skew the window partitions.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts
            for item in (lang, (2 * quota + 20) / count)
        )
    )
    sample_key = uniform(F.col("doc_id"), F.col("text"))
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - window_chars + 1, F.lit(1)),
        ).cast("int")
        + 1
    )
    sample = (
        valid_docs.filter(sample_key < fractions[F.col("lang")])
        .select(
            "lang",
            F.substring(sanitize_text(), start, window_chars).alias("window"),
            sample_key.alias("draw"),
        )
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= quota)
        .select("turn", "lang", "window")
    )
    return list(
        dict.fromkeys((lang, window) for _, lang, window in sorted(sample.collect()))
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that marks letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )
