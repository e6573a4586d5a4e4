"""Word tokenization and n-gram hashing for batches of texts.

Texts are split on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedWords:
    """Each word's hash, text index and position in its text, in order. ``counts`` holds the word count per text."""

    hashes: np.ndarray
    text_no: np.ndarray
    position: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts, hashing each distinct word once."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()[is_word]
        ]
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(
            hashes,
            text_indices,
            np.arange(len(hashes)) - (np.cumsum(counts) - counts)[text_indices],
            counts,
        )

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

        N-grams are truncated at the start of their text.
        """
        hashes = self.hashes
        yield hashes
        for _ in range(1, max_n):
            prefix_hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER
            hashes = (
                np.where(self.position > 0, prefix_hashes ^ (prefix_hashes >> 29), 0)
                + self.hashes
            )
            yield hashes


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def hashed_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``size`` words.

    A shorter text produces a single shingle, or none if it has no words.
    """
    words = HashedWords.of(texts)
    *_, hashes = words.ngram_hashes(size)
    for end, count in zip(np.cumsum(words.counts).tolist(), words.counts.tolist()):
        sorted_hashes = np.sort(
            hashes[end - max(count - size + 1, min(count, 1)) : end]
        )
        yield sorted_hashes[mark_run_starts(sorted_hashes)]


def word_shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the same shingles as ``hashed_shingle_sets``, as word tuples instead of hashes."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))
