"""One-permutation MinHash document fingerprints, built from column expressions that need no shuffle.

Every word shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin borrows from the first non-empty bin in its own probe sequence (optimal
densification; Shrivastava, 2017). Only a few low-order bits per bin are stored, and the similarity of two
fingerprints is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.expressions import let, sanitize_text
from evenkeel.operators.columns import require_columns

# Hashes are odd numbers below this bound and bin boundaries are even, so both can be sorted in one array.
HASH_RANGE = 2**62
# SQL has no early-exit loop. This many probes are unrolled; the rest are resolved in a single pass.
UNROLLED_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash fingerprint parameters. Fingerprints are comparable only if all parameters, including the seed, match.

    The defaults take 128 bytes, and estimate Jaccard similarity with a standard error of about 0.03.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise InputError(
                "bins and bits must be powers of two that fill 64 bits or more, with at most 16 bits"
            )
        if self.shingle_words < 1:
            raise InputError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed fingerprint of a non-null text as an array of longs."""
        word_hashes = F.transform(
            F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0),
            lambda word: F.xxhash64(word),
        )
        minima = self._bin_minima(let(word_hashes, self._shingle_hashes))
        return let(
            minima,
            lambda minima: let(
                F.filter(minima, F.isnotnull), partial(self._packed, minima)
            ),
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(words, start + offset) for offset in range(self.shingle_words)
            )
            return F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), *shingle), 2
            ).bitwiseOR(1)

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            hash_shingle,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash (the value sorted right after its lower boundary), or null if it is empty."""
        boundaries = F.sequence(
            F.lit(0), F.lit(HASH_RANGE), F.lit(HASH_RANGE // self.bins)
        )
        successors = let(
            F.sort_array(F.concat(boundaries, hashes)),
            lambda ordered: F.filter(
                ordered, lambda _, index: F.get(ordered, index - 1).bitwiseAND(1) == 0
            ),
        )
        return F.transform(
            successors,
            lambda value: F.when(value.bitwiseAND(1) == 1, F.shiftright(value, 1)),
        )

    def _densified(
        self, minima: Column, non_empty: Column, bin_index: Column
    ) -> Column:
        """Return a bin's minimum hash, falling back to the first non-empty bin in its probe sequence.

        After the unrolled probes, the sequence visits all bins in hash order. Its first hit is found by scanning the
        ``non_empty`` bins, which are few whenever this fallback is reached. A borrowed hash is rehashed with the bin
        index; otherwise one collision between the few hashes of two short texts would repeat across many bins.
        """

        def probe(attempt: int) -> Column:
            return minima[F.hash(bin_index, F.lit(attempt)).bitwiseAND(self.bins - 1)]

        def rank(min_hash: Column) -> Column:
            source_bin = F.shiftright(
                min_hash, HASH_RANGE.bit_length() - self.bins.bit_length() - 1
            )
            return F.struct(
                F.xxhash64(bin_index, source_bin).alias("turn"), min_hash.alias("least")
            )

        borrowed = F.coalesce(
            *map(probe, range(UNROLLED_PROBES)),
            F.array_min(F.transform(non_empty, rank))["least"]
        )
        return F.coalesce(minima[bin_index], F.xxhash64(bin_index, borrowed))

    def _packed(self, minima: Column, non_empty: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack_bin(packed: Column, bin_index: Column) -> Column:
            low_bits = self._densified(minima, non_empty, bin_index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(packed, self.bits).bitwiseOR(low_bits)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_long)),
            lambda start: F.aggregate(
                F.sequence(start, start + (bins_per_long - 1)),
                F.lit(0).cast("long"),
                pack_bin,
            ),
        )


def estimate_jaccard(
    left: Column, right: Column, bits: int = Fingerprinter.bits
) -> Column:
    """Estimate Jaccard similarity, from 0 to 1, from two packed fingerprints with ``bits`` bits per hash."""
    low_bit_mask = -1 if bits == 1 else sum(1 << shift for shift in range(0, 64, bits))

    def count_mismatches(left_packed: Column, right_packed: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(left_packed.bitwiseXOR(right_packed), shift)
            for shift in range(bits)
        )
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )

    mismatches = F.aggregate(
        F.zip_with(left, right, count_mismatches), F.lit(0), lambda a, b: a + b
    )
    estimate = 1 - mismatches / (F.size(left) * (64 // bits) * (1 - 0.5**bits))
    return let(estimate, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0")), ""
        )
    )


def fingerprint_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` of each full, untruncated ``text``, ignoring case and whitespace differences.

    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts all map to the empty
    shingle, so they match each other exactly and match no other text. Rows are processed independently: duplicates
    are preserved and get identical fingerprints, and empty input yields empty output. Other columns pass through
    unchanged, including nulls; an existing ``fingerprint`` column is overwritten.
    """
    require_columns(docs, ["text"])
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(sanitize_text()))
