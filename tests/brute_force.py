"""Brute-force reference implementations used to verify the library's results."""

import math
import struct
from bisect import bisect_left, bisect_right
from functools import cache

_UINT32_MASK = 2**32 - 1


def _rotate_left(value, bits):
    return (value << bits | value >> (32 - bits)) & _UINT32_MASK


@cache
def code(text):
    """Return the absolute 32-bit MurmurHash3 of a string, mixing each tail byte as a separate sign-extended block."""
    if text is None:
        return 42
    data = text.encode()
    state = 42
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= (
            _rotate_left(block * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593
            & _UINT32_MASK
        )
        state = (_rotate_left(state, 13) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & _UINT32_MASK
    return min(state, 2**32 - state)


def quartiles(values):
    sorted_values = sorted(values)
    return [
        sorted_values[math.ceil(quantile * len(sorted_values)) - 1]
        for quantile in (0.25, 0.5, 0.75)
    ]


def assert_near_quartiles(row, codes, rank_tolerance):
    """Assert that the row's quartiles occur in ``codes`` within ``rank_tolerance`` and match its skew metrics."""
    sorted_codes = sorted(codes)
    for quantile, actual in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        min_rank = bisect_left(sorted_codes, actual) + 1
        max_rank = bisect_right(sorted_codes, actual)
        assert min_rank <= max_rank, f"{actual} doesn't occur"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_codes)
            <= max_rank + rank_tolerance
        ), f"{actual} is too far from {quantile}"
    asymmetry = row.p75 + row.p25 - 2 * row.p50
    iqr = row.p75 - row.p25
    assert row.iqr_skewness == (asymmetry / iqr if iqr else None)
    assert row.is_skewed == (
        abs(asymmetry) > iqr / 2 or (not iqr and row["max"] > row.p50)
    )


def apply_lookups(rows, lookups, tables):
    """Apply lookups as nested-loop joins over lists of dicts. A lookup's filter must name a boolean column."""

    def get_join_key(row, column, lookup):
        value = row.get(column)
        return (
            str(value) if value is not None else None if lookup.null_safe else "MISSING"
        )

    for lookup in lookups:
        dimension, matched_indices, result = tables[lookup.table], set(), []
        projected_rows = [
            {name: row[column] for name, column in lookup.selected.items()}
            for row in dimension
        ]
        for row in rows:
            matches = [
                index
                for index, dimension_row in enumerate(dimension)
                if get_join_key(row, lookup.source, lookup)
                == get_join_key(dimension_row, lookup.target, lookup)
                and (not lookup.where or dimension_row[lookup.where])
            ]
            matched_indices.update(matches)
            result += [row | projected_rows[index] for index in matches]
            if not matches and lookup.how in ("left", "full"):
                result.append(row)
        if lookup.how in ("right", "full"):
            result += [
                projected
                for index, projected in enumerate(projected_rows)
                if index not in matched_indices
            ]
        rows = result
    return rows
