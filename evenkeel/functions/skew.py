"""Quartile-based skew detection for rows with the columns ``p25``, ``p50``, ``p75`` and ``max``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.keys import quote

SKEW_THRESHOLD = 0.5

# Maps each quartile column of a profile to its percentile.
QUARTILES = {"p25": 25, "p50": 50, "p75": 75}


def percentile_rank(count_column: str, percent: int) -> Column:
    """Compute ``ceil(percent / 100 * count)`` with integer arithmetic, so it is exact for any count."""
    return F.expr(f"({quote(count_column)} * {percent:d} + 99) div 100")


def quartile_skewness() -> Column:
    """Return Bowley's skewness (-1 to 1), or null if the interquartile range is zero."""
    p25, p50, p75 = map(F.col, QUARTILES)
    return F.try_divide(p75 + p25 - 2 * p50, p75 - p25)


def is_skewed(threshold: float | Column = SKEW_THRESHOLD) -> Column:
    """Return whether absolute skewness exceeds the threshold, or the IQR is zero and the max exceeds the median."""
    exceeds_threshold = F.abs(quartile_skewness()) > threshold
    has_zero_iqr_with_tail = (F.col("p75") == F.col("p25")) & (
        F.col("max") > F.col("p50")
    )
    return F.coalesce(exceeds_threshold | has_zero_iqr_with_tail, F.lit(False))
