"""Build a histogram using a profile's five-number summary (minimum, quartiles, maximum) as bin edges."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import hash_code, quote, to_sql_literal
from evenkeel.operators.columns import require_columns
from evenkeel.operators.profile import FIVE_NUMBER_COLUMNS


def quartile_histogram(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Count the hash codes in each profiled column's four bins in a single pass.

    Each bin includes its lower edge, and the last also includes its upper edge. A bin with a null edge
    has a null ``row_count``. Empty input produces an empty result.
    """
    require_columns(profile, ["column_name", *FIVE_NUMBER_COLUMNS], "the profile")
    # Limit the rows collected: a valid profile has at most one row per input column.
    profile_rows = profile.select("column_name", *FIVE_NUMBER_COLUMNS).take(
        len(df.columns) + 1
    )
    columns = [row.column_name for row in profile_rows]
    if None in columns:
        raise InputError("the profile has a row without a column_name")
    require_columns(df, columns)

    hash_codes = df.select(*(hash_code(column).alias(column) for column in columns))
    bins = [
        _bin_struct(column, bin_number, lower, upper)
        for column, *edges in profile_rows
        for bin_number, (lower, upper) in enumerate(pairwise(edges), start=1)
    ]
    bin_counts = hash_codes.agg(F.array(*bins).alias("bins"), F.count("*").alias("n"))
    return bin_counts.filter(F.col("n") > 0).select(F.inline("bins"), "n")


def _bin_struct(
    column: str, bin_number: int, lower: int | None, upper: int | None
) -> Column:
    lower_sql, upper_sql = (
        "NULL" if edge is None else f"{edge:d}" for edge in (lower, upper)
    )
    upper_op = "<=" if bin_number == len(FIVE_NUMBER_COLUMNS) - 1 else "<"
    count_sql = f"count_if({quote(column)} >= {lower_sql} AND {quote(column)} {upper_op} {upper_sql})"
    return F.expr(f"""struct(
        {to_sql_literal(column)} AS column_name,
        {bin_number} AS bin,
        bigint({lower_sql}) AS lower_edge,
        bigint({upper_sql}) AS upper_edge,
        bigint({"NULL" if None in (lower, upper) else count_sql}) AS row_count)""")
