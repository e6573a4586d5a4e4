"""Encode key values as integers, using either cheap hash codes or exact dense ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.keys import hash_code, quote
from evenkeel.operators.columns import require_columns
from evenkeel.operators.frequency import value_counts
from evenkeel.operators.lookups import Lookup, apply_lookups
from evenkeel.operators.ordering import with_positions
from evenkeel.sources.parquet import read_table
from evenkeel.sources.scratch import intermediate_folder

# Suffix appended to a key column's name to form the encoded column's name.
CODE_SUFFIX = "_rank"


def hash_encode(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return a unique ``row_id``, the ``keep`` columns and the hash code of each key column.

    Row IDs are unique within one result, but must not be used as a join key across runs.
    """
    require_columns(df, columns)
    return df.select(
        F.monotonically_increasing_id().alias("row_id"),
        *map(quote, keep),
        *(hash_code(column).alias(column + CODE_SUFFIX) for column in columns),
    )


def rank_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their ``row_count`` and lexicographic ``position``."""
    return with_positions(value_counts(df, columns), "column_no", "key_value")


def rank_encode(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and each key column's dense rank, ordered by code point with nulls first.

    Only distinct values are sorted. Each column's dictionary is written to its own partition, so
    small dictionaries are broadcast and only high-cardinality columns require shuffling the rows.
    """
    spark = df.sparkSession
    dictionary = rank_dictionary(df, columns).select(
        "column_no", "key_value", "position"
    )
    folder = intermediate_folder(spark, "dictionaries")
    dictionary.write.parquet(folder, partitionBy="column_no")

    schema = dictionary.drop("column_no").schema
    tables = {
        column: read_table(spark, f"{folder}/column_no={index}", schema)
        for index, column in enumerate(columns)
    }
    code_names = {column: column + CODE_SUFFIX for column in columns}
    lookups = [
        Lookup(
            column,
            column,
            "key_value",
            {code_names[column]: "position"},
            null_safe=True,
        )
        for column in columns
    ]
    # Run broadcast lookups first: ranks are smaller than the strings they replace, so less data is shuffled.
    lookups.sort(key=lambda lookup: not lookup.is_small(tables))
    return apply_lookups(df, lookups, tables, keep).select(
        *map(quote, [*keep, *code_names.values()])
    )
