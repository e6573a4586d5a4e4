"""Aggregate a base table by attributes looked up from dimension tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from evenkeel.functions.keys import named, quote
from evenkeel.operators.lookups import Lookup, TableProvider, apply_lookups

# Maximum labels per attribute to inline in a query. Attributes with more are grouped by their string values.
MAX_LABELS = 256


def aggregate_by_lookups(
    base: DataFrame,
    lookups: Sequence[Lookup],
    tables: TableProvider,
    keep: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Group by the lookups' output columns and compute ``measures`` over the base columns in ``keep``.

    An exact distinct count shuffles one row per counted value, and each row carries its grouping keys.
    Low-cardinality string attributes are therefore dictionary-encoded during the aggregation.
    """
    # Load each table once so that the labels and the lookups come from the same files.
    tables = {lookup.table: tables[lookup.table] for lookup in lookups}
    encode_exprs, decode_exprs = {}, {}
    for lookup in lookups:
        for name, column in lookup.selected.items():
            if (
                labels := _low_cardinality_labels(lookup.matchable_rows(tables), column)
            ) is not None:
                encode_exprs[name] = F.array_position(labels, named(name)).cast("int")
                # Spark treats a plain element_at as non-nullable, even when its index is null.
                decode_exprs[name] = F.try_element_at(labels, named(name))
    attributes = [quote(name) for lookup in lookups for name in lookup.added_columns]
    wide_df = apply_lookups(base, lookups, tables, keep)
    return (
        wide_df.withColumns(encode_exprs)
        .groupBy(*attributes)
        .agg(*measures)
        .withColumns(decode_exprs)
    )


def _low_cardinality_labels(df: DataFrame, column: str) -> Column | None:
    """Return a string column's distinct non-null values as an array if there are 1 to ``MAX_LABELS``, else None."""
    values = df.select(named(column).alias("label")).dropna()
    if values.schema["label"].dataType != StringType():
        return None
    # Collect as binary so that labels with invalid UTF-8 round-trip unchanged.
    label_rows = (
        values.distinct().select(F.col("label").cast("binary")).take(MAX_LABELS + 1)
    )
    if not 0 < len(label_rows) <= MAX_LABELS:
        return None
    return F.array(*(F.lit(row.label).cast("string") for row in sorted(label_rows)))
