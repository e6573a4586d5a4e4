"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def stored_size(column: str = "text") -> Column:
    """Return a text's size in a training file: its UTF-8 byte length (0 for null) plus one separator byte."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element of every array function that references it.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
