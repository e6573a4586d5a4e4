"""Expressions for cleaning and parsing manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.keys import named

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def strip(column: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(named(column), F.lit(WHITE_SPACE))


def clean_cell(column: str | Column) -> Column:
    """Strip surrounding whitespace and convert empty strings to null."""
    return F.nullif(strip(column), F.lit(""))


def parse_condition(sql: str) -> Column:
    """Parse a user-supplied SQL condition.

    Without the parentheses, Spark would parse a trailing token, as in ``is_open AND``, as an alias.
    The newline terminates any trailing line comment.
    """
    return F.expr(f"({sql}\n)")


def finite_or_null(column: str | Column) -> Column:
    """Cast a value to double, converting NaN and positive or negative infinity to null."""
    number = named(column).try_cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(column: str | Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for anything else.

    A plain cast would also accept ``40d``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    return F.when(named(column).rlike(_NUMBER_PATTERN), finite_or_null(column))
