"""Expressions for normalizing, combining and hashing keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel for null lookup keys, and the composite key's column name and separator.
MISSING = "MISSING"
COMPOSITE_KEY = "concated"
KEY_SEPARATOR = "_"


def quote(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(column: str | Column) -> Column:
    """Return the column with this exact name. A Column is returned unchanged."""
    return F.col(quote(column)) if isinstance(column, str) else column


def key_text(column: str | Column) -> Column:
    """Cast a join key to the string that lookups compare, replacing null with ``MISSING``.

    Casting before coalescing avoids an ANSI cast error on nulls in numeric keys.
    """
    return F.coalesce(named(column).cast("string"), F.lit(MISSING))


def composite_key(columns: Sequence[str | Column]) -> Column:
    """Concatenate key columns into a readable label.

    ``('a_b', 'c')`` and ``('a', 'b_c')`` produce the same label, so it is not safe to use as a join key.
    """
    return F.concat_ws(KEY_SEPARATOR, *map(key_text, columns))


def hash_code(column: str | Column) -> Column:
    """Return the absolute Murmur3 hash (0 to 2^31) of a value in its original type. Null hashes to 42.

    The hash is cast to long first because ``abs`` would overflow on the minimum 32-bit integer.
    """
    return F.abs(F.hash(named(column)).cast("long"))


def spelling(column: str | Column) -> Column:
    """Normalize a key by trimming surrounding spaces and converting it to uppercase."""
    return F.upper(F.trim(named(column)))
