"""Expressions for parsing slash-separated partition paths such as ``yr=2025/feed=edi%3Av2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.functions.keys import named

# The catalog's marker for a null partition value, and the partition section header in a table description.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_HEADING = "# Partition Information"


def path_levels(path: str | Column) -> Column:
    """Split a partition path into an array of ``name=value`` levels."""
    return F.split(named(path), "/")


def level_name(level: Column) -> Column:
    """Return the partition column name before the first ``=``, or the whole level if there is no ``=``."""
    return F.substring_index(level, "=", 1)


def stored_value(level: Column) -> Column:
    """Return the raw, escaped value after the first ``=``, or null if there is no ``=``."""
    return F.when(level.contains("="), F.substr(level, F.instr(level, "=") + 1))


def unescape_partition_value(raw_value: Column) -> Column:
    """Decode the escapes ``%00`` to ``%7F`` in a raw partition value, in a single pass."""
    # url_decode rejects a bare '%' and decodes '+' as a space, so escape both first.
    percent_escaped = F.regexp_replace(raw_value, "%(?![0-7][0-9A-Fa-f])", "%25")
    decoded = F.url_decode(F.replace(percent_escaped, F.lit("+"), F.lit("%2B")))
    return F.when(raw_value.contains("%"), decoded).otherwise(raw_value)


def level_value(level: Column) -> Column:
    """Return a level's unescaped value, or null for the null partition or a level without ``=``."""
    raw_value = stored_value(level)
    return F.when(raw_value != NULL_PARTITION, unescape_partition_value(raw_value))


def path_filter(path: str | Column) -> Column:
    """A path as the text ``yr = '2025' AND mon = '9'``, with the values as they are stored."""

    def to_predicate(level: Column) -> Column:
        value = F.coalesce(stored_value(level), F.lit(""))
        return F.concat(level_name(level), F.lit(" = '"), value, F.lit("'"))

    return F.array_join(F.transform(path_levels(path), to_predicate), " AND ")
