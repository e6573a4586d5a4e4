"""Parse the ``DESCRIBE`` output of all tables in a warehouse.

``descriptions`` has one row per output line: ``db_name``, ``table_name``, ``line_no``, ``col_name``
and ``data_type``. Each description lists the columns, then an optional partition column section,
then a blank line and the table metadata. Sections are located by aggregating their boundary lines,
which avoids sorting an entire description.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.names import STAGE_FORMATS, stage_name, table_tag
from evenkeel.functions.paths import PARTITION_HEADING
from evenkeel.functions.text import clean_cell, strip
from evenkeel.operators.joins import skew_aware_join, measured
from evenkeel.sources.scratch import materialize

TABLE_KEY = ["db_name", "table_name"]
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _lines(descriptions: DataFrame) -> DataFrame:
    return descriptions.select(
        *TABLE_KEY,
        "line_no",
        clean_cell("col_name").alias("column_name"),
        strip("data_type").alias("data_type"),
    )


def _first_matching_line(lines: DataFrame, condition: Column, alias: str) -> DataFrame:
    return measured(
        lines.filter(condition).groupBy(*TABLE_KEY).agg(F.min("line_no").alias(alias)),
        f"{alias}_lines",
    )


def _columns_before_blank(lines: DataFrame) -> DataFrame:
    lines_with_end = skew_aware_join(
        lines,
        _first_matching_line(lines, F.isnull("column_name"), "end"),
        TABLE_KEY,
        "left",
    )
    is_before_end = F.isnull("end") | (F.col("line_no") < F.col("end"))
    return lines_with_end.filter(
        is_before_end & ~F.col("column_name").startswith("#")
    ).drop("end")


def table_columns(descriptions: DataFrame) -> DataFrame:
    """Return each table's column definition lines; a partition column may appear twice."""
    return _columns_before_blank(_lines(descriptions))


def partition_columns(descriptions: DataFrame) -> DataFrame:
    """Return each partitioned table's partition columns with their ``ordinal`` and ``data_type``."""
    lines = _lines(descriptions)
    headings = _first_matching_line(
        lines, F.col("column_name") == PARTITION_HEADING, "heading"
    )
    lines_after_heading = skew_aware_join(lines, headings, TABLE_KEY).filter(
        F.col("line_no") > F.col("heading")
    )
    ordinal = F.row_number().over(Window.partitionBy(*TABLE_KEY).orderBy("line_no"))
    section = _columns_before_blank(
        materialize(lines_after_heading, "partition_sections")
    )
    return section.select(
        *TABLE_KEY, ordinal.alias("ordinal"), "column_name", "data_type"
    )


def integer_columns(descriptions: DataFrame) -> DataFrame:
    """Return each table's distinct lowercase column names that are declared with an integer type on any line."""
    integer_lines = _lines(descriptions).filter(
        F.lower("data_type").isin(*INTEGER_TYPES)
    )
    return integer_lines.select(
        *TABLE_KEY, F.lower("column_name").alias("column_name")
    ).distinct()


def derive_stage_table_names(descriptions: DataFrame) -> DataFrame:
    """Return each table's tag and stage table names; if ``sharing_tables`` exceeds 1, builds overwrite each other."""
    tagged = measured(descriptions.select(*TABLE_KEY).distinct(), "tables").withColumn(
        "tag", table_tag("table_name")
    )
    tag_counts = tagged.groupBy("db_name", "tag").agg(
        F.count("*").alias("sharing_tables")
    )
    stages = [
        stage_name(template, F.col("tag")).alias(stage)
        for stage, template in STAGE_FORMATS._asdict().items()
    ]
    return skew_aware_join(tagged, tag_counts, ["db_name", "tag"]).select(
        *TABLE_KEY, "tag", *stages, "sharing_tables"
    )
