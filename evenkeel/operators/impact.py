"""Find the sheets affected by a table change, directly or transitively through other sheets' final tables."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.names import STAGE_FORMATS, stage_name, table_tag
from evenkeel.operators.joins import skew_aware_join, measured, semi_join_keys
from evenkeel.operators.sheets import SHEET_KEY, clean_sheets, sheet_bases
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.scratch import intermediate_folder, materialize

_READ_TABLE_KEY = ["db_name", "read_table"]
_TABLE_PAIR_KEY = ["db_name", "table_name", "read_table"]


def analyze_change_impact(sheets: DataFrame) -> DataFrame:
    """Return every downstream ``spec_name`` and its shortest ``distance`` for each ``table_name`` a sheet reads.

    Every sheet, valid or not, reads the tables it references and writes the final table of its first row's base table.
    Many sheets can write the same table, so the search traverses tables only and joins the sheets in at the end.
    """
    written_table = stage_name(
        STAGE_FORMATS.final_table, table_tag("sheet_base")
    ).alias("written_table")
    writers = measured(sheet_bases(sheets).select(*SHEET_KEY, written_table), "writers")
    references = clean_sheets(sheets).select(
        *SHEET_KEY, F.explode(F.array("base_table", "join_table")).alias("read_table")
    )
    reads = materialize(
        skew_aware_join(references.dropna().distinct(), writers, SHEET_KEY), "reads"
    )
    return (
        skew_aware_join(reads, _reachable_tables(reads), _READ_TABLE_KEY)
        .groupBy("db_name", "table_name", "spec_name")
        .agg((F.min("steps") + 1).alias("distance"))
    )


def _reachable_tables(reads: DataFrame) -> DataFrame:
    """Pair each ``table_name`` with itself and every downstream ``read_table``, with the minimum number of ``steps``.

    The breadth-first search expands only the frontier and writes only unvisited pairs, so it terminates despite cycles.
    """
    spark = reads.sparkSession
    tables = reads.select(*_READ_TABLE_KEY).distinct()
    edges = semi_join_keys(
        reads.select(*_READ_TABLE_KEY, "written_table").distinct(),
        tables.toDF("db_name", "written_table"),
    )
    edges = materialize(edges, "table_edges")
    folder = intermediate_folder(spark, "reachable_tables")
    frontier = tables.select(
        "db_name", F.col("read_table").alias("table_name"), "read_table"
    )
    schema = frontier.withColumn("steps", F.lit(0)).schema
    for depth in count():
        frontier = replace_table(frontier, f"{folder}/steps={depth}")
        visited = spark.read.schema(schema).parquet(folder)
        if frontier.isEmpty():
            return visited
        successors = (
            skew_aware_join(frontier, edges, _READ_TABLE_KEY)
            .select("db_name", "table_name", "written_table")
            .toDF(*_TABLE_PAIR_KEY)
        )
        frontier = successors.distinct().join(visited, _TABLE_PAIR_KEY, "left_anti")
