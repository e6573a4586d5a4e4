"""Compute the build order of sheets that depend on each other's final tables.

Many sheets can write the same final table and many can reference it, so sheets are never joined to
each other. Each edge links a sheet to a table it references, and each table's writers are aggregated
into one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.names import FINAL_PREFIX, STAGE_FORMATS, stage_name, table_tag
from evenkeel.operators.columns import total
from evenkeel.operators.joins import skew_aware_join, measured
from evenkeel.operators.sheets import SHEET_KEY, clean_sheets, sheet_bases
from evenkeel.sources.parquet import replace_table
from evenkeel.sources.scratch import intermediate_folder

_EDGE_COLUMNS = [*SHEET_KEY, "final_table", "join_table"]
_TABLE_KEY = ["db_name", "join_table"]


def compute_build_waves(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet with its ``final_table``, dependency count (``needs``) and build ``wave``.

    Sheets in wave 0 have no dependencies; every other sheet comes one wave after its latest dependency.
    The wave is null for a sheet in a dependency cycle or downstream of one.

    Runs one iteration per wave. Each retains and materializes only the edges to tables written by another
    sheet that still has edges. A sheet's wave is the last iteration in which it had an edge. Iteration
    stops when no edges remain, or when none is removed, meaning the rest are blocked by a cycle.
    """
    spark = sheets.sparkSession
    final_table = stage_name(STAGE_FORMATS.final_table, table_tag("sheet_base"))
    writers = measured(
        sheet_bases(sheets).select(*SHEET_KEY, final_table.alias("final_table")),
        "writers",
    )
    references = clean_sheets(sheets).filter(
        F.col("join_table").startswith(FINAL_PREFIX)
    )
    edges = skew_aware_join(
        references.select(*SHEET_KEY, "join_table").distinct(), writers, SHEET_KEY
    )

    folder = intermediate_folder(spark, "build_order")
    iteration, previous_count = 1, None
    edges, edge_count = _materialize_edges(
        _with_dependency_counts(edges, writers), f"{folder}/pass_no={iteration}"
    )
    schema = edges.withColumn("pass_no", F.lit(iteration)).schema
    while edge_count not in (0, previous_count):
        iteration = iteration + 1
        previous_count = edge_count
        edges, edge_count = _materialize_edges(
            _unresolved_edges(edges), f"{folder}/pass_no={iteration}"
        )

    last_blocked_iteration = F.coalesce(F.max("pass_no"), F.lit(0))
    return (
        writers.unionByName(
            spark.read.schema(schema).parquet(folder), allowMissingColumns=True
        )
        .groupBy(*SHEET_KEY, "final_table")
        .agg(
            total("needs").alias("needs"),
            F.when(last_blocked_iteration < iteration, last_blocked_iteration).alias(
                "wave"
            ),
        )
    )


def _with_dependency_counts(edges: DataFrame, writers: DataFrame) -> DataFrame:
    """Return the edges to tables written by other sheets, with the number of those sheets as ``needs``."""
    writer_counts = writers.groupBy(
        "db_name", F.col("final_table").alias("join_table")
    ).count()
    num_deps = F.col("count") - F.col("final_table").eqNullSafe(
        F.col("join_table")
    ).cast("int")
    return (
        skew_aware_join(edges, writer_counts, _TABLE_KEY)
        .select(*_EDGE_COLUMNS, num_deps.alias("needs"))
        .filter("needs > 0")
    )


def _unresolved_edges(edges: DataFrame) -> DataFrame:
    """Return the edges to tables written by another sheet that still has unresolved dependencies."""
    pending_tables = edges.groupBy(
        "db_name", F.col("final_table").alias("join_table")
    ).agg(
        F.min("spec_name").alias("first_writer"),
        F.max("spec_name").alias("last_writer"),
    )
    unresolved = skew_aware_join(edges, pending_tables, _TABLE_KEY).filter(
        "spec_name <> first_writer OR spec_name <> last_writer"
    )
    return unresolved.select(*_EDGE_COLUMNS)


def _materialize_edges(edges: DataFrame, path: str) -> tuple[DataFrame, int]:
    materialized = replace_table(edges, path)
    return materialized, materialized.count()
