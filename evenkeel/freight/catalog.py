"""Catalog reports: partition columns, partition paths, latest partitions and stage table names."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.freight import sql_parts as sql
from evenkeel.freight.warehouse import CLAIMS, PARTITION_COLUMNS, Warehouse
from evenkeel.operators import descriptions, partitions
from evenkeel.sources.scratch import materialize


def discover_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table's partition columns and their types from its ``DESCRIBE`` output."""
    return descriptions.partition_columns(
        Warehouse(spark, data_dir)["catalog_descriptions"]
    )


PARTITION_COLUMNS_SQL = f"""
WITH lines AS (
    SELECT db_name, table_name, line_no, coalesce({sql.strip_whitespace("col_name")}, '') AS column_name,
           {sql.strip_whitespace("data_type")} AS data_type
    FROM catalog_descriptions
), below AS (
    SELECT * FROM lines
    QUALIFY line_no > min(line_no) FILTER (column_name = '# Partition Information')
                      OVER (PARTITION BY db_name, table_name)
), section AS (
    SELECT * FROM below
    QUALIFY NOT bool_or(column_name = '') OVER (PARTITION BY db_name, table_name ORDER BY line_no)
)
SELECT db_name, table_name,
       row_number() OVER (PARTITION BY db_name, table_name ORDER BY line_no)::INT AS ordinal,
       column_name, data_type
FROM section WHERE NOT starts_with(column_name, '#')
"""


def parse_partition_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each partition path in the catalog into column names and decoded values."""
    return partitions.parse_partition_values(
        Warehouse(spark, data_dir)["catalog_partitions"]
    )


_PATH_LEVELS = """(
    SELECT *, CASE WHEN stored <> '__HIVE_DEFAULT_PARTITION__' THEN coalesce(array_to_string(list_transform(
               regexp_extract_all(stored, '(?s)%[0-7][0-9A-Fa-f]|.'),
               lambda piece: CASE WHEN length(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END
           ), ''), '') END AS partition_value
    FROM (SELECT *, split_part(level, '=', 1) AS column_name,
                 CASE WHEN contains(level, '=') THEN level[strpos(level, '=') + 1:] END AS stored
          FROM (SELECT db_name, table_name, partition_path, unnest(string_split(partition_path, '/')) AS level,
                       generate_subscripts(string_split(partition_path, '/'), 1)::INT AS ordinal
                FROM catalog_partitions)))"""

PARTITION_VALUES_SQL = f"""
SELECT db_name, table_name, partition_path, ordinal, column_name, partition_value FROM {_PATH_LEVELS}
"""


def build_latest_partition_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's lexicographically last partition path and the filter that selects it."""
    return partitions.latest_partition_by_text(
        Warehouse(spark, data_dir)["catalog_partitions"]
    )


LATEST_BY_TEXT_SQL = f"""
WITH paths AS (
    SELECT db_name, table_name, partition_path,
           string_agg(column_name || ' = ''' || coalesce(stored, '') || '''', ' AND ' ORDER BY ordinal) AS condition
    FROM {_PATH_LEVELS} GROUP BY ALL
)
SELECT db_name, table_name, count(*) AS partition_count, max(partition_path) AS latest_path,
       arg_max(condition, partition_path) AS partition_filter
FROM paths GROUP BY ALL
"""


def latest_partition_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's latest partition using the declared column types, and flag where lexicographic order differs."""
    warehouse = Warehouse(spark, data_dir)
    return partitions.latest_partition_by_type(
        warehouse["catalog_partitions"], warehouse["catalog_descriptions"]
    )


LATEST_BY_TYPE_SQL = f"""
WITH levels AS (
    SELECT *, EXISTS (
        SELECT 1 FROM catalog_descriptions d
        WHERE (d.db_name, d.table_name) = (l.db_name, l.table_name)
          AND lower({sql.strip_whitespace("d.col_name")}) = lower(l.column_name)
          AND lower({sql.strip_whitespace("d.data_type")}) IN ('tinyint', 'smallint', 'int', 'bigint')) AS is_number
    FROM {_PATH_LEVELS} l
), paths AS (
    SELECT db_name, table_name, partition_path,
           bool_and(partition_value IS NOT NULL
                    AND (NOT is_number OR regexp_full_match(stored, '-?[0-9]{{1,18}}'))) AS usable,
           list((NOT is_number, CASE WHEN is_number THEN try_cast(stored AS BIGINT) ELSE 0 END,
                 CASE WHEN is_number THEN '' ELSE partition_value END) ORDER BY ordinal) AS position
    FROM levels GROUP BY ALL
), tables AS (
    SELECT db_name, table_name, max(partition_path) AS last_text, count(*) FILTER (NOT usable) AS skipped,
           first(partition_path ORDER BY position DESC, partition_path DESC) FILTER (usable) AS latest_path
    FROM paths GROUP BY ALL
)
SELECT db_name, table_name, latest_path, skipped, latest_path IS DISTINCT FROM last_text AS text_order_differs
FROM tables
"""


def read_latest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected columns from the latest daily claims partition listed in the catalog."""
    columns = [
        "claim_id",
        "shipment_id",
        "account_no",
        "reason_code",
        *PARTITION_COLUMNS[CLAIMS],
    ]
    with Warehouse(spark, data_dir).as_database(CLAIMS) as database:
        return materialize(database.read_latest(CLAIMS, columns), "latest_claims")


LATEST_CLAIMS_SQL = f"""
SELECT claim_id, shipment_id, account_no, reason_code, claim_year, claim_month, claim_day
FROM {sql.LATEST_CLAIMS}
"""


def list_stage_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's tag and stage table names, with the number of tables in its database that share them."""
    return descriptions.derive_stage_table_names(
        Warehouse(spark, data_dir)["catalog_descriptions"]
    )


STAGE_TABLE_NAMES_SQL = f"""
SELECT *, 'vw_' || tag || '_group_by' AS group_table, 'final_join_' || tag AS keyed_table,
       'final_opti_' || tag AS final_table, count(*) OVER (PARTITION BY db_name, tag) AS sharing_tables
FROM (SELECT DISTINCT db_name, table_name, {sql.tag("table_name")} AS tag FROM catalog_descriptions)
"""
