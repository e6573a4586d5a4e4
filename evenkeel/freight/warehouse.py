"""The carrier's table schemas, with access to the tables as files, a catalog database or a stream."""

import math
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from evenkeel.errors import InputError
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import estimated_bytes
from evenkeel.operators.sheets import SHEET_COLUMNS, SHEET_SCHEMA
from evenkeel.plans.sheet import Sheet, read_sheet
from evenkeel.sources.catalog import Database, OutputPlace, PartitionSlice, latest_slice
from evenkeel.sources.parquet import partition_folders
from evenkeel.sources.scratch import intermediate_folder
from evenkeel.streaming.runner import BYTES_PER_BATCH, read_file_stream

DB_NAME = "freight"
SHIPMENTS = "fact_shipment_daily"
CLAIMS = "fact_claim_daily"
LOAD_COLUMN = "load_date"

SHIPMENT_KEYS = (
    "account_no",
    "product_code",
    "origin_depot",
    "dest_depot",
    "service_code",
    "promo_code",
    "status_code",
)
PARTITION_COLUMNS = {
    SHIPMENTS: (LOAD_COLUMN,),
    CLAIMS: ("claim_year", "claim_month", "claim_day"),
}

# Schemas of the tables in the carrier's database.
DATABASE_SCHEMAS = {
    SHIPMENTS: """
        shipment_id bigint, account_no string, product_code string, origin_depot string,
        dest_depot string, service_code string, promo_code string, status_code string,
        courier_id bigint, weight_kg double, charge decimal(12,2), declared_value string,
        booked_at timestamp_ntz, remark string, load_date string""",
    CLAIMS: """
        claim_id bigint, shipment_id bigint, account_no string, courier_id bigint,
        depot_code string, reason_code string, severity int, amount decimal(12,2), filed_on date,
        claim_year int, claim_month int, claim_day int""",
    "dim_account": """
        account_sk bigint, account_no string, account_name string, account_segment string,
        credit_limit decimal(12,2), valid_from date, is_current string""",
    "dim_product": "product_code string, product_name string, product_group string, is_active int",
    "dim_courier": "courier_id bigint, call_sign string, fleet string, home_depot string",
    "dim_depot": "depot_code string, depot_name string, country_code string, is_open int",
    "dim_service": "service_code string, service_name string, transit_days int",
    "dim_code": "code_type string, code_value string, code_label string",
}

# Schemas of the join sheets and catalog exports, which cover all databases in the warehouse.
METADATA_SCHEMAS = {
    "join_spec": SHEET_SCHEMA,
    "catalog_partitions": """
        db_name string, table_name string, partition_path string, created_at timestamp_ntz,
        total_bytes bigint""",
    "catalog_descriptions": """
        db_name string, table_name string, line_no int, col_name string, data_type string,
        col_comment string""",
}
SCHEMAS = DATABASE_SCHEMAS | METADATA_SCHEMAS


@dataclass(frozen=True)
class Warehouse:
    """A directory of the carrier's Parquet tables, read with ``warehouse[table]``."""

    spark: SparkSession
    data_dir: str
    name: str = DB_NAME

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise InputError(f"the warehouse has no table {table}")
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def __contains__(self, table: str) -> bool:
        return table in DATABASE_SCHEMAS

    def latest_slice(self, table: str) -> PartitionSlice:
        """Read a table's latest partition directly from its files, or all rows if it is unpartitioned."""
        return latest_slice(self[table], PARTITION_COLUMNS.get(table, ()))

    def sheets(self) -> DataFrame:
        """Read the rows of all join sheets. A missing column raises an error instead of being filled with nulls."""
        require_columns(
            self.spark.read.parquet(self._path("join_spec")), SHEET_COLUMNS, "join_spec"
        )
        return self["join_spec"]

    def sheet(self, spec_name: str) -> Sheet:
        """Read one of the carrier's join sheets by name."""
        return read_sheet(self.sheets(), self.name, spec_name)

    @contextmanager
    def as_database(
        self, base_table: str, other_tables: Collection[str] = ()
    ) -> Iterator[Database]:
        """Register tables in a temporary catalog database for the duration of the context.

        If the partition columns of ``base_table`` are stored as regular columns in its files, a temporary partitioned
        copy is written. Otherwise it is registered in place, like ``other_tables``.
        """
        partition_columns = PARTITION_COLUMNS.get(base_table, ())
        with OutputPlace.temporary(self.spark, self.name) as temp_output:
            if partition_columns and not self._stored_levels(base_table):
                temp_output.save(self[base_table], base_table, partition_columns)
            for table in DATABASE_SCHEMAS.keys() & {base_table, *other_tables}:
                if table not in temp_output.database:
                    temp_output.database.register(
                        table,
                        self._path(table),
                        SCHEMAS[table],
                        self._stored_levels(table),
                    )
            yield temp_output.database

    def replay(
        self, table: str, columns: Iterable[str], num_batches: int = 3
    ) -> DataFrame:
        """Replay the given columns of a table as a file stream over several micro-batches.

        A table with enough files is streamed in place. Otherwise it is first copied into smaller files.
        """
        df = self[table].select(*columns)
        source_dir = self._path(table)
        if len(df.inputFiles()) < num_batches:
            source_dir = intermediate_folder(self.spark, "arrivals")
            rows_per_file = math.ceil(
                df.count() / (num_batches * self.spark.sparkContext.defaultParallelism)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        # Whole files rarely fill a batch exactly, so set the size limit slightly above an even split.
        batch_bytes = estimated_bytes(
            self.spark.read.schema(df.schema).parquet(source_dir)
        ) / (num_batches - 0.5)
        return read_file_stream(
            self.spark,
            source_dir,
            df.schema,
            min(math.ceil(batch_bytes), BYTES_PER_BATCH),
        )

    def _stored_levels(self, table: str) -> tuple[str, ...]:
        partition_columns = PARTITION_COLUMNS.get(table, ())
        return (
            partition_columns
            if partition_columns
            and partition_folders(self.spark, self._path(table), partition_columns[0])
            else ()
        )

    def _path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"
