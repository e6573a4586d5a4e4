"""Test deterministic freight jobs against their reference SQL."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from evenkeel.errors import NoPartitionError
from evenkeel.freight import (
    catalog,
    keys,
    lookups,
    sheets,
)
from tests.support import connect_duckdb


def job_name(job):
    return job.__name__


def test_read_latest_claims_raises_on_empty_table(spark, empty_dir):
    with pytest.raises(NoPartitionError, match="fact_claim_daily"):
        catalog.read_latest_claims(spark, empty_dir)


@pytest.fixture(scope="module")
def grown_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case warehouse, adding 20,000 synthetic rows each to shipments, accounts, products and couriers."""
    target_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("grown"), dirs_exist_ok=True
    )
    columns_by_table = {
        "fact_shipment_daily": "n AS shipment_id, sha256(n::VARCHAR) AS remark, '2020-01-01' AS load_date",
        "dim_account": "n AS account_sk, md5(n::VARCHAR) AS account_no, 'Y' AS is_current",
        "dim_product": "md5(n::VARCHAR) AS product_code, 1 AS is_active",
        "dim_courier": "n AS courier_id, md5(n::VARCHAR) AS call_sign",
    }
    for table, columns in columns_by_table.items():
        query = f"SELECT * FROM {table} UNION ALL BY NAME SELECT {columns} FROM range(100000, 120000) numbers(n)"
        connect_duckdb(awkward_dir).execute(
            f"COPY ({query}) TO '{target_dir}/{table}.parquet'"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def busy_dir(grown_dir, tmp_path_factory):
    """Copy the ``grown_dir`` warehouse, adding 50 copies of each edge-case shipment with synthetic IDs."""
    target_dir = shutil.copytree(
        grown_dir, tmp_path_factory.mktemp("busy"), dirs_exist_ok=True
    )
    query = """
        SELECT * FROM fact_shipment_daily UNION ALL
        SELECT s.* REPLACE ((hash(shipment_id, n) >> 1)::BIGINT AS shipment_id)
        FROM fact_shipment_daily s, range(50) numbers(n) WHERE load_date <> '2020-01-01'"""
    connect_duckdb(grown_dir).execute(
        f"COPY ({query}) TO '{target_dir}/fact_shipment_daily.parquet'"
    )
    return str(target_dir)
