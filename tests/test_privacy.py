"""Tests that erasure removes customer data from all stored rows and files. All customer data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tests.support import assert_table_matches_definition
from tierhouse import Feeds
from tierhouse.cli import main
from tierhouse.plans.privacy import (
    erase_customers,
    erasure_report,
    get_erasure_requests,
    store_customer_records,
)


def list_parquet_files(warehouse):
    return set(Path(urlparse(warehouse.location()).path).rglob("*.parquet"))


def test_erasure_is_incremental_and_idempotent(spark, warehouse, awkward_folder):
    feeds = Feeds(spark, awkward_folder)
    requests_df = get_erasure_requests(feeds.read("crm_customer_deletions"))
    store_customer_records(warehouse, feeds)
    erase_customers(warehouse, requests_df.filter("arrival_no % 2 = 0"))
    main(["erase", "--schema", warehouse.schema, "--feeds", awkward_folder])
    files_before_replay = list_parquet_files(warehouse)
    erase_customers(warehouse, requests_df)
    assert list_parquet_files(warehouse) == files_before_replay
    assert_table_matches_definition(
        erasure_report(warehouse, requests_df), awkward_folder, "customer_erasure_run"
    )
