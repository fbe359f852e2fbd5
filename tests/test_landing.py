"""Tests for file ingestion and export. All customer data and malformed records are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.awkward_feeds import generate_edge_case_feeds, write_feeds
from tests.stops import stopping_before
from tests.support import assert_table_matches_definition, assert_same_rows
from tierhouse import Feeds, Table
from tierhouse.plans.medallion.bronze import (
    bronze_products_parquet,
    ingest_customers,
    ingest_orders,
    ingest_products,
    order_file_report,
)
from tierhouse.plans.medallion.export import (
    CUSTOMER_FILES,
    export_sources,
    publish_export,
    read_export,
)
from tierhouse.plans.medallion.job import run_medallion

HEADER = "city,customer_id,customer_name"
VALID_CUSTOMERS = {
    "Elmby,1,Ada Lund": (1, "Ada Lund", "Elmby"),
    '" Oak, port ",2,"Jo ""Q"" \\"': (2, 'Jo "Q" \\', " Oak, port "),
    " Åhus ,-3,\tΖωή 😀 ": (-3, "\tΖωή 😀 ", " Åhus "),
    '"","4",': (4, None, None),
    "#1 Bay,5,null": (5, "null", "#1 Bay"),
    ",,": (None, None, None),
}
MALFORMED_CUSTOMERS = [
    "Elmby,6",
    "Elmby,7,Ada,",
    "Elmby,x,Ada",
    "Elmby,8.0,Ada",
    "Elmby,9223372036854775808,Ada",
]
VALID_ORDERS = {
    '{"order_id": 1, "customer_id": 57.0, "order_date": "2026-01-02T01:00:00+02:00", "items": []}': (
        (1, 57, datetime(2026, 1, 1, 23), [])
    ),
    '{"items": [null, {"quantity": 2, "product_id": " a"}, {}], "gift": {"to": [1]}, "order_id": 2}': (
        (2, None, None, [None, (" a", 2), (None, None)])
    ),
    '{"customer_id": 9007199254740993.0, "order_date": "pending", "items": null}': (
        None,
        2**53 + 1,
        None,
        None,
    ),
    "{}": (None, None, None, None),
}
MALFORMED_ORDERS = [
    '{"order_id": 3, "items": [{"product_id": "a"}',
    '{"product_id": "a", "quantity": 1}]}',
    '{"order_id": 3} {"order_id": 4}',
    '{"order_id": 3}, {"order_id": 4}',
    '{"order_id":2}],"x":[',
    '{"order_id":1}],"complete":true} junk',
    '{"order_id":1},"x"]',
    '[{"order_id": 3}]',
    "null",
    "Bad gateway",
    "{'order_id': 3}",
    '{"order_id": "3"}',
    '{"order_id": 3.5}',
    '{"customer_id": "57"}',
    '{"customer_id": 57.5}',
    '{"order_date": 20260102}',
    '{"items": "none"}',
    '{"items": [1]}',
    '{"items": [{"product_id": 7}]}',
    '{"items": [{"quantity": "2"}]}',
]


def write_lines(path, *lines, ending="\n"):
    path.write_bytes("".join(line + ending for line in lines).encode())


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_every_csv_line_is_ingested_rejected_or_skipped(warehouse, tmp_path, ending):
    write_lines(
        tmp_path / "day1.csv",
        HEADER,
        *VALID_CUSTOMERS,
        "",
        HEADER,
        *MALFORMED_CUSTOMERS,
        ending=ending,
    )
    ingest_customers(warehouse, str(tmp_path)).awaitTermination()
    bronze_df = warehouse.read(Table.BRONZE_CUSTOMERS)
    rejected_df = warehouse.read(Table.REJECTED_CUSTOMER_RECORDS)
    assert_same_rows(
        bronze_df.select("customer_id", "customer_name", "city"),
        VALID_CUSTOMERS.values(),
    )
    expected_rejected = [(line, "day1.csv") for line in MALFORMED_CUSTOMERS]
    assert_same_rows(
        rejected_df.select("rejected_line", "source_file"), expected_rejected
    )
    assert bronze_df.first().source_file_path.endswith(str(tmp_path / "day1.csv"))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_each_csv_file_is_parsed_with_its_own_header(warehouse, tmp_path, ending):
    write_lines(tmp_path / "day1.csv", HEADER, "Elmby,1,Ada", ending=ending)
    ingest_customers(warehouse, str(tmp_path)).awaitTermination()
    initial_files = set(warehouse.read(Table.BRONZE_CUSTOMERS).inputFiles())
    new_csv_files = {
        "day 2.csv": [
            "customer_name,customer_id,city",
            '"Ben\nLund",2, Oakport',
            "Ben,x,Oakport",
            ",,",
        ],
        "day3.csv": [
            '\ufeffCustomer ID,"city",enrolled_on',
            "3,Ashford,2025-05-01",
            "4,Ashford,soon",
            "5,Ashford",
        ],
        "day4.csv": [HEADER, "Elmby,6,Cy"],
        "day5.csv": ["customer_id,city,city", "7,a,b"],
    }
    for name, lines in new_csv_files.items():
        write_lines(tmp_path / name, *lines, ending=ending)
    ingest_customers(warehouse, str(tmp_path)).awaitTermination()

    bronze_df = warehouse.read(Table.BRONZE_CUSTOMERS)
    assert initial_files < set(bronze_df.inputFiles())
    assert_same_rows(
        bronze_df.selectExpr(
            "customer_id", "customer_name", "city", "string(enrolled_on)"
        ),
        [
            (1, "Ada", "Elmby", None),
            (2, "Ben\nLund", " Oakport", None),
            (3, None, "Ashford", "2025-05-01"),
            (6, "Cy", "Elmby", None),
            (None, None, None, None),
        ],
    )
    rejected_lines = {
        row.rejected_line.strip()
        for row in warehouse.read(Table.REJECTED_CUSTOMER_RECORDS).collect()
    }
    assert rejected_lines == {"Ben,x,Oakport", "4,Ashford,soon", "5,Ashford", "7,a,b"}


@pytest.mark.parametrize("subfolder", ["", "source_file=day1"])
def test_rejects_file_name_that_would_cause_duplicate_ingestion(
    warehouse, tmp_path, subfolder
):
    (tmp_path / subfolder).mkdir(exist_ok=True)
    write_lines(tmp_path / subfolder / "day1 [copy].json", "{}")
    with pytest.raises(ValueError, match="Rename"):
        ingest_orders(warehouse, str(tmp_path))


def test_every_json_line_is_ingested_rejected_or_skipped(warehouse, tmp_path):
    write_lines(tmp_path / "day1.json", *VALID_ORDERS, "", "  ", *MALFORMED_ORDERS)
    ingest_orders(warehouse, str(tmp_path)).awaitTermination()
    bronze_df = warehouse.read(Table.BRONZE_ORDERS)
    rejected_df = warehouse.read(Table.REJECTED_ORDER_RECORDS)
    assert_same_rows(
        rejected_df.select("rejected_line"), [(line,) for line in MALFORMED_ORDERS]
    )
    assert_same_rows(
        bronze_df.select("order_id", "customer_id", "order_date", "items"),
        VALID_ORDERS.values(),
    )
    expected_report = [
        (
            "day1.json",
            len(VALID_ORDERS),
            len(MALFORMED_ORDERS),
            3,
            datetime(2026, 1, 1, 23),
        )
    ]
    assert_same_rows(order_file_report(warehouse), expected_report)


@pytest.mark.parametrize("write", [1, 2])
def test_restart_ingests_each_file_exactly_once(warehouse, tmp_path, write):
    write_lines(tmp_path / "day1.json", '{"order_id": 1}', "damaged")
    with stopping_before("append_once", write):
        ingest_orders(warehouse, str(tmp_path)).awaitTermination()
    write_lines(tmp_path / "day2.json", '{"order_id": 1}')
    for source_path in (str(tmp_path), f"{tmp_path.as_uri()}/"):
        ingest_orders(warehouse, source_path).awaitTermination()
    assert_same_rows(
        order_file_report(warehouse),
        [("day1.json", 1, 1, 0, None), ("day2.json", 1, 0, 0, None)],
    )


def test_products_are_ingested_unchanged(spark, awkward_folder):
    bronze_df = bronze_products_parquet(spark, awkward_folder)
    assert_same_rows(
        bronze_df.drop("source_file_path"),
        Feeds(spark, awkward_folder).read("erp_products"),
    )
    assert bronze_df.filter("source_file_path IS NULL").isEmpty()


def test_new_product_column_evolves_bronze_schema(spark, warehouse, tmp_path):
    for query in [
        "SELECT 'TV-1' AS product_id",
        "SELECT 'PC-2' AS product_id, 'grey' AS finish",
    ]:
        spark.sql(query).write.mode("append").parquet(str(tmp_path))
        ingest_products(warehouse, str(tmp_path)).awaitTermination()
    bronze_df = warehouse.read(Table.BRONZE_PRODUCTS)
    assert_same_rows(
        bronze_df.select("product_id", "finish"), [("TV-1", None), ("PC-2", "grey")]
    )


def test_second_export_replaces_first(spark, awkward_folder, tmp_path):
    export_sources(Feeds(spark, awkward_folder), str(tmp_path))
    first_export_rows = read_export(spark, str(tmp_path)).collect()
    export_sources(Feeds(spark, awkward_folder), str(tmp_path))
    assert_same_rows(read_export(spark, str(tmp_path)), first_export_rows)


def test_latest_export_is_loaded_with_embedded_newlines_preserved(
    spark, warehouse, tmp_path
):
    feeds = generate_edge_case_feeds()
    export_dir = str(tmp_path / "exports")
    for name in ("Zoe\nOld", "Ada\nNew"):
        customers = pa.Table.from_pylist(
            [{"customer_id": 1, "customer_name": name}], feeds["crm_customers"].schema
        )
        feeds_dir = write_feeds(
            tmp_path / name[:3], feeds | {"crm_customers": customers}
        )
        run_medallion(warehouse, export_sources(Feeds(spark, feeds_dir), export_dir))
        publish_export(warehouse, export_dir)
        for table in (Table.SILVER_DIM_CUSTOMERS, Table.EXPORT_CUSTOMERS):
            assert_same_rows(
                warehouse.read(table).select("customer_id", "customer_name"),
                [(1, name)],
            )


def test_export_is_committed_only_after_all_sources_are_written(
    spark, awkward_folder, tmp_path
):
    export_dir = str(tmp_path / "exports")
    new_feeds = generate_edge_case_feeds(seed=3)
    export_sources(Feeds(spark, awkward_folder), export_dir)

    orders_feed = {"shop_orders": new_feeds.pop("shop_orders")}
    new_feeds_dir = write_feeds(tmp_path / "feeds", new_feeds)
    with pytest.raises(AnalysisException, match="shop_orders"):
        export_sources(Feeds(spark, new_feeds_dir), export_dir)
    assert_table_matches_definition(
        read_export(spark, export_dir), awkward_folder, "source_format_export"
    )

    export_sources(
        Feeds(spark, write_feeds(tmp_path / "feeds", orders_feed)), export_dir
    )
    assert_table_matches_definition(
        read_export(spark, export_dir), new_feeds_dir, "source_format_export"
    )


def test_export_does_not_overwrite_unrelated_files(spark, awkward_folder, tmp_path):
    write_lines(tmp_path / CUSTOMER_FILES, HEADER)
    export_sources(Feeds(spark, awkward_folder), str(tmp_path))
    assert (tmp_path / CUSTOMER_FILES).read_text() == f"{HEADER}\n"
