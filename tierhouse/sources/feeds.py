"""The retailer's raw feeds: customers from the CRM, products from the ERP and orders from the web shop.

Every feed record has `arrival_no`, its sequence number within the feed, and `loaded_at`, the timestamp of its
nightly delivery. Feeds may contain duplicate records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierhouse.functions.timestamps import parse_iso
from tierhouse.session import configure_session
from tierhouse.sources.files import read_file_stream

CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, city string"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, price double"
ITEMS_SCHEMA = "items array<struct<product_id: string, quantity: bigint>>"
ORDER_SCHEMA = f"order_id bigint, customer_id bigint, order_date string, {ITEMS_SCHEMA}"
VALIDITY_SCHEMA = "is_current boolean, start_date timestamp_ntz, end_date timestamp_ntz"
INGESTION_SCHEMA = "arrival_no bigint, loaded_at timestamp_ntz"
FILE_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "crm_customers": f"{CUSTOMER_SCHEMA}, {INGESTION_SCHEMA}",
    "crm_customer_updates": f"{CUSTOMER_SCHEMA}, changed_at timestamp_ntz, {INGESTION_SCHEMA}",
    "crm_customers_v2": f"{CUSTOMER_SCHEMA}, email string, enrolled_on date, {INGESTION_SCHEMA}",
    "crm_customer_deletions": f"customer_id bigint, reason string, deleted_at timestamp_ntz, {INGESTION_SCHEMA}",
    "erp_products": f"{PRODUCT_SCHEMA}, {INGESTION_SCHEMA}",
    "erp_product_updates": f"{PRODUCT_SCHEMA}, {INGESTION_SCHEMA}",
    "shop_orders": f"{ORDER_SCHEMA}, {INGESTION_SCHEMA}",
    "legacy_customer_history": f"{CUSTOMER_SCHEMA}, {VALIDITY_SCHEMA}",
    "crm_csv_lines": FILE_LINE_SCHEMA,
    "shop_json_lines": FILE_LINE_SCHEMA,
}

# Ordering columns for unioned feeds: later feeds take precedence, with ties broken by the latest arrival.
PRECEDENCE = ("feed_rank", "arrival_no")
PRECEDENCE_SCHEMA = "feed_rank int, arrival_no bigint"


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds of one entity, given oldest first, adding `feed_rank` so that `PRECEDENCE` orders all records."""
    combined, *remaining_feeds = (
        feed.withColumn("feed_rank", lit(rank)) for rank, feed in enumerate(feeds)
    )
    for feed in remaining_feeds:
        combined = combined.unionByName(feed, allowMissingColumns=True)
    return combined


class Feeds:
    """Reader for a folder with one Parquet file or directory per feed, named `<feed>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a feed with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a feed with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def orders(self) -> DataFrame:
        """Read all order records, parsing `order_date` as a UTC timestamp."""
        return self.read("shop_orders").withColumn(
            "order_date", parse_iso("order_date")
        )

    def customer_records(self) -> DataFrame:
        """Return the union of the initial customer export and all later updates."""
        return union_feeds(
            self.read("crm_customers"), self.read("crm_customer_updates")
        )

    def customer_events(self) -> DataFrame:
        """Return `customer_records` plus the deletions, which take precedence and are flagged with `is_deletion`."""
        deletions = self.read("crm_customer_deletions").withColumn(
            "is_deletion", lit(True)
        )
        events = union_feeds(
            self.read("crm_customers"), self.read("crm_customer_updates"), deletions
        )
        return events.fillna(False, "is_deletion")

    def product_records(self) -> DataFrame:
        """Return the union of the initial product export and all later updates."""
        return union_feeds(self.read("erp_products"), self.read("erp_product_updates"))


class FeedStreams(Feeds):
    """Streaming reader for the same feeds. `options` are passed to Spark's file source."""

    def __init__(self, spark: SparkSession, folder: str, **options: str | int):
        super().__init__(spark, folder)
        self.options = options

    def read(self, name: str) -> DataFrame:
        return read_file_stream(
            self.spark, self.path(name), "parquet", SCHEMAS[name], **self.options
        )
