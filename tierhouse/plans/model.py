"""Definitions shared across jobs: business keys, tracked attributes and default run dates."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tierhouse.operators.dedupe import keep_latest
from tierhouse.sources.feeds import PRECEDENCE

CUSTOMER_KEY = ["customer_id"]
CUSTOMER_ATTRIBUTES = ["customer_name", "city"]
PRODUCT_KEY = ["product_id"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "price"]
# An order ID resent with a different customer or timestamp is a separate order, not an update.
ORDER_KEY = ["order_id", "customer_id", "order_date"]
ORDER_KEY_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz"
ARRIVAL_ORDER = ["arrival_no"]

# Timestamps of the initial load and of the single batch that applies all subsequent changes.
INITIAL_LOAD_TIME = datetime(2025, 1, 1)
BATCH_TIME = datetime(2026, 2, 1)
# First and last month-start snapshot dates for the history tables.
SNAPSHOT_DATES = (date(2025, 1, 1), date(2026, 2, 1))


def drop_null_keys(records: DataFrame, keys: list[str]) -> DataFrame:
    """Drop records with a null in any key column."""
    return records.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def get_latest_per_delivery(
    records: DataFrame, keys: list[str], attributes: list[str], time_column: str
) -> DataFrame:
    """Return the latest record per key and delivery from unioned feeds, with `loaded_at` renamed to `time_column`."""
    latest = keep_latest(
        drop_null_keys(records, keys), [*keys, "loaded_at"], PRECEDENCE
    )
    return latest.select(*keys, *attributes, latest.loaded_at.alias(time_column))
