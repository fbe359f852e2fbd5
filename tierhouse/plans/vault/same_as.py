"""Entity resolution for the same-as link, which groups customer IDs that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tierhouse.functions.text import normalize_text_or_null
from tierhouse.operators.joins import lookup
from tierhouse.operators.matching import connected_components
from tierhouse.plans.model import CUSTOMER_ATTRIBUTES, CUSTOMER_KEY, drop_null_keys
from tierhouse.sources.feeds import Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table


def build_same_as_groups(records: DataFrame) -> DataFrame:
    """Map each customer ID to its group's master (minimum) ID and size.

    IDs match if they ever shared a name and city, ignoring case and surrounding spaces. Each ID is linked only to the
    minimum ID with those values, which gives the same connected components as pairwise links with one edge per ID.
    """
    records = drop_null_keys(records, CUSTOMER_KEY)
    normalized = records.select(
        *CUSTOMER_KEY,
        *(
            normalize_text_or_null(column).alias(column)
            for column in CUSTOMER_ATTRIBUTES
        )
    )
    candidates = normalized.dropna()
    id_bounds = candidates.groupBy(*CUSTOMER_ATTRIBUTES).agg(
        F.min("customer_id").alias("least_id"),
        F.max("customer_id").alias("greatest_id"),
    )
    edges = lookup(
        candidates, id_bounds.filter("least_id < greatest_id"), CUSTOMER_ATTRIBUTES
    )
    master_ids = connected_components(edges.select("customer_id", "least_id")).toDF(
        "customer_id", "master_customer_id"
    )
    group_sizes = master_ids.groupBy("master_customer_id").agg(
        (count("*") + 1).alias("group_size")
    )
    customers = (
        records.select(*CUSTOMER_KEY).distinct().join(master_ids, CUSTOMER_KEY, "left")
    )
    with_master_id = customers.withColumn(
        "master_customer_id", coalesce("master_customer_id", "customer_id")
    )
    with_group_size = lookup(
        with_master_id, group_sizes, ["master_customer_id"], "left"
    ).fillna(1, "group_size")
    return with_group_size.select(*CUSTOMER_KEY, "master_customer_id", "group_size")


def vault_same_as_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the same-as table, matching on name and city across each customer's full history."""
    groups = build_same_as_groups(Feeds(spark, folder).customer_records())
    return Warehouse.scratch(spark).store(Table.LINK_SAME_AS_CUSTOMER, groups)
