"""Referential integrity checks for the vault, whose parallel loads do not validate references."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierhouse.operators.joins import find_orphans
from tierhouse.operators.profiling import (
    duplicate_keys,
    count_rows_by_key,
    union_by_name,
)
from tierhouse.operators.vault import filter_unseen_states
from tierhouse.plans.model import BATCH_TIME, INITIAL_LOAD_TIME
from tierhouse.plans.vault.full_load import (
    SNAPSHOT_BUILDERS,
    Sources,
    build_customer_satellite_rows,
    get_latest_changes,
    with_hash_diff,
)
from tierhouse.plans.vault.model import CUSTOMER_HUB, PRODUCT_HUB
from tierhouse.sources.feeds import Feeds
from tierhouse.tables import Table


def find_integrity_violations(
    customer_hub: DataFrame,
    product_hub: DataFrame,
    link: DataFrame,
    customer_satellite: DataFrame,
) -> DataFrame:
    """Return orphaned hash keys and duplicate product hub keys. The result is empty for a consistent vault.

    Rows are aggregated by key before the join to a hub, so hot keys do not skew the join.
    """
    customer_key = [CUSTOMER_HUB.hash_column]
    product_key = [PRODUCT_HUB.hash_column]
    findings = {
        "link_without_customer": find_orphans(
            count_rows_by_key(link, customer_key), customer_hub, customer_key
        ),
        "link_without_product": find_orphans(
            count_rows_by_key(link, product_key), product_hub, product_key
        ),
        "satellite_without_customer": find_orphans(
            count_rows_by_key(customer_satellite, customer_key),
            customer_hub,
            customer_key,
        ),
        "shared_product_key": duplicate_keys(
            product_hub.dropna(subset=product_key), product_key
        ),
    }
    return union_by_name(
        key_counts.toDF("hash_key", "row_count").select(
            lit(finding).alias("finding"), "*"
        )
        for finding, key_counts in findings.items()
    )


def vault_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the integrity violations in a vault built from a full load of the feeds plus the CRM updates."""
    feeds = Feeds(spark, folder)
    sources = Sources.from_feeds(feeds)
    audited_tables = (
        Table.HUB_CUSTOMER,
        Table.HUB_PRODUCT,
        Table.LINK_ORDER,
        Table.SAT_CUSTOMER_DETAILS,
    )
    customer_hub, product_hub, link, initial_satellite = (
        SNAPSHOT_BUILDERS[table](sources, INITIAL_LOAD_TIME) for table in audited_tables
    )
    initial_satellite = with_hash_diff(initial_satellite)
    batch = build_customer_satellite_rows(
        get_latest_changes(feeds.read("crm_customer_updates")), BATCH_TIME
    )
    satellite = initial_satellite.unionByName(
        filter_unseen_states(initial_satellite, batch, CUSTOMER_HUB.hash_column)
    )
    return find_integrity_violations(customer_hub, product_hub, link, satellite)
