"""Registry of streaming jobs by name, with their streaming inputs and static lookup feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierhouse.sources.feeds import Feeds, FeedStreams
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.dimensions import (
    follow_customer_history,
    follow_customers,
    follow_product_hub,
)
from tierhouse.streaming.orders import (
    follow_fact,
    follow_held_orders,
    follow_unique_orders,
)
from tierhouse.streaming.revenue import follow_daily_revenue

StreamInputs = Callable[[FeedStreams, Feeds], list[DataFrame]]

STREAMS: dict[str, tuple[Callable[..., StreamingQuery], StreamInputs]] = {
    "unique-orders": (follow_unique_orders, lambda streams, _: [streams.orders()]),
    "fact": (
        follow_fact,
        lambda streams, static: [streams.orders(), static.read("erp_products")],
    ),
    "daily-revenue": (
        follow_daily_revenue,
        lambda streams, static: [
            streams.orders(),
            static.read("crm_customers"),
            static.read("erp_products"),
        ],
    ),
    "held-orders": (
        follow_held_orders,
        lambda streams, static: [
            streams.orders(),
            streams.read("crm_customer_updates"),
            static.read("crm_customers"),
        ],
    ),
    "customers": (follow_customers, lambda streams, _: [streams.customer_records()]),
    "customer-history": (
        follow_customer_history,
        lambda streams, _: [streams.customer_records()],
    ),
    "product-hub": (
        follow_product_hub,
        lambda streams, _: [streams.product_records(), streams.orders()],
    ),
}


def start_stream(
    name: str, warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start the job `name` from `STREAMS` on the feeds in `folder`, resuming from its checkpoint."""
    start_query, get_inputs = STREAMS[name]
    return start_query(
        warehouse,
        *get_inputs(
            FeedStreams(warehouse.spark, folder), Feeds(warehouse.spark, folder)
        ),
        every
    )
