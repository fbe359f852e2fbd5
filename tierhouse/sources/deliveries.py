"""Incremental loading of feed deliveries, tracked by a per-table high-water mark.

The high-water mark is the `loaded_at` of the last delivery merged into a table. It advances only after the rows are
written, and every load is idempotent, so a failure at any point neither loses nor duplicates a delivery.
Deliveries must become visible atomically and in `loaded_at` order; a load logs a warning if late rows have been
added to the last merged delivery.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tierhouse.functions.timestamps import (
    TimestampLike,
    to_naive_utc,
    utc_timestamp_lit,
)
from tierhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingDeliveries:
    """The `size` records newer than the high-water mark `after`, which is None until the first load completes."""

    rows: DataFrame
    after: str | None
    size: int

    def is_settled(self, column: str) -> Column:
        """Check whether a load time belongs to a completed run. Newer stored rows come from an interrupted run."""
        return (
            col(column) <= utc_timestamp_lit(self.after) if self.after else lit(False)
        )


def loaded_through(warehouse: Warehouse, table: str) -> str | None:
    """Return the high-water mark of `table`, or None if no delivery has been merged."""
    return warehouse.properties(table).get("loaded_through")


def load_pending(
    warehouse: Warehouse,
    table: str,
    feed: DataFrame,
    load_fn: Callable[[PendingDeliveries], None],
    through: TimestampLike | None = None,
) -> None:
    """Call `load_fn` once with all deliveries not yet loaded into `table`, up to and including `through` if given."""
    properties = warehouse.properties(table)
    high_water_mark = properties.get("loaded_through")
    if high_water_mark:
        feed = feed.filter(col("loaded_at") >= utc_timestamp_lit(high_water_mark))
    if through:
        feed = feed.filter(col("loaded_at") <= utc_timestamp_lit(through))
    # Collects only one row per delivery.
    row_counts = dict(feed.groupBy("loaded_at").count().collect())
    if high_water_mark:
        feed = feed.filter(col("loaded_at") > utc_timestamp_lit(high_water_mark))
        last_delivery_count = row_counts.pop(to_naive_utc(high_water_mark), 0)
        if last_delivery_count > int(
            properties.get("last_delivery_rows", last_delivery_count)
        ):
            logger.warning(
                "%s lacks rows that joined the delivery of %s after it was merged.",
                table,
                high_water_mark,
            )
    if row_counts:
        max_loaded_at = max(row_counts)
        pending_count = sum(row_counts.values())
        warehouse.make_room(table, pending_count)
        load_fn(
            PendingDeliveries(
                feed.filter(col("loaded_at") <= utc_timestamp_lit(max_loaded_at)),
                high_water_mark,
                pending_count,
            )
        )
        warehouse.set_properties(
            table,
            loaded_through=str(max_loaded_at),
            last_delivery_rows=str(row_counts[max_loaded_at]),
        )
    elif not warehouse.exists(table):
        load_fn(PendingDeliveries(feed.limit(0), high_water_mark, 0))


def mark_loaded(warehouse: Warehouse, table: str, through: TimestampLike) -> None:
    """Set the high-water mark of `table` to `through`, marking all deliveries up to that time as loaded."""
    warehouse.set_properties(table, loaded_through=str(to_naive_utc(through)))
