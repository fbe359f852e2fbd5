"""Merge-on-read upsert tables whose write and shuffle costs scale with the changes in each batch.

Late-arriving orders and updates are scattered across a large table, so rewriting the affected files or partitions
would rewrite nearly all of them. Instead, each batch is appended atomically as one load partition. Readers query a
view that returns the latest rows for each key.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tierhouse.operators.joins import anti_join_null_safe
from tierhouse.operators.keys import (
    ROW_KEY,
    build_key_range_filter,
    pack_keys,
    unpack_keys,
)
from tierhouse.operators.merge import find_changed_groups
from tierhouse.session import cached
from tierhouse.sources.warehouse import LOAD_ID, Warehouse, identifier

# Small loads are compacted once a table has more loads than this.
LOADS_BETWEEN_COMPACTIONS = 64


def storage_of(name: str) -> str:
    """Return the name of the backing table for the view `name`."""
    return f"loads__{name}"


class UpsertTable:
    """A view `name` and its backing table of loads, both created if they do not exist.

    The table is bucketed and sorted by key, so neither loads nor the view shuffle it, and lookups skip data outside
    the batch's key ranges.

    Args:
        keys: lookup key columns, compared with null-safe equality.
        shown: SQL predicate that filters the view. Rows that fail it are kept only as state for later loads.
        parts: additional grouping columns. Rows with the same keys and parts form a group and are replaced together.
        version: column whose highest value selects a group's current load. By default, the latest load wins.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: str | StructType,
        keys: Sequence[str],
        shown: str = "true",
        parts: Sequence[str] = (),
        version: str | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.storage = storage_of(name)
        self.columns = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.keys = keys
        self.shown = shown
        self.group = [*keys, *parts]
        order_by = ", ".join(
            f"{column} DESC" for column in (version, LOAD_ID) if column
        )
        self._age = f"rank() OVER (PARTITION BY {', '.join([ROW_KEY, *parts])} ORDER BY {order_by}) AS _age"

        storage_schema = StructType(
            [field for field in self.columns if field.name not in keys]
        )
        storage_schema.add(ROW_KEY, StructType([self.columns[key] for key in keys]))
        warehouse.create(
            self.storage, storage_schema, partition_by=LOAD_ID, bucket_by=ROW_KEY
        )
        if not warehouse.exists(name):
            self._define_view(len(self._loads()))

    def read(self) -> DataFrame:
        """Return the rows of the view."""
        return self.warehouse.read(self.name)

    def hidden(self) -> DataFrame:
        """Return the stored rows that fail the `shown` predicate, including superseded ones."""
        return unpack_keys(self.warehouse.read(self.storage)).filter(
            f"NOT ({self.shown})"
        )

    def is_empty(self) -> bool:
        """Return whether the backing table has no loads yet."""
        return not self._loads()

    def look_up(self, batch: DataFrame, condition: str | None = None) -> DataFrame:
        """Return the current rows, including hidden ones, for the keys in `batch`, which should be cached.

        Args:
            condition: additional SQL join condition between a `stored` row and a `batch` row with the same key.
        """
        range_filter = build_key_range_filter(
            batch, self.keys[0], f"{ROW_KEY}.{self.keys[0]}"
        )
        lookup_df = pack_keys(batch, self.keys)
        df = self._standing(
            self.warehouse.read(self.storage)
            .filter(range_filter)
            .join(lookup_df, ROW_KEY, "left_semi")
        )
        if condition:
            join_condition = expr(
                f"stored.{ROW_KEY} = batch.{ROW_KEY} AND ({condition})"
            )
            df = df.alias("stored").join(
                lookup_df.alias("batch"), join_condition, "left_semi"
            )
        return unpack_keys(df).select(*map(identifier, self.columns.names))

    @contextmanager
    def stored_rows(
        self, batch: DataFrame, columns: Sequence[str] | None = None
    ) -> Iterator[DataFrame]:
        """Yield the keys and `columns` (default: all) of `look_up(batch)`, caching both it and `batch` in the block."""
        selected_cols = ["*"] if columns is None else [*self.keys, *columns]
        if self.is_empty():
            # Spark optimizes away joins against a known-empty relation, so the initial load is a plain full build.
            yield self.read().select(*selected_cols).limit(0)
            return
        with cached(batch), cached(
            self.look_up(batch).select(*selected_cols)
        ) as stored_df:
            yield stored_df

    def upsert(self, df: DataFrame) -> None:
        """Atomically replace the groups in `df`, unless the stored version is newer. No stored rows are looked up."""
        load_ids = self._loads()
        self._append(pack_keys(df, self.keys), load_ids)
        if len(load_ids) >= LOADS_BETWEEN_COMPACTIONS:
            self.compact(since=self._first_small_load())

    def insert_new(self, batch: DataFrame) -> None:
        """Insert the batch rows whose keys are not in the table, leaving existing rows unchanged."""
        with self.stored_rows(batch, columns=[]) as stored_df:
            self.upsert(anti_join_null_safe(batch, stored_df, self.keys))

    def revise(
        self, batch: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `update_fn` to the stored rows for the batch's keys and upsert the groups that changed."""
        is_initial_load = self.is_empty()
        with self.stored_rows(batch) as stored_df:
            self.upsert(
                update_fn(stored_df)
                if is_initial_load
                else find_changed_groups(stored_df, update_fn(stored_df), self.group)
            )

    def fold(
        self, records: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Reduce `records` to one row per key with `reduce_fn`, then reduce the result with the stored rows.

        If `reduce_fn` uses only min and max aggregations, this is idempotent and independent of batch order.
        """
        batch_df = reduce_fn(records)
        self.revise(
            batch_df, lambda stored_df: reduce_fn(batch_df.unionByName(stored_df))
        )

    def compact(self, since: str = "") -> None:
        """Compact the loads from `since` onward (default: all) into one, dropping rows superseded within them.

        The new load supersedes the old ones before they are dropped, so the view stays correct if this is interrupted.
        """
        load_ids = self._loads()
        ids_to_compact = [load_id for load_id in load_ids if load_id >= since]
        if len(ids_to_compact) > 1:
            self._append(
                self._standing(
                    self.warehouse.read(self.storage).filter(
                        col(LOAD_ID).isin(ids_to_compact)
                    )
                ),
                load_ids,
            )
            self.warehouse.drop_loads(self.storage, ids_to_compact)
            self._define_view(len(self._loads()))

    def _standing(self, stored_df: DataFrame) -> DataFrame:
        return (
            stored_df.selectExpr("*", self._age)
            .filter("_age = 1")
            .drop("_age", LOAD_ID)
        )

    def _loads(self) -> list[str]:
        return self.warehouse.partitions(self.storage)

    def _append(self, df: DataFrame, load_ids: list[str]) -> None:
        if len(load_ids) == 1:
            self._define_view(2)
        self.warehouse.append_once(
            self.storage, df, f"{int(load_ids[-1]) + 1 if load_ids else 1:010}"
        )

    def _first_small_load(self) -> str:
        """Return the oldest load no larger than all later loads combined, so large loads are rarely rewritten."""
        row_counts = sorted(
            self.warehouse.read(self.storage).groupBy(LOAD_ID).count().collect()
        )
        remaining_rows = sum(row_count for _, row_count in row_counts)
        for load_id, row_count in row_counts:
            remaining_rows -= row_count
            if row_count <= remaining_rows:
                return load_id
        return row_counts[-1][LOAD_ID]

    def _define_view(self, num_loads: int) -> None:
        """Create or replace the view. A single load has no superseded rows, so it needs no deduplication."""
        column_names = self.columns.names
        select_list = ", ".join(
            f"{ROW_KEY}.{name}" if name in self.keys else identifier(name)
            for name in column_names
        )
        from_clause = self.warehouse.qualified(self.storage)
        if num_loads > 1:
            from_clause = f"(SELECT *, {self._age} FROM {from_clause}) WHERE _age = 1"
        self.warehouse.create_view(
            self.name,
            f"SELECT * FROM (SELECT {select_list} FROM {from_clause}) WHERE {self.shown}",
        )
