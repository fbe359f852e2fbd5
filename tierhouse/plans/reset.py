"""Warehouse reset, so that every job starts from a clean state."""

from tierhouse.sources.upserts import storage_of
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import SALES_VIEW, Table


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the sales view and every table that the jobs create, including its data and load state.

    Objects are dropped by exact name, so other tables in the schema are unaffected. Missing objects are ignored.
    """
    warehouse.drop(SALES_VIEW, *Table, *map(storage_of, Table))
