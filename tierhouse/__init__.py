"""Medallion layers, slowly changing dimensions and a Data Vault on PySpark."""

from tierhouse.sources.feeds import Feeds
from tierhouse.sources.warehouse import Warehouse
from tierhouse.tables import Table

__all__ = ["Feeds", "Table", "Warehouse"]
