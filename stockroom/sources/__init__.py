"""Sources and sinks: feed readers with declared schemas and the warehouse tables."""

from stockroom.sources.tables import RetailTables, read_feed
from stockroom.sources.warehouse import Warehouse

__all__ = ["RetailTables", "Warehouse", "read_feed"]
