"""Layered table storage: immutable Parquet versions published through catalog views."""

from larder.warehouse.tables import LAYERS, StoredTable, Warehouse, reports_warehouse

__all__ = ["LAYERS", "StoredTable", "Warehouse", "reports_warehouse"]
