"""Storage layer for results: Parquet tables that follow the write-audit-publish pattern."""

from funnelmill.warehouse.snapshot import Snapshot
from funnelmill.warehouse.store import Target, Warehouse, open_warehouse
from funnelmill.warehouse.table import Field, Table
from funnelmill.warehouse.transaction import Transaction

__all__ = [
    "Field",
    "Snapshot",
    "Table",
    "Target",
    "Transaction",
    "Warehouse",
    "open_warehouse",
]
