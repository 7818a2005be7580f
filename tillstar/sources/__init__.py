"""Declared schemas and table input/output."""

from tillstar.sources.schemas import (
    OPERATIONAL_TABLES,
    SALES_TABLES,
    WAREHOUSE_TABLES,
)
from tillstar.sources.tables import (
    SalesData,
    bounded_broadcast,
    conform,
    new_run_dir,
    read_table,
    shared_dir,
    write_table,
)

__all__ = [
    "OPERATIONAL_TABLES",
    "SALES_TABLES",
    "WAREHOUSE_TABLES",
    "SalesData",
    "bounded_broadcast",
    "conform",
    "new_run_dir",
    "read_table",
    "shared_dir",
    "write_table",
]
