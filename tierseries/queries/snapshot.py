"""Snapshot timestamp of the input tables and helpers for creating scratch warehouses."""

from datetime import datetime

from tierseries.scratch import new_scratch_path
from tierseries.sources.tables import Tables
from tierseries.sources.warehouse import Warehouse

NOW = datetime(2024, 3, 20, 11)
TODAY = NOW.date()


def create_empty_warehouse(tables: Tables) -> Warehouse:
    """Create an empty scratch warehouse."""
    return Warehouse(tables.spark, new_scratch_path(tables.spark, "warehouse"))


def create_loaded_warehouse(tables: Tables) -> Warehouse:
    """Create a scratch warehouse seeded from ``hourly_store``, including tombstones."""
    warehouse = create_empty_warehouse(tables)
    warehouse.store.replace_years(tables.read("hourly_store"))
    return warehouse
