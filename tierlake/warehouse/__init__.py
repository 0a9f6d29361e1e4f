"""Parquet tables on branches: atomic commits, time travel, merges and compaction."""

from tierlake.warehouse.lakehouse import Lakehouse
from tierlake.warehouse.tables import Table

__all__ = ["Lakehouse", "Table"]
