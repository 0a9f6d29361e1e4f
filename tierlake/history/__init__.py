"""Row-level history for tables that log the rows written or deleted by each commit.

A table's snapshot at a commit contains the latest entry for each key along the parent chain,
unless that entry is a delete. A merge commit stores the rows it merged in.
"""

from tierlake.history.tables import CUSTOMERS, ORDERS, VersionedTable
from tierlake.history.versions import History, StoredHistory

__all__ = ["CUSTOMERS", "ORDERS", "History", "StoredHistory", "VersionedTable"]
