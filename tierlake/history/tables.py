"""Definitions of the tables that store version history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType

from tierlake import schemas as S
from tierlake.warehouse.tables import Table

COMMITS = Table.declare(
    "catalog_commits",
    {
        **dict.fromkeys(("commit_id", "parent_id", "merged_id"), S.LONG),
        "committed_at": S.TIMESTAMP,
        **dict.fromkeys(("author", "message"), S.STRING),
    },
    key=["commit_id"],
    optional=["parent_id", "merged_id", "author", "message"],
)

REFS = Table.declare(
    "catalog_refs",
    {"ref_name": S.STRING, "ref_type": S.STRING, "commit_id": S.LONG},
    key=["ref_name"],
)

# Commits that have expired under a retention policy and can no longer be read.
EXPIRED = Table.declare("expired_commits", {"commit_id": S.LONG}, key=["commit_id"])


@dataclass(frozen=True)
class VersionedTable:
    """A keyed table and its change ``log``, which has one row per commit and key written."""

    name: str
    key: str
    values: tuple[str, ...]
    log: Table

    @classmethod
    def declare(
        cls, name: str, log_name: str, key: str, value_fields: Mapping[str, DataType]
    ) -> VersionedTable:
        columns = {
            "commit_id": S.LONG,
            key: S.STRING,
            "is_delete": S.BOOLEAN,
            **value_fields,
        }
        return cls(
            name,
            key,
            tuple(value_fields),
            Table.declare(log_name, columns, ["commit_id", key], optional=value_fields),
        )

    def only(self, *value_columns: str) -> VersionedTable:
        """Return a copy limited to ``value_columns``, to avoid reading or comparing the other values."""
        return replace(self, values=value_columns)


ORDERS = VersionedTable.declare(
    "orders", "order_versions", "order_id", S.ORDER_VALUE_FIELDS
)
CUSTOMERS = VersionedTable.declare(
    "customers", "customer_versions", "customer_id", S.CUSTOMER_VALUE_FIELDS
)
