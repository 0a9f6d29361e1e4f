"""Bronze, silver and gold tables with branching and data quality gates for Apache Spark."""

from tierlake.session import build_session
from tierlake.warehouse import Lakehouse, Table

__all__ = ["Lakehouse", "Table", "build_session"]
