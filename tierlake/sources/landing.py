"""Readers for the landing folder, which has one Parquet file or directory per source, named ``<table>.parquet``.

Sources are read with their declared schemas. Apart from the columns that identify a row,
any value may be null or invalid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tierlake import schemas as S
from tierlake.files import Folder
from tierlake.warehouse.tables import Table

# Lineage columns for feed rows: the source file, and a fingerprint that distinguishes versions of that file.
FILE_NAME, FILE_STAMP = "file_name", "file_stamp"


def _source(name: str, columns: Mapping[str, DataType]) -> Table:
    return Table.declare(name, columns, optional=columns)


# Daily feeds. Each row is one version of an order or customer; versions may be duplicated or arrive late.
ORDER_FEED = _source("raw_orders", {**S.ORDER_FIELDS, S.DELIVERED_ON: S.DATE})
CUSTOMER_FEED = _source("raw_customers", {**S.CUSTOMER_FIELDS, S.DELIVERED_ON: S.DATE})

# Landed text files, one row per line, numbered from 1 within each file.
ORDER_CSV_LINES = _source("order_csv_lines", {**S.SOURCE_LINE_FIELDS, "line": S.STRING})
CUSTOMER_CSV_LINES = _source(
    "customer_csv_lines", {**S.SOURCE_LINE_FIELDS, "line": S.STRING}
)
CUSTOMER_JSON_LINES = _source(
    "customer_json_lines", {**S.SOURCE_LINE_FIELDS, "line": S.STRING}
)
PARTNER_CSV_LINES = _source(
    "partner_csv_lines", {**S.SOURCE_LINE_FIELDS, "line": S.STRING}
)

# Uploaded user rows (raw strings, numbered in arrival order) and the existing users.
USER_UPLOADS = _source(
    "raw_users",
    {
        "row_id": S.LONG,
        **dict.fromkeys(("upload", "user_id", "email", "age", "created_at"), S.STRING),
    },
)
STORED_USERS = Table.holding("stored_users", S.USERS_BRONZE.schema)

# Data quality rules for the feeds, stored as a table.
CHECK_RULES = _source(
    "check_rules",
    {
        "rule_id": S.LONG,
        **dict.fromkeys(("table_name", "column_name", "rule_name"), S.STRING),
        **dict.fromkeys(("min_value", "max_value"), S.DOUBLE),
        "error_message": S.STRING,
    },
)


def source_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_source(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one source table from a landing folder."""
    return spark.read.schema(table.schema).parquet(source_path(folder, table))


def read_feed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a daily feed and add the ``FILE_NAME`` and ``FILE_STAMP`` columns.

    The file name is relative to ``folder``, so a file is still recognized after the folder is moved.
    """
    # Use a fixed offset: this runs on every row of every run, and searching the path would cost more than the scan.
    url = Folder(spark, folder).url.replace(":///", ":/")
    empty_host_offset = (
        f"IF(startswith(_metadata.file_path, '{url.partition(':')[0]}:///'), 2, 0)"
    )
    relative_path = f"substr(_metadata.file_path, {len(url) + 2} + {empty_host_offset})"
    fingerprint = "concat_ws(':', _metadata.file_size, unix_millis(_metadata.file_modification_time))"
    return read_source(spark, folder, table).selectExpr(
        "*", f"{relative_path} AS {FILE_NAME}", f"{fingerprint} AS {FILE_STAMP}"
    )
