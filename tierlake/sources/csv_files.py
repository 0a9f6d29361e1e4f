"""Read and write CSV files with lossless round trips.

Spark's defaults trim values, escape with backslashes, truncate timestamps to milliseconds, end a record
at a quoted line break and conflate empty strings with null. The options here override those defaults.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.sources.csv_pieces import PIECE_BYTES

# Spark reads each multiline CSV file in a single task, so cap the file size.
ROWS_PER_FILE = 2_000_000

_COMMON_OPTIONS = {"header": "true", "encoding": "UTF-8", "escape": '"'}


@dataclass(frozen=True)
class CsvDialect:
    """Line terminator and splitting settings for CSV files.

    Disable ``multi_line`` if no field contains a line break; Spark then splits large files natively.
    Otherwise the full pipeline run reads them in splits of ``piece_bytes``. Set that to None for storage
    that only Hadoop can open, in which case each file is read by one task.
    """

    line_end: str = "\n"
    multi_line: bool = True
    piece_bytes: int | None = PIECE_BYTES

    def read_options(self) -> dict[str, str]:
        """Return reader options that fail fast on a header or type mismatch."""
        return {
            **_COMMON_OPTIONS,
            "lineSep": self.line_end,
            "multiLine": str(self.multi_line).lower(),
            "mode": "FAILFAST",
            "enforceSchema": "false",
            # Unquoted empty fields are always null; a random sentinel ensures no other value is read as null.
            "nullValue": uuid.uuid4().hex,
        }


# The dialect that ``write_csv`` writes.
DEFAULT_DIALECT = CsvDialect()


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Nulls are unquoted; empty strings are quoted."""
    df.write.partitionBy(*partition_by).options(
        **_COMMON_OPTIONS,
        lineSep=DEFAULT_DIALECT.line_end,
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read a CSV file or directory with ``schema``, or infer the schema if none is given.

    Spark parses only the columns that a job uses, so ``count()`` alone does not validate the files.
    """
    reader = spark.read.options(**dialect.read_options())
    if schema is None:
        return reader.options(nullValue="", inferSchema="true").csv(path)
    return reader.schema(schema.toNullable()).csv(path)
