"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake.frames import create_local_df

NAN = float("nan")

# Map Spark types to DuckDB types. DuckDB widens integer sums to HUGEINT, hence the override below.
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_SUM_TYPE_OVERRIDES = {"HUGEINT": "BIGINT"}


def create_df(spark, rows, schema, partitions=1):
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string, a StructType or a table definition."""
    spark_schema = (
        schema.schema.toNullable() if hasattr(schema, "partition_by") else schema
    )
    df = create_local_df(spark, rows, spark_schema)
    return df.coalesce(1) if partitions == 1 else df.repartition(partitions)


def write_source(folder, table, rows):
    """Write ``rows`` to a Parquet file in a landing folder."""
    schema = to_arrow_schema(table.schema)
    Path(folder).mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, f"{folder}/{table.name}.parquet", row_group_size=16)


def rows_of(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    def sort_key(row):
        non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
        return non_floats, tuple(
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, treating NaNs as equal and tolerating floating-point error."""
    actual = sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_matches_sql(df, sql, folder):
    """Assert that columns, types and rows match the result of running ``sql`` in DuckDB on the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert [_SQL_TYPES.get(dtype, dtype) for _, dtype in df.dtypes] == [
            _SUM_TYPE_OVERRIDES.get(str(column[1]), str(column[1]))
            for column in cursor.description
        ]
        assert_rows_equal(df, cursor.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files):
    """Temporarily corrupt ``files`` so that any job that reads one of them fails."""
    original_contents = {Path(file): Path(file).read_bytes() for file in files}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def get_parquet_mtimes(folder):
    """Return the modification time of each Parquet file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
