"""Small DataFrames built from Python values, such as job reports and commit metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows using Arrow.

    This gives the planner size statistics and avoids starting Python workers when the result is read.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(spark_schema)
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )
