"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierlake.errors import TierlakeError
from tierlake.files import Folder

# Labels and dates fit in a small dictionary. With a larger one, ID lookups take about a third of the write time.
SMALL_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 32 * 1024}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A session that runs on one machine gets a temporary folder if none is named. A cluster
    never does, because its executors could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TierlakeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that lasts until the application ends."""
    return Folder(spark, get_shared_dir(spark)).create_temporary(label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the result.

    This truncates the lineage, pins non-deterministic values, and gives the planner accurate
    size statistics, so that a small result is broadcast and a large one is not.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits. Use in long-running jobs."""
    spark = rows.sparkSession
    with Folder(spark, get_shared_dir(spark)).temporary("step") as scratch_dir:
        yield _write_and_read(rows, scratch_dir)


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.options(**SMALL_DICTIONARY_OPTIONS).parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
