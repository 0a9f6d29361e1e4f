"""Read a directory as a stream of bounded micro-batches and commit each one exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierlake.sources import csv_files
from tierlake.warehouse import Lakehouse, Table
from tierlake.warehouse.transaction import Transaction

MAX_FILES_PER_TRIGGER = 1000

# State grows with every distinct key, so store it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_piece: int = MAX_FILES_PER_TRIGGER,
    dialect: csv_files.CsvDialect = csv_files.DEFAULT_DIALECT,
) -> DataFrame:
    """Stream the CSV or Parquet files under ``path``, oldest first, in bounded micro-batches."""
    options = dialect.read_options() if file_format == "csv" else {}
    reader = spark.readStream.format(file_format).schema(schema.toNullable())
    return reader.options(
        **options, maxFilesPerTrigger=files_per_piece, recursiveFileLookup="true"
    ).load(path)


def get_query_id(spark: SparkSession) -> str:
    """Return the query ID while a micro-batch is written. A new checkpoint has a new ID, state and batch IDs."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_timestamp() -> Column:
    """Return the micro-batch timestamp in a streaming query. It stays the same when the batch is replayed."""
    return F.current_timestamp()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that writes its micro-batches to one branch.

    Spark replays a micro-batch if the query stops before the batch is checkpointed. To make writes
    idempotent, the batch ID is committed with ``table`` in the transaction passed to ``write``, and
    batches that are already committed are skipped. ``afterwards`` runs after every batch, including
    replays, and must be idempotent. ``table`` and the (branch, table) pairs in ``others`` are created
    at startup, so readers do not have to wait for the first batch.
    """

    lake: Lakehouse
    name: str
    rows: DataFrame
    branch: str
    table: Table
    write: Callable[[Transaction, DataFrame], object]
    afterwards: Callable[[], object] = lambda: None
    output_mode: str = "append"
    others: Sequence[tuple[str, Table]] = ()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``. Without an interval, process the available files and stop."""
        for branch, table in [(self.branch, self.table), *self.others]:
            self.lake.create_branch(branch)
            self.lake.create_table(table, branch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", self.lake.root.path(f"_streams/{self.name}")
        )
        with _temporary_config_defaults(self.lake.spark, _STATE_STORE_CONFIG):
            return writer.foreachBatch(self._take_piece).start()

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.start().awaitTermination()

    def _take_piece(self, batch_df: DataFrame, batch_id: int) -> None:
        marker_key = f"stream:{get_query_id(self.lake.spark)}"
        if batch_id > int(self.lake.marks(self.table, self.branch).get(marker_key, -1)):
            with self.lake.transaction(
                self.branch, f"Take in piece {batch_id} of {self.name}"
            ) as transaction:
                self.write(transaction, batch_df)
                transaction.mark(self.table, marker_key, batch_id)
        elif self.output_mode != "append":
            # Aggregation state only advances if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.afterwards()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings the user has not configured, so a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
