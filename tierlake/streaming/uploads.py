"""Streaming validation of uploaded rows against a spec."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_of, named
from tierlake.functions.dates import utc_now
from tierlake.scratch import materialized
from tierlake.spec.ingestion import rejects_table
from tierlake.spec.model import Spec
from tierlake.spec.preparation import prepare
from tierlake.spec.validation import is_invalid, key_parts, unique_keys, validate
from tierlake.streaming.layers import Clock
from tierlake.streaming.runner import StreamJob, batch_timestamp
from tierlake.warehouse import MAIN, Lakehouse, Table
from tierlake.warehouse.transaction import Transaction


def accepted_table(spec: Spec) -> Table:
    """Return the table definition for valid rows: the spec's columns plus each row's position in the stream."""
    schema = spec.table.schema.toNullable().add(spec.source.position, "long")
    return Table.holding(f"{spec.table.name}_accepted", schema)


def validation_job(
    lake: Lakehouse,
    spec: Spec,
    records: DataFrame,
    destination: DataFrame,
    branch: str = MAIN,
    clock: Clock = utc_now,
) -> StreamJob:
    """Append valid rows to the accepted table and invalid rows, with their errors, to its rejects table.

    Rows are ordered by arrival, then by position within a micro-batch. A unique key is accepted only once:
    it is rejected if it appears in ``destination`` or in any earlier row, regardless of that row's validity
    or age. The state store tracks the first occurrence of every key, so stored tables are never rescanned.
    ``destination`` is read once, when the job first starts.
    """
    target_table = accepted_table(spec)
    position = spec.source.position
    num_keys = len(unique_keys(spec))
    stream_df = records.withColumn("_key_no", F.lit(None).cast("int"))
    if num_keys:
        keys_df = _explode_unique_keys(
            prepare(records, spec, clock()), spec, named(position)
        )
        # Destination keys have a null position, so they sort before all other keys in the first micro-batch.
        keys_df = keys_df.union(
            _stream_destination_keys(
                lake, f"_streams/{target_table.name}-keys", destination, spec
            )
        )
        state_df = (
            keys_df.withColumn("piece", batch_timestamp())
            .groupBy("_key_no", "key")
            .agg(
                F.min(F.struct("piece", "position")).alias("first"),
                F.max("piece").alias("piece"),
            )
        )
        new_keys_df = state_df.filter(
            "first.piece = piece AND first.position IS NOT NULL"
        )
        stream_df = stream_df.unionByName(
            new_keys_df.select("_key_no", F.col("first.position").alias(position)),
            allowMissingColumns=True,
        )

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with materialized(batch_df) as input_df:
            prepared_df = prepare(
                input_df.filter("_key_no IS NULL").drop("_key_no"), spec, clock()
            )
            first_occurrences = [
                input_df.filter(F.col("_key_no") == i).select(named(position))
                for i in range(num_keys)
            ]
            validated_df = validate(prepared_df, spec, claims=first_occurrences)
            transaction.append_sorted_out(
                target_table,
                rejects_table(target_table, spec, prepared_df),
                validated_df,
                is_invalid(),
            )

    return StreamJob(
        lake,
        target_table.name,
        stream_df,
        branch,
        target_table,
        write_batch,
        output_mode="update",
    )


def _explode_unique_keys(df: DataFrame, spec: Spec, position: Column) -> DataFrame:
    """Return ``_key_no``, ``key`` and ``position`` per input row and unique key, skipping keys with a null part."""
    keys = []
    for names, *_ in unique_keys(spec):
        parts = key_parts(spec, names)
        keys.append(
            F.when(
                all_of(part.isNotNull() for part in parts),
                F.array(*(part.cast("string") for part in parts)),
            )
        )
    keys_df = df.select(
        F.posexplode(F.array(*keys)).alias("_key_no", "key"),
        position.cast("bigint").alias("position"),
    )
    return keys_df.filter("key IS NOT NULL")


def _stream_destination_keys(
    lake: Lakehouse, keys_dir: str, destination: DataFrame, spec: Spec
) -> DataFrame:
    """Return the destination's keys as a stream that emits all of them in its first micro-batch."""
    keys_df = _explode_unique_keys(destination, spec, F.lit(None))
    if not lake.root.exists(keys_dir):
        temp_dir = f"{keys_dir}-{uuid.uuid4().hex}"
        keys_df.write.parquet(lake.root.path(temp_dir))
        lake.root.rename(temp_dir, keys_dir)
    return lake.spark.readStream.schema(keys_df.schema).parquet(
        lake.root.path(keys_dir)
    )
