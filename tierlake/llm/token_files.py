"""Store tokenized corpora as Arrow files that a trainer can memory-map for random access.

Documents are range-partitioned by ``doc_id``, and one task tokenizes and writes each range as a
*shard*. Token ids are concatenated across documents and packed into fixed-length sequences; only the
last sequence of a shard is padded. The output folder holds Arrow IPC files and a manifest:

``shard-N.arrow``
    One row per sequence, in batches of equal size, with three fixed-size lists: ``input_ids``,
    ``attention_mask`` (false on padding) and ``document_start`` (true on a document's first token).
``shard-N.index.arrow``
    The ``doc_id`` and ``n_tokens`` of the shard's documents, in order.
``manifest.json``
    The shards and their sizes. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.errors import TierlakeError
from tierlake.files import Folder
from tierlake.frames import create_local_df
from tierlake.llm.cluster import (
    compute_corpus_size,
    select_id_and_text,
    compute_id_boundaries,
    id_range_index,
    get_shuffle_partitions,
)
from tierlake.llm.tokens import Encoding
from tierlake.llm.words import rebatch_by_size, counts_to_offsets
from tierlake.tasks import create_file, open_file, distribute_package

MANIFEST_FILE = "manifest.json"
_TOKENS_PER_BATCH = 1 << 20
_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


class Sequence(NamedTuple):
    """One training example. The ids are a zero-copy view of the file; the masks stay bit-packed."""

    input_ids: np.ndarray
    attention_mask: pa.BooleanArray
    document_start: pa.BooleanArray


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 256 << 20,
) -> list[dict]:
    """Tokenize each document, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``location`` must be a folder that all executors can access through ``pyarrow.fs``; a completed corpus
    there raises an error. ``shard_bytes`` is the target text size per shard. Returns the manifest's shards.

    Null or empty text produces only ``end_id``, and long text spans as many sequences as needed.
    Rows with a null id sort first. Rows with duplicate ids are all written, ordered by text.
    Empty input produces a manifest with no shards. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    folder = Folder(spark, location)
    if folder.exists(MANIFEST_FILE):
        raise TierlakeError(f"{location} already holds token files")
    encoding = Encoding.load(spark, tokenizer, end_id)
    uri = folder.uri
    size = compute_corpus_size(docs)
    boundaries = compute_id_boundaries(
        docs,
        size.rows,
        size.shards(shard_bytes, at_least=get_shuffle_partitions(spark)),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, group in groupby(_split_by_shard(batches), itemgetter(0)):
            stats = _write_shard(
                uri, shard, map(itemgetter(1), group), encoding, sequence_length
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard, **stats}])

    sharded_df = docs.withColumn("shard", id_range_index(F.col("doc_id"), boundaries))
    sorted_df = sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("shard", "doc_id", "text")
    stats_df = sorted_df.mapInArrow(
        write_partition, "shard bigint, documents bigint, tokens bigint"
    )
    shards = [row.asDict() for row in sorted(stats_df.collect())]
    manifest = {"sequence_length": sequence_length, "end_id": end_id, "shards": shards}
    folder.write_bytes(MANIFEST_FILE, json.dumps(manifest).encode())
    return shards


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is binary and holds little-endian unsigned 32-bit integers.
    """
    distribute_package(spark)
    folder = Folder(spark, location)
    uri = folder.uri
    shards = json.loads(folder.read_text(MANIFEST_FILE))["shards"]
    starts = accumulate((shard["tokens"] for shard in shards), initial=0)
    task_rows = [
        (partition_id, shard["shard"], start)
        for partition_id, (shard, start) in enumerate(zip(shards, starts))
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from TokenShard(uri, row["shard"]).documents(row["start"])

    tasks_df = create_local_df(
        spark, task_rows, "place int, shard bigint, start bigint"
    )
    return tasks_df.repartitionById(max(len(shards), 1), "place").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


class TokenShard:
    """Random-access reader for one shard's sequences. Does not require Spark; local files are memory-mapped."""

    def __init__(self, location: str, shard: int):
        self._location, self._shard = location, shard
        self._file = _open_ipc_reader(location, f"shard-{shard:06d}.arrow")
        self._rows_per_batch = self._file.get_batch(0).num_rows

    def __len__(self) -> int:
        last_index = self._file.num_record_batches - 1
        return (
            last_index * self._rows_per_batch
            + self._file.get_batch(last_index).num_rows
        )

    def __getitem__(self, number: int) -> Sequence:
        if not 0 <= number < len(self):
            raise IndexError(number)
        batch_index, row = divmod(number, self._rows_per_batch)
        ids, attention_mask, start_mask = (
            column[row].values for column in self._file.get_batch(batch_index).columns
        )
        return Sequence(ids.to_numpy(zero_copy_only=True), attention_mask, start_mask)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, end)``, which may span multiple sequences."""
        batch_tokens = (
            self._rows_per_batch * self._file.schema.field("input_ids").type.list_size
        )
        batches = (
            self._file.get_batch(i)
            for i in range(start // batch_tokens, (end - 1) // batch_tokens + 1)
        )
        ids = np.concatenate(
            [batch["input_ids"].values.to_numpy() for batch in batches]
        )
        return ids[start % batch_tokens :][: end - start]

    def documents(self, start: int) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``read_token_files`` rows, given the shard's global token offset ``start``."""
        index_reader = _open_ipc_reader(
            self._location, f"shard-{self._shard:06d}.index.arrow"
        )
        batch_offset = 0
        for batch in map(
            index_reader.get_batch, range(index_reader.num_record_batches)
        ):
            offsets = counts_to_offsets(batch["n_tokens"].to_numpy())
            ids = self.tokens(batch_offset, batch_offset + offsets[-1]).astype("<u4")
            columns = {
                "doc_id": batch["doc_id"],
                "start": start + batch_offset + offsets[:-1],
                "n_tokens": batch["n_tokens"],
                "token_ids": pa.array(
                    [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                    pa.binary(),
                ),
            }
            yield pa.record_batch(columns)
            batch_offset += offsets[-1]


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_size(batches):
        for shard, offset, count in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield int(shard), batch.slice(offset, count)


def _write_shard(
    uri: str,
    shard: int,
    batches: Iterable[pa.RecordBatch],
    encoding: Encoding,
    seq_len: int,
) -> dict:
    batch_tokens = max(_TOKENS_PER_BATCH // seq_len, 1) * seq_len
    ids = np.empty(0, encoding.dtype)
    start_mask = np.empty(0, bool)
    stats = {"documents": 0, "tokens": 0}
    with (
        _open_ipc_writer(
            uri,
            f"shard-{shard:06d}.arrow",
            _build_sequence_batch(ids, start_mask, seq_len).schema,
        ) as sequence_writer,
        _open_ipc_writer(
            uri, f"shard-{shard:06d}.index.arrow", _INDEX_SCHEMA
        ) as index_writer,
    ):
        for batch in batches:
            new_ids, counts = encoding.encode(batch["text"])
            new_start_mask = np.zeros(len(new_ids), bool)
            new_start_mask[counts_to_offsets(counts)[:-1]] = True
            index_writer.write_batch(
                pa.record_batch(
                    [batch["doc_id"], pa.array(counts)], schema=_INDEX_SCHEMA
                )
            )
            stats["documents"] += len(counts)
            stats["tokens"] += len(new_ids)
            ids, start_mask = np.concatenate([ids, new_ids]), np.concatenate(
                [start_mask, new_start_mask]
            )
            while len(ids) >= batch_tokens:
                sequence_writer.write_batch(
                    _build_sequence_batch(
                        ids[:batch_tokens], start_mask[:batch_tokens], seq_len
                    )
                )
                ids, start_mask = ids[batch_tokens:], start_mask[batch_tokens:]
        if len(ids):
            sequence_writer.write_batch(_build_sequence_batch(ids, start_mask, seq_len))
    return stats


def _build_sequence_batch(
    ids: np.ndarray, start_mask: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    columns = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_start": start_mask,
    }
    padded = {
        name: np.pad(values, (0, -len(ids) % seq_len))
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            name: pa.FixedSizeListArray.from_arrays(values, seq_len)
            for name, values in padded.items()
        }
    )


def _open_ipc_reader(location: str, name: str) -> pa.ipc.RecordBatchFileReader:
    return pa.ipc.open_file(open_file(f"{location}/{name}", mapped=True))


@contextmanager
def _open_ipc_writer(
    location: str, name: str, schema: pa.Schema
) -> Iterator[pa.ipc.RecordBatchFileWriter]:
    with (
        create_file(location, name) as stream,
        pa.ipc.new_file(stream, schema) as writer,
    ):
        yield writer
