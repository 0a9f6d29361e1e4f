"""Test that a CSV file split at arbitrary byte offsets yields the original rows. All corruption is synthetic."""

import csv
import io
import json
import random
import shutil
import subprocess
import sys
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward_data, models
from tests.support import assert_rows_equal, create_df, rows_of
from tierlake import schemas as S
from tierlake.errors import MalformedFileError, CatalogConstraintError
from tierlake.plans import daily, deliveries
from tierlake.queries import RUN_TIME
from tierlake.sources import csv_pieces
from tierlake.sources.csv_files import write_csv
from tierlake.sources.csv_pieces import (
    CsvFile,
    read_csv_splits,
    read_split,
    require_valid_records,
)
from tierlake.sources.landing import ORDER_FEED
from tierlake.streaming import large_files
from tierlake.streaming.large_files import _create_split_data_source, ingest_large_csv
from tierlake.warehouse import Table

ORDERS = awkward_data.orders(random.Random(3))
NOTES = Table.declare("notes", {"id": S.INT, "note": S.STRING})
FIELDS = st.none() | st.text('a,;"\r\n é😀﻿\\', max_size=6)


def to_csv_bytes(columns, rows, line_end="\n", delimiter=","):
    def format_field(value):
        text = "" if value is None else str(value)
        can_omit_quotes = value != "" and not set(text) & {delimiter, '"', "\r", "\n"}
        return text if can_omit_quotes else '"' + text.replace('"', '""') + '"'

    return "".join(
        delimiter.join(map(format_field, row)) + line_end for row in [columns, *rows]
    ).encode()


def notes(spark, tmp_path, content, split_bytes=7):
    (tmp_path / "notes.csv").write_bytes(content)
    return read_csv_splits(
        spark, str(tmp_path / "notes.csv"), NOTES.schema, split_bytes
    )


def get_split_boundaries(file, start, split_bytes):
    ranges = (
        {
            "first": offset,
            **csv_pieces._ByteRange.of_range(
                file, offset, min(offset + split_bytes, file.size)
            ).readings(),
        }
        for offset in range(start.byte, file.size, split_bytes)
    )
    return list(csv_pieces._borders(file, start, ranges))


def read_split_records(file, boundaries):
    batches = (
        batch for split in pairwise(boundaries) for batch in read_split(file, *split)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@settings(deadline=None, max_examples=400)
@given(
    rows=st.lists(st.tuples(FIELDS, FIELDS, FIELDS), max_size=8),
    line_end=st.sampled_from(["\n", "\r\n", "\n\r\n\n"]),
    delimiter=st.sampled_from(",;"),
    omit_final_newline=st.booleans(),
    split_bytes=st.integers(1, 40),
)
def test_arbitrary_splits_yield_each_record_exactly_once(
    tmp_path_factory, rows, line_end, delimiter, omit_final_newline, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "cut.csv"
    content = to_csv_bytes("abc", rows, line_end, delimiter)
    path.write_bytes(
        b"\xef\xbb\xbf" + (content[: -len(line_end)] if omit_final_newline else content)
    )
    file = CsvFile.open(str(path), "abc", delimiter)
    records = read_split_records(
        file, get_split_boundaries(file, file.start, split_bytes)
    )
    assert records == [
        (record_no, None, None, *row) for record_no, row in enumerate(rows, 1)
    ]


def parse_reference_csv(text, num_columns):
    """Yield each record's number, error type, raw text and fields using Python's ``csv`` parser."""
    lines = text.splitlines(keepends=True)
    record_no = 0
    start_line = 0
    for fields in (reader := csv.reader(lines)):
        record_lines = lines[start_line : reader.line_num]
        start_line = reader.line_num
        try:
            error_type = (
                None
                if len(next(csv.reader(record_lines, strict=True))) == num_columns
                else "field_count"
            )
        except csv.Error:
            error_type = "quoting"
        if fields:
            record_no += 1
            yield (
                (record_no, error_type, "".join(record_lines)[:-1], *[""] * num_columns)
                if error_type
                else (record_no, "", "", *fields)
            )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from([*'a,"\n', '""', ',"', '"\n', "a,a\n"]), max_size=30).map(
        "".join
    ),
    st.integers(1, 20),
)
def test_quote_handling_matches_sequential_parser(tmp_path_factory, body, split_bytes):
    path = tmp_path_factory.getbasetemp() / "sloppy.csv"
    text = f"{body}\nthe,end\n"
    path.write_text(f"a,b\n{text}")
    file = CsvFile.open(str(path), "ab")
    if list(csv.reader(io.StringIO(text)))[-1] != ["the", "end"]:
        with pytest.raises(MalformedFileError, match="does not end"):
            get_split_boundaries(file, file.start, split_bytes)
    else:
        records = read_split_records(
            file, get_split_boundaries(file, file.start, split_bytes)
        )
        assert sorted(tuple(value or "" for value in row) for row in records) == list(
            parse_reference_csv(text, 2)
        )


@settings(deadline=None, max_examples=300)
@given(
    rows=st.lists(st.tuples(FIELDS, FIELDS), min_size=1, max_size=6),
    line_end=st.sampled_from(["\n", "\r\n"]),
    step=st.integers(1, 25),
    split_bytes=st.integers(2, 30),
)
def test_growing_file_yields_each_record_exactly_once(
    tmp_path_factory, rows, line_end, step, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "growing.csv"
    content = to_csv_bytes("ab", rows, line_end)[: -len(line_end)]
    records, last_offset, fingerprint = [], None, None
    for size in [*range(0, len(content) + 1, step), None]:
        path.write_bytes(content[:size])
        file = CsvFile.open(str(path), "ab", is_growing=size is not None)
        # Simulate a writer appending while the file is being read.
        path.write_bytes(content)
        assert not fingerprint or file.continues(fingerprint)
        if (
            len(
                boundaries := get_split_boundaries(
                    file, last_offset or file.start, split_bytes
                )
            )
            > 1
        ):
            records = records + read_split_records(file, boundaries)
            last_offset = boundaries[-1]
            fingerprint = file.stamp
    assert records == [
        (record_no, None, None, *row) for record_no, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    ("before", "was_growing", "after", "is_growing", "continues"),
    [
        (b"1,a\n", False, b"1,a\n2,b\n", True, True),
        (b"1,a\n2", True, b"1,a\n2,b", False, True),
        (b"1,a\n", False, b"1,a\n2,b\n", False, False),
        (b"1,a", False, b"1,ab\n", True, False),
        (b"1,a\n", True, b"1,x\n2,b\n", True, False),
        (b"1,a\n", True, b"1,x\n", True, False),
        (b"1,a\n2,b\n", True, b"1,a\n", True, False),
    ],
)
def test_only_appends_to_files_marked_growing_are_resumable(
    tmp_path, before, was_growing, after, is_growing, continues
):
    def write_and_open(content, growing):
        (tmp_path / "notes.csv").write_bytes(b"id,note\n" + content)
        return CsvFile.open(
            str(tmp_path / "notes.csv"), NOTES.columns, is_growing=growing
        )

    fingerprint = write_and_open(before, was_growing).stamp
    assert write_and_open(after, is_growing).continues(fingerprint) == continues


def test_tailing_growing_export_updates_gold(lake, tmp_path):
    path = tmp_path / "orders.csv"
    columns = S.DATED_ORDERS_BRONZE.columns
    for complete_count, content in (
        (99, to_csv_bytes(columns, ORDERS[:100])[:-4]),
        (len(ORDERS), to_csv_bytes(columns, ORDERS)[:-1]),
    ):
        path.write_bytes(content)
        daily.tail_order_export(
            lake,
            str(path),
            RUN_TIME,
            dated=True,
            finished=complete_count == len(ORDERS),
            piece_bytes=3000,
        )
        numbered_rows = [
            (record_no, *row)
            for record_no, row in enumerate(ORDERS[:complete_count], 1)
            if None not in row
        ]
        assert_rows_equal(
            lake.read("orders_bronze", S.BRONZE, columns=["record_no", *columns]),
            numbered_rows,
        )
        amounts = [row[3] for row in models.silver_orders(ORDERS[:complete_count])]
        totals_df = lake.read(S.ORDER_ANALYTICS, S.GOLD).agg(
            F.sum("total_orders"), F.sum("total_revenue")
        )
        assert_rows_equal(totals_df, [(len(amounts), sum(amounts))])
    assert daily.tail_order_export(lake, str(path), RUN_TIME, dated=True) == (0, 0)


def test_quarantines_rejects_without_sorting_or_modifying_caller_session(
    lake, tmp_path, monkeypatch
):
    sessions = []
    original_append = large_files._append
    partitioned_path = str(tmp_path / "sides")

    def append_spy(transaction, table, records_df):
        sessions.append(records_df.sparkSession)
        return original_append(transaction, table, records_df)

    def write_plan_has_sort(session):
        session.read.parquet(partitioned_path).createOrReplaceTempView("sides")
        (plan,) = session.sql(
            "EXPLAIN INSERT INTO sides SELECT id, int(id % 2) FROM range(4)"
        ).first()
        session.catalog.dropTempView("sides")
        assert "WriteFiles" in plan
        return "Sort [" in plan

    monkeypatch.setattr(large_files, "_append", append_spy)
    (tmp_path / "notes.csv").write_bytes(b"id,note\n1,a\nx,b\n3,c\n4\n5,e\n")
    assert ingest_large_csv(lake, NOTES, str(tmp_path / "notes.csv")) == (3, 2)
    assert_rows_equal(
        lake.read("notes", S.BRONZE, columns=["id", "note"]),
        [(1, "a"), (3, "c"), (5, "e")],
    )
    assert_rows_equal(
        lake.read("notes_rejects", S.BRONZE, columns=["record_no", "fault"]),
        [(2, "id"), (4, "field_count")],
    )
    lake.spark.range(1).withColumn("side", F.lit(0)).write.partitionBy("side").parquet(
        partitioned_path
    )
    assert [write_plan_has_sort(session) for session in (*sessions, lake.spark)] == [
        False,
        True,
    ]


def test_quotes_in_unquoted_fields_are_literal_and_unclosed_quote_extends_to_next_quote(
    spark, tmp_path
):
    records_df = notes(
        spark,
        tmp_path,
        b'id,note\n1,5" nail\n2,"a\nb"\n3,"open\n4,b\n5,"c"\n6,6"" nail"\n',
    )
    assert rows_of(records_df) == [
        (1, 1, '5" nail', None, None),
        (2, 2, "a\nb", None, None),
        (3, None, None, "quoting", '3,"open\n4,b\n5,"c"'),
        (4, 6, '6"" nail"', None, None),
    ]


def test_multiline_csv_is_read_by_multiple_tasks(spark, tmp_path):
    write_csv(create_df(spark, ORDERS, ORDER_FEED), str(tmp_path / "an export"))
    records_df = read_csv_splits(
        spark, str(tmp_path / "an export"), ORDER_FEED.schema, piece_bytes=1500
    )
    assert_rows_equal(
        records_df,
        [(record_no, *row, None, None) for record_no, row in enumerate(ORDERS, 1)],
    )
    rows_per_partition = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(rows_per_partition) > 10 and max(rows_per_partition) < 30


def test_malformed_records_retain_record_number_and_raw_text(spark, tmp_path):
    records_df = notes(
        spark,
        tmp_path,
        b'id,note\n1,"a\nb"\n2\n3,a,b\r\nx,"c,d"\n5,a\rb\n6,\xff\n"",""\n',
    )
    assert rows_of(records_df.drop("record")) == [
        (1, 1, "a\nb", None),
        (2, None, None, "field_count"),
        (3, None, None, "field_count"),
        (4, None, "c,d", "id"),
        (5, None, None, "field_count"),
        (6, 6, None, "note"),
        (7, None, "", None),
    ]
    assert rows_of(records_df.filter("record_no IN (3, 4)"), "record") == [
        ("3,a,b",),
        ('x,"c,d"',),
    ]
    with pytest.raises(Exception, match=r"record \d is malformed"):
        require_valid_records(records_df).collect()


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"note,id\n", "has the header"),
        (b'id,note\n1,5" nail\n2,"open\n', "record at byte 18 .* does not end"),
        (b'id,note\n1,a\n2,"open\n3,b\n', "record at byte 12 .* does not end"),
    ],
)
def test_header_mismatch_or_unterminated_record_raises(
    spark, tmp_path, content, complaint
):
    with pytest.raises(MalformedFileError, match=complaint):
        notes(spark, tmp_path, content)


@pytest.mark.parametrize("content", [b"", b"id,note", b"id,note\n\n\r\n"])
def test_files_without_records(spark, lake, tmp_path, content):
    assert notes(spark, tmp_path, content).count() == 0
    assert ingest_large_csv(lake, NOTES, str(tmp_path / "notes.csv")) == (0, 0)
    assert lake.read(NOTES, S.BRONZE).count() == 0


def test_ingestion_resumes_mid_file_with_different_split_size(lake, tmp_path):
    def crash_midway(progress):
        if progress > 0.3:
            raise ConnectionError("made-up crash")

    def read_bronze(name):
        return lake.read(name, S.BRONZE, columns=["record_no", *table.columns])

    table = S.DATED_ORDERS_BRONZE
    path = tmp_path / "orders.csv"
    path.write_bytes(to_csv_bytes(table.columns, ORDERS))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_large_csv(
            lake,
            table,
            str(path),
            piece_bytes=1500,
            pieces_at_once=3,
            after_commit=crash_midway,
        )
    counts_at_crash = [
        read_bronze(name).count() for name in ("orders_bronze", "orders_bronze_rejects")
    ]
    assert (
        0.3 < sum(counts_at_crash) / len(ORDERS) < 0.5
        and "batch 1" in lake.catalog.resolve(S.BRONZE).message
    )

    assert sum(ingest_large_csv(lake, table, str(path), piece_bytes=2777)) == len(
        ORDERS
    ) - sum(counts_at_crash)
    numbered_rows = [(record_no, *row) for record_no, row in enumerate(ORDERS, 1)]
    assert_rows_equal(
        read_bronze("orders_bronze"), [row for row in numbered_rows if None not in row]
    )
    assert_rows_equal(
        read_bronze("orders_bronze_rejects"),
        [row for row in numbered_rows if None in row],
    )

    refs_before = lake.catalog.refs()
    (tmp_path / "moved").mkdir()
    assert ingest_large_csv(lake, table, shutil.copy(path, tmp_path / "moved")) == (
        0,
        0,
    )
    path.write_bytes(to_csv_bytes(table.columns, ORDERS + ORDERS[:1]))
    with pytest.raises(CatalogConstraintError, match="has changed"):
        ingest_large_csv(lake, table, str(path))
    assert lake.catalog.refs() == refs_before


def test_rollback_resets_offset_and_reload_rejects_withdrawn_dates(lake, tmp_path):
    table = S.DATED_ORDERS_BRONZE
    path = tmp_path / "orders.csv"
    rows = [row for row in ORDERS if None not in row]
    path.write_bytes(to_csv_bytes(table.columns, rows))
    assert ingest_large_csv(lake, table, str(path)) == (len(rows), 0)
    lake.rollback(S.BRONZE, lake.catalog.resolve(S.BRONZE).parent_id)
    deliveries.withdraw(lake, table, [rows[0][-1]])
    withdrawn_count = sum(row[-1] == rows[0][-1] for row in rows)
    assert ingest_large_csv(lake, table, str(path)) == (
        len(rows) - withdrawn_count,
        withdrawn_count,
    )


def test_ingestion_fails_when_concurrent_job_advances_offset(lake, tmp_path):
    def advance_offset(progress):
        with lake.transaction(
            S.BRONZE, "What a second job would commit"
        ) as transaction:
            fingerprint, byte_offset, record_count = json.loads(
                transaction.version("notes").marks["position_in:notes.csv"]
            )
            transaction.mark(
                "notes",
                "position_in:notes.csv",
                json.dumps([fingerprint, byte_offset + 4, record_count + 1]),
            )

    (tmp_path / "notes.csv").write_bytes(b"id,note\n1,a\n2,b\n3,c\n")
    with pytest.raises(StreamingQueryException, match="another job has moved"):
        ingest_large_csv(
            lake,
            NOTES,
            str(tmp_path / "notes.csv"),
            4,
            pieces_at_once=1,
            after_commit=advance_offset,
        )
    assert rows_of(lake.read("notes", S.BRONZE), "id") == [(1,)]


def test_data_source_unpickles_without_tierlake_installed(tmp_path):
    script = "import pickle, sys; sys.modules['tierlake'] = None; pickle.load(sys.stdin.buffer).name()"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(_create_split_data_source()),
        cwd=tmp_path,
        check=True,
    )
