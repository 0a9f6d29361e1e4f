"""Performance tests for blame, which identifies the commits that changed a row."""

import re
from datetime import date

from tests.support import get_executed_plan, rows_of, write_source
from tierlake import Table
from tierlake.sources.landing import FILE_NAME, ORDER_FEED, read_feed
from tierlake.warehouse.changes import blame


def test_read_feed_derives_file_names_without_regex(spark, tmp_path):
    folder = tmp_path / "a landing"
    write_source(
        folder / "raw_orders.parquet", ORDER_FEED, [(*[None] * 6, date(2024, 1, 1))]
    )
    for location in (str(folder), f"file://{folder}/"):
        feed_df = read_feed(spark, location, ORDER_FEED)
        assert rows_of(feed_df, FILE_NAME) == [
            ("raw_orders.parquet/raw_orders.parquet",)
        ]
        assert "regexp" not in get_executed_plan(feed_df)
