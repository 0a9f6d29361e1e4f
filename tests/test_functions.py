from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import NAN, create_df, rows_of
from tierlake.functions import columns, dates, draws, numbers, parsing, text


def assert_function_results(spark, function, cases, data_type="string"):
    """Assert that ``function`` maps each input in ``cases`` to its expected result."""
    input_df = create_df(
        spark, list(enumerate(cases)), f"number int, value {data_type}"
    )
    results = dict(input_df.select("number", function(F.col("value"))).collect())
    assert {value: results[index] for index, value in enumerate(cases)} == cases


def test_whitespace_matches_unicode_white_space_property(spark):
    code_points_df = spark.range(1, 0x3100).select(
        F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c")
    )
    whitespace_df = code_points_df.filter(text.remove_white_space(F.col("c")) == "")
    assert "".join(sorted(row.c for row in whitespace_df.collect())) == text.WHITE_SPACE


def test_normalize_label_lowercases_and_trims(spark):
    cases = {
        "\t Completed\n": "completed",
        "\xa0ON  HOLD\u3000": "on  hold",
        "a\u200b": "a\u200b",
        " ": "",
        None: None,
    }
    assert_function_results(spark, text.normalize_label, cases)


def test_email_domain_preserves_case_and_matches_only_last_line(spark):
    cases = {"A@b@Shop.Test": "b@Shop.Test", "a@x\nb@Y": "Y", "a@x\r": "x\r", "@@": "@"}
    assert_function_results(
        spark,
        text.email_domain,
        {**cases, **dict.fromkeys(["nobody", "a@", "a@x\n", "a@x\ny", "", None])},
    )


def test_email_validity(spark):
    valid = ["a@b.c", "é@ü.名", "a@..c", "a@b..", "a" * 100_000 + "@b.c"]
    invalid = [
        "",
        "a@b",
        "@b.c",
        "a@.c",
        "a@c.",
        "a.b@c",
        "a@b@c.d",
        "a b@c.d",
        "a@b.c\n",
    ]
    assert_function_results(
        spark,
        text.is_valid_email,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False), None: None},
    )


def test_format_padded_id_pads_without_truncating(spark):
    assert_function_results(
        spark,
        lambda n: text.format_padded_id("ORD", n, 6),
        {7: "ORD000007", 1234567: "ORD1234567"},
        "bigint",
    )


@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            parsing.parse_integer,
            {"12": 12, "+007": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1},
            [
                "12.7",
                "12.0",
                "n/a",
                " 12",
                "12\n",
                "\uff11\uff12",
                "9223372036854775808",
                "",
                "-",
            ],
        ),
        (
            parsing.parse_decimal,
            {"-1.50": -1.5, "007": 7.0},
            ["1.", ".5", "+1", "1e3", "NaN", "$49.90", "1d"],
        ),
        (
            parsing.parse_boolean,
            {"TRUE": True, "fAlSe": False},
            ["yes", "t", "1", " true", "fal\u017fe"],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-1", "2024", "0000-01-01"],
        ),
        (
            parsing.parse_time,
            {
                "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
                "0001-01-01T00:00:00.25": datetime(1, 1, 1, 0, 0, 0, 250000),
            },
            [
                "2024-01-01 00:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T00:00:60",
                "2024-01-01T00:00:00.1234567",
            ],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(spark, parse, readable, unreadable):
    assert_function_results(
        spark, parse, {**readable, **dict.fromkeys([*unreadable, None])}
    )


def test_nan_is_neither_positive_nor_finite(spark):
    infinity = float("inf")
    assert_function_results(
        spark,
        numbers.is_positive,
        {1e-300: True, infinity: True, 0.0: False, NAN: False, None: None},
        "double",
    )
    assert_function_results(
        spark,
        numbers.is_finite,
        {-1e308: True, infinity: False, -infinity: False, NAN: False},
        "double",
    )


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    date_parts = dates.calendar_parts(
        dates.timestamp_ntz_literal(datetime(2024, 3, 31, 23, 59))
    )
    result_df = spark.range(1).select(
        dates.timestamp_ntz_literal(dst_gap_timestamp),
        dates.days_after(date(2024, 3, 9), F.lit(2)),
        *date_parts.values(),
    )
    assert rows_of(result_df) == [
        (dst_gap_timestamp, datetime(2024, 3, 11), 2024, 3, 1)
    ]


def test_uniform_to_int_covers_exact_inclusive_range(spark):
    samples_df = spark.range(2000).select(
        draws.uniform_to_int(draws.uniform(1, "a", F.col("id")), -2, 3).alias("n")
    )
    assert rows_of(samples_df.distinct()) == sorted(
        [(n,) for n in range(-2, 4)], key=repr
    )


def test_column_names_and_sql_literals_escape_special_characters(spark):
    name, value = "a.b `c`", "it's \\ here"
    result_df = (
        spark.range(1)
        .select(F.expr(columns.sql_text(value)).alias(name))
        .select(columns.named(name))
    )
    assert rows_of(result_df) == [(value,)]
