"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts accept padding, exponents, partial dates and words such as ``yes``. To surface
such values, the input is validated against a pattern before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_integer(text: Column, allow_plus: bool = True) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(
        text, "[+-]?[0-9]++" if allow_plus else "-?[0-9]++", "bigint"
    )


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional leading minus and optional fractional part as a double."""
    return _cast_if_matches(text, r"-?[0-9]++(?:\.[0-9]++)?", "double")


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional sign and exponent, as found in JSON and most exports."""
    number = _cast_if_matches(
        text, r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?", "double"
    )
    return F.when(F.abs(number) < float("inf"), number)


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return _cast_if_matches(text, "(?i)true|false", "boolean")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(
    text: Column, separator: str = "T", allow_fraction: bool = True
) -> Column:
    """Parse a TIMESTAMP_NTZ such as ``2024-03-05T14:07:09.25``, with up to microsecond precision."""
    fraction = r"(?:\.[0-9]{1,6})?" if allow_fraction else ""
    return _cast_if_matches(
        text, f"{_DATE_PATTERN}{separator}{_TIME_PATTERN}{fraction}", "timestamp_ntz"
    )


def parse_timestamp_with_format(text: Column, pattern: str) -> Column:
    """Parse a TIMESTAMP_NTZ using the Spark datetime ``pattern``."""
    # Parse with an explicit UTC offset so the session time zone and its DST gaps have no effect.
    timestamp = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
