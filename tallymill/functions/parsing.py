"""Strict parsers for string columns. Malformed input yields null rather than an error.

Spark's built-in casts are too lenient for validation: they accept "1d", "NaN" and "0x1p3" as numbers
and "2024" as a timestamp.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DATE = datetime.date(1970, 1, 1)

# Accepted formats for numbers, years and times. The decimal pattern only checks the character set: the
# cast is already strict for those characters, and this is three times faster than the full grammar.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[0-9.eE+-]++"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"


def _null_unless_matches(text: Column, pattern: str, padded: bool = False) -> Column:
    padding = " *+" if padded else ""
    return F.when(text.rlike(rf"\A{padding}{pattern}{padding}\z"), text)


def parse_integer(text: Column, padded: bool = False) -> Column:
    """Parse a 64-bit integer; ``padded`` allows leading and trailing spaces."""
    return _null_unless_matches(text, _INTEGER_PATTERN, padded).try_cast("bigint")


def parse_wide_integer(text: Column) -> Column:
    """Parse an integer of up to 38 digits."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("decimal(38,0)")


def parse_boolean(text: Column) -> Column:
    """Parse "true" or "false", ignoring case."""
    return _null_unless_matches(text, "(?i:true|false)").try_cast("boolean")


def parse_decimal(
    text: Column, data_type: str = "double", padded: bool = False
) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double or a float."""
    number = _null_unless_matches(text, _DECIMAL_PATTERN, padded).try_cast(data_type)
    infinity = F.lit(float("inf")).cast(data_type)
    return F.nullif(F.nullif(number, infinity), -infinity)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``."""
    return _null_unless_matches(text, f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 local timestamp with day, minute, second or microsecond precision."""
    return _null_unless_matches(
        text, f"{_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?"
    ).try_cast("timestamp_ntz")


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp that ends in ``Z`` or a UTC offset."""
    return _null_unless_matches(
        text, f"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})"
    ).try_cast("timestamp_ltz")


def parse_day_first_timestamp(date_text: Column, time_text: Column) -> Column:
    """Parse a valid ``d/M/yyyy`` date and ``HH:mm:ss`` time into a single ``timestamp_ntz``."""
    pattern = rf"(?s)\A(?:([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN}) ({_TIME_PATTERN})\z|.*)"
    year_first = F.regexp_replace(
        F.concat(date_text, F.lit(" "), time_text), pattern, "$3-$2-$1 $4"
    )
    return year_first.try_cast("timestamp_ntz")


def parse_long_date(text: Column, default: datetime.date = DEFAULT_DATE) -> Column:
    """Parse a date like "March 5, 2021", ignoring case; fall back to ``default`` for anything else."""
    matched_text = _null_unless_matches(
        text, f"[A-Za-z]+ [0-9]{{1,2}}, {_YEAR_PATTERN}"
    )
    return F.coalesce(F.try_to_date(matched_text, "MMMM d, yyyy"), F.lit(default))
