"""Strict parsers for string columns in the exports. Each returns null for invalid input.

Spark's casts are lenient: they trim whitespace and accept `2023`, `1.0d` or `today`. Each parser
therefore validates the full string against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, regexp_extract, replace, when

from tallyhouse.tables import AMOUNT, TIME

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NA", "NULL", "NaN")

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d|{_YEAR}/\d\d/\d\d|\d\d/\d\d/{_YEAR}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE = r"Z|[+-]\d\d(?::\d\d)?"
_TIMESTAMP = rf"\A(?:{_DATE})(?:[ T]{_TIME}(?:{_ZONE})?)?\z"
_INTEGER = r"\A[+-]?\d+\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def null_if_missing(text: Column) -> Column:
    """Replace values in `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_timestamp(text: Column) -> Column:
    """Parse a string as a timezone-naive timestamp, truncated to microseconds.

    Accepts `yyyy-MM-dd`, `yyyy/MM/dd` or `MM/dd/yyyy`, optionally followed by a space or `T` and a
    time (default: midnight). Any UTC offset is discarded without conversion, so the date never
    shifts.
    """
    iso_date = when(
        text.substr(3, 1) == "/",
        concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)),
    ).otherwise(replace(text.substr(1, 10), lit("/"), lit("-")))
    time_part = regexp_extract(text, r"\A.{10}([ T][\d:.]+)", 1)
    return when(text.rlike(_TIMESTAMP), concat(iso_date, time_part).try_cast(TIME))


def parse_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse an optionally signed integer as type `kind`, returning null on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast(kind))


def parse_amount(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent, rounding half up to eight places."""
    # Rescaling a value such as 1e-999999999 would stall the task, so replace it with zero first.
    rounds_to_zero = text.rlike("[eE]") & (F.abs(text.try_cast("double")) < 1e-10)
    return when(
        text.rlike(_NUMBER), when(rounds_to_zero, "0").otherwise(text).try_cast(AMOUNT)
    )


def parse_as(text: Column, kind: str) -> Column:
    """Parse a string as one of the declared column types."""
    if kind == TIME:
        return parse_timestamp(text)
    if kind == AMOUNT:
        return parse_amount(text)
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    return text.try_cast(kind)
