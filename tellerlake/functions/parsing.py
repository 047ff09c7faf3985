"""Parse typed values from strings. Invalid input returns null, regardless of the session's ANSI mode.

Spark's casts are too permissive for feed data: `12:30` parses as a timestamp today and `1d` as a double. Each cast
is therefore guarded by a regex for its type. Leading and trailing spaces are always allowed and never change a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+(?:{pattern}) *+\z")


def _contains_only(text: Column, allowed_chars: str) -> Column:
    return F.ltrim(text, F.lit(allowed_chars)) == ""


def is_number(text: Column) -> Column:
    """Check whether the text is a decimal number with an optional sign, decimal point and exponent."""
    return _matches_pattern(text, rf"{_MANTISSA}(?:[eE][+-]?\d++)?")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as `data_type` (bigint or int). Return null if it is out of range."""
    value = F.when(_matches_pattern(text, r"[+-]?\d++"), text.try_cast("bigint"))
    if data_type == "bigint":
        return value
    # An overflowing cast throws and catches an exception, which is far more expensive than this range check.
    return F.when(value.between(-(2**31), 2**31 - 1), value).cast("int")


def parse_double(text: Column) -> Column:
    return F.when(is_number(text), text.try_cast("double"))


def read_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal, rounding half-up to the scale of `data_type`. Return null on overflow."""
    # Rescaling 1e-999999999 exactly would stall a task, so numbers with extreme exponents are parsed as doubles first.
    is_safe_cast = _contains_only(text, "0123456789.") | _matches_pattern(
        text, rf"{_MANTISSA}(?:[eE][+-]?0*[12]?\d)?"
    )
    return F.when(is_safe_cast, text.try_cast(data_type)).otherwise(
        parse_double(text).try_cast(data_type)
    )


def read_time(text: Column) -> Column:
    """Parse an ISO date, with an optional time of day and UTC offset, as a timestamp."""
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"),
        text.try_cast("timestamp"),
    )


def read_date(text: Column) -> Column:
    """Parse the date part of a valid date or timestamp as written, ignoring any UTC offset."""
    return F.when(
        _matches_pattern(text, _DATE_PATTERN) | read_time(text).isNotNull(),
        text.try_cast("date"),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark type. For `date`, values with a time of day are rejected, not truncated."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "date":
            return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))
        case "timestamp":
            return read_time(text)
        case "boolean":
            return F.when(
                F.lower(F.trim(text)).isin("true", "false"), text.try_cast("boolean")
            )
        case _ if data_type.startswith("decimal"):
            return read_decimal(text, data_type)
    raise ValueError(f"text cannot be read as {data_type}")


def require_parsed(parsed: Column, raw: Column, name: str) -> Column:
    """Return `parsed`, failing the query if it is null but `raw` is not. The error message contains no row data."""
    return F.when(
        parsed.isNull() & raw.isNotNull(), F.raise_error(f"unreadable value in {name}")
    ).otherwise(parsed)
