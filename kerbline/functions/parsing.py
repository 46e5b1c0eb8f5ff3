"""Strict parsers for the string fields of a collision record.

Each returns null for invalid input, regardless of the session's ANSI mode, parser policy or time
zone. Spark's own casts are more lenient (``1d`` is a double, ``2020`` a date), so the format is
validated before casting.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_ISO_DATE_START = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_CLOCK_TIME = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def parse_count(column: str) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return _parse_number(column, _INTEGER, "INT")


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return _parse_number(column, _INTEGER, "BIGINT")


def parse_coordinate(column: str) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    number = _parse_number(column, _DECIMAL, "DOUBLE")
    return F.when(F.abs(number) < float("inf"), number)


def _parse_number(column: str, pattern: str, sql_type: str) -> Column:
    # Fast path: nearly all counts are one character long, where the cast alone is strict enough.
    is_parseable = f"octet_length(`{column}`) = 1 OR `{column}` RLIKE r'{pattern}'"
    return F.expr(
        f"CASE WHEN {is_parseable} THEN try_cast(`{column}` AS {sql_type}) END"
    )


def date_prefix(text: Column | str) -> Column:
    """The date part of ISO timestamp text such as ``2024-05-06T00:00:00.000``."""
    return F.substring(text, 1, len("yyyy-MM-dd"))


def parse_feed_date(text: Column | str) -> Column:
    """Parse a valid calendar date from a ``yyyy-MM-dd`` prefix."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_START), date_prefix(text).try_cast("date"))


def parse_export_date(text: Column | str) -> Column:
    """Parse a valid calendar date formatted exactly as ``MM/dd/yyyy``."""
    text = as_column(text)
    # Casting an ISO string is twice as fast as parsing with a format pattern.
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_US_DATE), iso_date.try_cast("date"))


def parse_minute_of_day(text: Column | str) -> Column:
    """Parse ``H:mm`` or ``HH:mm`` (0:00 to 23:59) into minutes since midnight."""
    text = as_column(text)
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minute = F.substring_index(text, ":", -1).try_cast("int")
    return F.when(text.rlike(_CLOCK_TIME), hour * 60 + minute)


def event_timestamp(date: Column | str, time_text: Column | str) -> Column:
    """Combine a date and a time string into a local timestamp; null unless both are valid.

    The result has no time zone, so 02:30 stays 02:30 even in a daylight saving gap.
    """
    midnight = as_column(date).cast("timestamp_ntz")
    return midnight + F.expr("INTERVAL 1 MINUTE") * parse_minute_of_day(time_text)


def date_literal(day: datetime.date | None) -> Column:
    """Return a date literal that keeps its type when null."""
    return F.lit(day and day.isoformat()).cast("date")
