"""Type casts whose results do not depend on the session's ANSI mode or time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

SECONDS_PER_DAY = 86_400


def as_flag(number: Column) -> Column:
    """Cast a number to boolean: 0 is false, any other number is true and null stays null."""
    return number.cast("boolean")


def spelled_integer(text: Column) -> Column:
    """Parse a string of ASCII digits as a 64-bit integer, returning null if it is invalid.

    A sign, leading zeros and surrounding spaces are allowed. A plain cast would also accept tabs
    and, depending on ANSI mode, either raise on ``12.0`` or parse it as 12.
    """
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
