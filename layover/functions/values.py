"""Parsers for the string columns of the raw layer.

Each returns null for malformed input, so a bad value never fails a job. Decimals, integers and GTFS times may be
padded with spaces; dates may not.
"""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MAX_EPOCH_SECONDS = 4_000_000_000

_DECIMAL_PATTERN = r"^ *[+-]?[0-9]{1,300}(?:\.[0-9]*)? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_UNSIGNED_INT_PATTERN = r"^ *[0-9]{1,18} *\z"
_GTFS_TIME_PATTERN = r"^ *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *\z"
_GTFS_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def date_literal(value: date | None) -> Column:
    """Build a date literal via a string, because dirty feeds contain years that Python cannot pass to the JVM."""
    return F.lit(value and value.isoformat()).cast("date")


def is_in(value: ColumnOrName, literals: Iterable) -> Column:
    """Apply ``isin``, converting dates with :func:`date_literal` so that any year is supported."""
    return to_column(value).isin(
        [date_literal(item) if isinstance(item, date) else item for item in literals]
    )


def is_present(text: ColumnOrName) -> Column:
    """Check that an id is neither null nor empty. Never returns null."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def present(text: ColumnOrName) -> Column:
    """Convert the empty string, which feeds use for an unset id, to null."""
    return F.when(to_column(text) != "", to_column(text))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def null_to_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def round_to_long(value: ColumnOrName) -> Column:
    """Round a double to the nearest long, half away from zero. Matches ``round`` without its slow decimal conversion.

    Adding exactly 0.5 would round the largest double below 0.5 up to 1, so that double is used as the offset instead.
    """
    return (to_column(value) + F.signum(value) * math.nextafter(0.5, 0)).cast("long")


def number(text: ColumnOrName) -> Column:
    """Parse a numeric string as a finite double. Plain decimals cannot overflow, so they skip the infinity check."""
    text = to_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN), value).when(
        text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def whole(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits as a long."""
    return F.when(
        to_column(text).rlike(_UNSIGNED_INT_PATTERN), to_column(text).try_cast("long")
    )


def clock(text: ColumnOrName) -> Column:
    """Parse a GTFS time (``H:MM:SS`` or ``HH:MM:SS``) to seconds. Hours may exceed 24 for trips after midnight."""
    trimmed = F.trim(text)
    hours = F.substring_index(trimmed, ":", 1).try_cast("long")
    minutes = F.substring(trimmed, -5, 2).try_cast("long")
    seconds = F.substring(trimmed, -2, 2).try_cast("long")
    return F.when(
        to_column(text).rlike(_GTFS_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def day(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if it is invalid.

    An eight-character string that casts to an eight-digit integer contains only digits. For days 1-28, which exist
    in every month, such strings take an arithmetic fast path that is much cheaper than the regex.
    """
    text = to_column(text)
    date_int = text.try_cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day_of_month = date_int % 100
    use_fast_path = (
        (F.octet_length(text) == 8)
        & (year >= 1000)
        & month.between(1, 12)
        & day_of_month.between(1, 28)
    )
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(use_fast_path, F.make_date(year, month, day_of_month)).when(
        text.rlike(_GTFS_DATE_PATTERN), iso_text.try_cast("date")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return F.when(
        to_column(text).rlike(_ISO_DATE_PATTERN), to_column(text).try_cast("date")
    )


def epoch(seconds: ColumnOrName) -> Column:
    """Return epoch seconds if in the valid range, otherwise null. This rejects zeros and millisecond timestamps."""
    return F.when(to_column(seconds).between(1, MAX_EPOCH_SECONDS), to_column(seconds))
