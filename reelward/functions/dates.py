"""Parse date strings, epoch seconds and month names independently of the session time zone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelward.functions.columns import array_literal

# Spanish month names, in calendar order.
MONTH_NAMES = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_SECONDS_PER_DAY = 86_400
# 0001-01-01 00:00:00 and 9999-12-31 23:59:59, in Unix epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as a date, or null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse the formats ``parse_date`` accepts as a UTC timestamp, defaulting to midnight."""
    with_zone = F.concat(F.rpad(text, 19, " 00:00:00"), F.lit("Z"))
    return F.when(text.rlike(_DATE_PATTERN), with_zone.try_cast("timestamp"))


def epoch_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def epoch_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(seconds) / _SECONDS_PER_DAY).cast("int")
    )


def month_number(name: Column) -> Column:
    """Map a full Spanish month name (case-insensitive) to 1-12, or null if unrecognized."""
    month_map = F.map_from_arrays(
        array_literal(MONTH_NAMES, "string"), F.expr("sequence(1, 12)")
    )
    return F.try_element_at(
        month_map, F.translate(name, ascii_lowercase, ascii_uppercase)
    )


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
