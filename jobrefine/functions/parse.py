"""Tolerant parsers: bad text becomes null, nothing raises under ANSI mode.

Date arithmetic goes through epoch numbers, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with optional exponent and surrounding
# white space.  Group 1 is the number itself.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EPOCH_SECONDS = r"^-?[0-9]{1,11}$"
MICROS_PER_DAY = 86_400_000_000


def parse_decimal_text(c: Column) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double"))


def parse_iso_timestamp(c: Column) -> Column:
    """ISO-8601 text with offset to a timestamp; unparseable text gives null."""
    return F.try_to_timestamp(c)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_seconds_date(n: Column) -> Column:
    """UTC date of a count of epoch seconds."""
    return F.date_from_unix_date(F.floor(n / F.lit(86_400)).cast("int"))


def parse_posted_date(c: Column) -> Column:
    """Posting date from mixed text.

    The first ten characters as a valid ``yyyy-MM-dd`` date (a time part or
    offset after them is ignored); otherwise the whole text as an integer of at
    most 11 digits read as epoch seconds; otherwise null.
    """
    prefix = F.substring(c, 1, 10)
    as_date = F.when(prefix.rlike(ISO_DATE_PREFIX), F.try_to_date(prefix, "yyyy-MM-dd"))
    as_epoch = F.when(c.rlike(EPOCH_SECONDS), epoch_seconds_date(c.try_cast("long")))
    return F.coalesce(as_date, as_epoch)
