"""Timestamp helpers that operate in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))


def add_days(instant: Column, days: int) -> Column:
    """Add fixed 24-hour days to a timestamp, ignoring daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + days * _MICROSECONDS_PER_DAY)
