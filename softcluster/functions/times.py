"""Weeks and hours in UTC, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
WEEK_SECONDS = 7 * 24 * HOUR_SECONDS
#: 1970-01-05, the first Monday after the epoch.
FIRST_MONDAY = 4 * 24 * HOUR_SECONDS


def week_number(at: Column) -> Column:
    """Weeks from the first Monday after the epoch to that of ``at``; they start on Monday 00:00 UTC."""
    return F.floor((F.unix_seconds(at) - FIRST_MONDAY) / WEEK_SECONDS)


def week_start(number: Column) -> Column:
    """The Monday on which week ``number`` starts."""
    return F.timestamp_seconds(number * WEEK_SECONDS + FIRST_MONDAY)


def hour_of_day(at: Column) -> Column:
    """0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(at) / HOUR_SECONDS), F.lit(24)).cast("int")
