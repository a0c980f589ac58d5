"""Calendar checks and hour arithmetic on the four integer time columns.

Observation times are kept as integers (year, month, day, hour).  Where a
query needs real time, a row's hour is turned into an hour index (hours since
1970-01-01T00 UTC), which orders, subtracts and joins without any time-zone
dependence; timestamps are made from it only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.schema import RUN_DATE_FORMAT

RUN_DATE_PATTERN = "^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def is_leap_year(year: Column) -> Column:
    """Gregorian leap year."""
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    """Days of a month 1-12 in the Gregorian calendar."""
    return F.when(month == 2, F.when(is_leap_year(year), 29).otherwise(28)).otherwise(
        31 - ((month - 1) % 7) % 2
    )


def hours_in_year(year: Column) -> Column:
    """Hours in a Gregorian year: 8784 in leap years, else 8760."""
    return F.when(is_leap_year(year), F.lit(8784)).otherwise(F.lit(8760))


def timestamp_problem(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """First reason the four integers are not a real calendar hour, or NULL when they are."""
    return (
        F.when(~year.between(1, 9999), F.lit("bad_year"))
        .when(~month.between(1, 12), F.lit("bad_month"))
        .when(~day.between(1, days_in_month(year, month)), F.lit("bad_day"))
        .when(~hour.between(0, 23), F.lit("bad_hour"))
    )


def is_real_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """True when year 1-9999, month 1-12, a day of that month and hour 0-23."""
    return (
        year.between(1, 9999)
        & month.between(1, 12)
        & hour.between(0, 23)
        & day.between(1, days_in_month(year, month))
    )


def hour_index(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Hours since the epoch (UTC) of a real calendar hour, NULL otherwise (bigint)."""
    days = F.unix_date(F.make_date(year, month, day)).cast("long")
    return F.when(is_real_hour(year, month, day, hour), days * 24 + hour)


def hour_timestamp(index: Column) -> Column:
    """UTC timestamp of an hour index."""
    return F.timestamp_seconds(index * 3600)


def timestamp_hour_index(ts: Column) -> Column:
    """Hour index of a timestamp, rounded down to its hour."""
    return F.floor(F.unix_seconds(ts) / 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def run_date(as_of_date: Column) -> Column:
    """A run-date string read as a dd-MM-yyyy calendar date; NULL if it is not one."""
    return F.when(
        as_of_date.rlike(RUN_DATE_PATTERN), F.try_to_date(as_of_date, RUN_DATE_FORMAT)
    )


def format_run_date(date: Column) -> Column:
    """A date as a run-date string, dd-MM-yyyy."""
    return F.date_format(date, RUN_DATE_FORMAT)
