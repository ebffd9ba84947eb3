"""Timestamp parsing and UTC date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Regex fragments for timestamp strings. Year 0000 is rejected because the calendar has no year 0.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"


def parse_timestamp(text: Column) -> Column:
    """Parse a date or timestamp string, returning null for unsupported formats and invalid dates.

    The time zone defaults to UTC and the time to midnight. The format is validated first because Spark's cast alone
    also accepts strings such as "2019" or "12:30", and falls back to the session time zone.
    """
    text_with_tz = (
        F.when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_tz.try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the floor of `dividend` / `divisor`, exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def millis_between(start: Column, end: Column) -> Column:
    """Return the elapsed milliseconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000)


def utc_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column) -> Column:
    """Return the UTC year of `timestamp`."""
    return F.year(utc_day(timestamp))


def utc_month_index(timestamp: Column) -> Column:
    """Return the UTC month of `timestamp` as an index that is consecutive across years."""
    utc_date = utc_day(timestamp)
    return F.year(utc_date) * 12 + F.month(utc_date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from `utc_month_index`."""
    return F.make_date(
        floor_div(month_index, 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def age_on(as_of_date: Column, birth_date: Column) -> Column:
    """Return the age in whole years on `as_of_date`. A 29 February birthday counts as 1 March in non-leap years."""
    before_birthday = F.month(as_of_date) * 100 + F.day(as_of_date) < F.month(
        birth_date
    ) * 100 + F.day(birth_date)
    return F.year(as_of_date) - F.year(birth_date) - before_birthday.cast("int")
