"""Strict date parsing (null on invalid input), date formatting and seasonal features."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    cos,
    date_format,
    dayofyear,
    lit,
    lpad,
    ltrim,
    month,
    sin,
    substring,
    when,
)

# Spark's cast alone would also accept `2020-1-5`, a bare year and the year 0.
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Use the leap-year length as the seasonal period for all years.
DAYS_PER_CYCLE = 366
SEASONS = ("DJF", "MAM", "JJA", "SON")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid input."""
    return when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_measured_day(text: Column) -> Column:
    """Extract the local date from an ISO date or timestamp, returning null for invalid input.

    The time and zone offset are ignored rather than converted, because a daily mean refers to the
    gauge's local calendar day.
    """
    has_date_prefix = text.rlike(rf"\A *{_ISO_DATE_PATTERN}(?:[ T]|\z)")
    return when(has_date_prefix, substring(ltrim(text), 1, 10).try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a strict YYYYMMDD date, returning null for invalid input."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def format_compact_date(day: Column | str) -> Column:
    """Format a date as YYYYMMDD."""
    return date_format(day, "yyyyMMdd")


def format_iso_date(day: Column | str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return date_format(day, "yyyy-MM-dd")


def format_year(year: Column) -> Column:
    """Format a year as four zero-padded digits."""
    return lpad(year.cast("string"), 4, "0")


def season(day: Column | str) -> Column:
    """Return the meteorological season of a date: DJF, MAM, JJA or SON."""
    return lit(list(SEASONS))[(month(day) % 12 / 3).cast("int")]


def seasonal_encoding(day: Column | str) -> dict[str, Column]:
    """Return the day of year and its cyclical encoding, which keeps December close to January."""
    day_of_year = dayofyear(day)
    angle = math.tau * day_of_year / DAYS_PER_CYCLE
    return {"day_of_year": day_of_year, "day_sin": sin(angle), "day_cos": cos(angle)}
