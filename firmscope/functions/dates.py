"""Parse registry dates and bucket them by month and year."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    months_between,
    trunc,
    unix_seconds,
    when,
    year,
)


def parse_date(text: Column) -> Column:
    """Parse a strict eight-digit yyyyMMdd date, returning null for invalid input.

    The registry's missing-date sentinels, `0` and `00000000`, also become null.
    """
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))


def parse_dashed_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, such as a release name, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86_400).cast("int"))


def is_in_date_range(date_col: Column, first: date, last: date) -> Column:
    """Check whether a date is between `first` and `last`, inclusive."""
    return date_col.between(lit(first), lit(last))


def truncate_to_month(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def extract_year(date_col: Column) -> Column:
    return year(date_col).cast("bigint")


def months_since(start_date: date, date_col: Column) -> Column:
    """Return the number of calendar months from `start_date` to `date_col`, ignoring the day."""
    return months_between(
        truncate_to_month(date_col), lit(start_date.replace(day=1))
    ).cast("int")
