"""Helpers for user-entered dates in requests and the well catalog."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day from year 0001. Zero-padding of month and day is optional; the day may be space-padded.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-(?:[0-9]{1,2}| [0-9])\z"


def parse_date(text: Column) -> Column:
    """Parse `text` as a date, returning null if it is invalid.

    The format is validated first because a plain cast also accepts a bare year, padding and trailing text.
    """
    return F.when(
        text.rlike(DATE_PATTERN), F.replace(text, F.lit(" ")).try_cast("date")
    )


def date_literal(value: date) -> Column:
    """Convert a Python date to a date literal."""
    return F.lit(value.isoformat()).cast("date")


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`, inclusive."""
    return F.datediff(end, start) + 1
