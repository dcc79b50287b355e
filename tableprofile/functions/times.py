"""Dates and times held as text. What isn't exactly a real one gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
DAY = 86400


def as_time(text: Column) -> Column:
    """The moment of a text ``YYYY-MM-DDTHH:MM:SSZ``."""
    return F.when(text.rlike(TIME), text.try_cast("timestamp"))


def as_date(text: Column) -> Column:
    """The day of a text ``YYYY-MM-DD``."""
    return F.when(text.rlike(DATE), text.try_cast("date"))


def is_moment(text: Column) -> Column:
    """Whether the text is a date or a time; never NULL."""
    return as_time(text).isNotNull() | as_date(text).isNotNull()


def seconds(text: Column) -> Column:
    """Seconds since 1970 of a time, or of the start of a date, in UTC."""
    return F.coalesce(F.unix_seconds(as_time(text)), F.unix_date(as_date(text)).cast("long") * DAY)


def day_number(text: Column) -> Column:
    """Days since 1970 of the date in a text's first ten characters."""
    return F.unix_date(as_date(F.substring(text, 1, 10))).cast("long")
