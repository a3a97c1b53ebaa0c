"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def record_date() -> Column:
    """Build a date from `year` and `day` (day of year); null if the day is invalid or the year is outside 1900-9999."""
    year, day = F.col("year"), F.col("day")
    date = F.when(
        year.between(1900, 9999) & day.between(1, 366),
        F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1),
    )
    return F.when(F.year(date) == year, date)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )
