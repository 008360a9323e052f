"""The reporting calendar and date arithmetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Range of the date dimension. Calendar reports exclude purchases outside it.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# `dayofweek` values for Sunday and Saturday, and the holiday season months.
WEEKEND_DAYS = (1, 7)
HOLIDAY_MONTHS = (11, 12)

_MICROS_PER_HOUR = 3_600_000_000


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one `date_key` row per day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date_key")
    )


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time.min, UTC)


def in_calendar(day: str) -> Column:
    return F.col(day).between(CALENDAR_START, CALENDAR_END)


def is_weekend(day: str) -> Column:
    return F.dayofweek(day).isin(*WEEKEND_DAYS)


def is_holiday_month(month: Column) -> Column:
    return month.isin(*HOLIDAY_MONTHS)


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two timestamp columns."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / _MICROS_PER_HOUR
