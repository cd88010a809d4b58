"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def floor_minutes(timestamp_col: str, minutes: int = 1) -> Column:
    """Truncate `timestamp_col` to a multiple of `minutes` since midnight."""
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(20, 6)").cast("double") / 60


def in_last_days(today: date, days: int, date_col: str = "trade_date") -> Column:
    """Match dates from `today` - `days` to `today`, inclusive (`days` + 1 dates in total)."""
    return F.col(date_col).between(today - timedelta(days=days), today)


def in_past_week(now: datetime) -> Column:
    """Match trading days that start at most 168 hours before `now`, including future dates."""
    start_date = now.date() - timedelta(days=7 if now.time() == time.min else 6)
    return F.col("trade_date") >= start_date
