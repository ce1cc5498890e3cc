"""Dates, weekly periods and the calendar.

Periods are 7-day blocks counted from an origin day, not Monday-based weeks. A period is
an ordinary grouping column, so one plan can cover many periods at once.
"""

from __future__ import annotations

import calendar as _calendar
import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.functions.columns import _c, date_to_day, day_to_date


def parse_day(day: str) -> _dt.date:
    return _dt.datetime.strptime(day, "%Y%m%d").date()


def format_day(d: _dt.date) -> str:
    return d.strftime("%Y%m%d")


def add_days(day: str, n: int) -> str:
    return format_day(parse_day(day) + _dt.timedelta(days=n))


def days_between(start: str, end: str) -> int:
    return (parse_day(end) - parse_day(start)).days


def day_range(start: str, end: str) -> list[str]:
    """All days from ``start`` to ``end`` inclusive, across month boundaries."""
    return [add_days(start, i) for i in range(days_between(start, end) + 1)]


def staff_threshold(start: str, end: str) -> int:
    """Most visit days a customer may have in a period before counting as staff: 4 for a week."""
    return max(days_between(start, end) // 2 + 1, 1)


def period_of(day: str, origin: str, length: int = 7) -> tuple[str, str]:
    """The (start, end) period that contains ``day``."""
    k = days_between(origin, day) // length
    start = add_days(origin, k * length)
    return start, add_days(start, length - 1)


def periods_until(origin: str, last_day: str, length: int = 7, whole: bool = False) -> list[tuple[str, str]]:
    """Periods from ``origin`` up to the one containing ``last_day``.

    With ``whole`` only periods that end on or before ``last_day`` are listed.
    """
    out = []
    start = origin
    while start <= last_day:
        end = add_days(start, length - 1)
        if whole and end > last_day:
            break
        out.append((start, end))
        start = add_days(start, length)
    return out


def month_last_day(month: str) -> str:
    """Last day ``yyyyMMdd`` of a ``yyyyMM`` month."""
    y, m = int(month[:4]), int(month[4:])
    return f"{month}{_calendar.monthrange(y, m)[1]:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every calendar month ``yyyyMM`` from ``first`` to ``last``, across years too."""
    number = lambda month: int(month[:4]) * 12 + int(month[4:]) - 1
    return [f"{n // 12:04}{n % 12 + 1:02}" for n in range(number(first), number(last) + 1)]


def month_first_day(day: str) -> str:
    return day[:6] + "01"


def period_index(day, origin: str, length: int = 7) -> Column:
    """Index of the period containing a ``yyyyMMdd`` column (0 for the origin's period)."""
    return F.floor(F.datediff(day_to_date(day), F.to_date(F.lit(origin), "yyyyMMdd")) / length).cast("int")


def period_start(index, origin: str, length: int = 7) -> Column:
    return date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), (_c(index) * length).cast("int")))


def period_end(index, origin: str, length: int = 7) -> Column:
    return date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), (_c(index) * length + length - 1).cast("int")))


def with_period(df: DataFrame, day_col: str, origin: str, length: int = 7) -> DataFrame:
    """Add ``period_idx``, ``start_date`` and ``end_date`` of the period containing ``day_col``."""
    idx = period_index(day_col, origin, length)
    return (df.withColumn("period_idx", idx)
            .withColumn("start_date", period_start("period_idx", origin, length))
            .withColumn("end_date", period_end("period_idx", origin, length)))


def calendar(spark: SparkSession, start: str, end: str, origin: str | None = None, length: int = 7) -> DataFrame:
    """One row per day from ``start`` to ``end``: keys, weekend flag, month bounds, Monday week, period.

    Built with ``sequence``/``explode`` on the executors; the day list never passes through the driver.
    """
    origin = origin or start
    d = F.col("d")
    base = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start), "yyyyMMdd"), F.to_date(F.lit(end), "yyyyMMdd"))).alias("d"))
    idx = F.floor(F.datediff(d, F.to_date(F.lit(origin), "yyyyMMdd")) / length).cast("int")
    return base.select(
        date_to_day(d).alias("day"),
        F.date_format(d, "yyyyMM").alias("month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.when(F.dayofweek(d).isin(1, 7), "weekend").otherwise("weekday").alias("day_type"),
        date_to_day(F.trunc(d, "month")).alias("month_start"),
        date_to_day(F.last_day(d)).alias("month_end"),
        date_to_day(F.date_sub(d, F.weekday(d))).alias("week_monday"),
        date_to_day(F.date_add(d, 6 - F.weekday(d))).alias("week_sunday"),
        idx.alias("period_idx"),
        date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), idx * length)).alias("period_start"),
        date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), idx * length + length - 1)).alias("period_end"),
        date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), (idx - 1) * length)).alias("prev_period_start"),
        date_to_day(F.date_add(F.to_date(F.lit(origin), "yyyyMMdd"), idx * length - 1)).alias("prev_period_end"),
    )


def day_type(day) -> Column:
    """'weekend' on Saturday or Sunday, else 'weekday'."""
    return F.when(F.dayofweek(day_to_date(day)).isin(1, 7), "weekend").otherwise("weekday")
