"""Column expressions used across jobs: local clock, truncation, safe division, scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_ms(ms, tz_offset_hours: int) -> Column:
    """Epoch milliseconds shifted to the local wall clock (still a number)."""
    return _c(ms) + F.lit(tz_offset_hours * 3_600_000)


# '00' to '59', to write a clock without a text formatter.
_TWO_DIGITS = [f"{n:02}" for n in range(60)]


def local_clock(ms, tz_offset_hours: int) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond column on the local clock, independent of the session zone."""
    sec = F.pmod(F.floor(local_ms(ms, tz_offset_hours) / 1000), F.lit(86_400)).cast("int")
    digits = F.array(*map(F.lit, _TWO_DIGITS))
    return F.concat(F.get(digits, (sec / 3600).cast("int")), F.lit(":"), F.get(digits, (sec % 3600 / 60).cast("int")),
                    F.lit(":"), F.get(digits, sec % 60))


def clock_seconds(clock) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` clock."""
    hours, minutes, seconds = (F.substring(_c(clock), at, 2).cast("int") for at in (1, 4, 7))
    return hours * 3600 + minutes * 60 + seconds


def local_hour(ms, tz_offset_hours: int) -> Column:
    """Local hour 0..23 of an epoch-millisecond column."""
    return (F.pmod(F.floor(local_ms(ms, tz_offset_hours) / 1000), F.lit(86_400)) / 3600).cast("int")


def local_day(ms, tz_offset_hours: int) -> Column:
    """Local calendar day ``yyyyMMdd`` of an epoch-millisecond column."""
    days = F.floor(local_ms(ms, tz_offset_hours) / MS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def day_to_date(day) -> Column:
    """``yyyyMMdd`` text to a date.

    Eight characters are read as one number, which is much faster than parsing by a pattern.
    """
    day = _c(day)
    n = day.cast("int")
    return F.when(F.length(day) == 8, F.make_date((n / 10_000).cast("int"), (n / 100).cast("int") % 100, n % 100)).otherwise(
        F.to_date(day, "yyyyMMdd"))


def date_to_day(date) -> Column:
    """A date to ``yyyyMMdd`` text."""
    return F.replace(_c(date).cast("string"), F.lit("-"), F.lit(""))


def trunc_int(col) -> Column:
    """Truncate toward zero and store as ``int``, as a fraction written into an int column."""
    return _c(col).cast("int")


def safe_div(num, den) -> Column:
    """Division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def int_mean(total, count) -> Column:
    """Integer mean of an integer sum, truncated toward zero; NULL for a zero count."""
    t, n = _c(total).cast("double"), _c(count).cast("double")
    return F.when(n != 0, t / n).cast("int")


def zscore(x, mean, std) -> Column:
    """Standard score; 0 where the spread is 0 or unknown.

    A spread below rounding noise (as for a constant column) counts as 0.
    """
    x, mean, std = _c(x), _c(mean), _c(std)
    flat = std.isNull() | (std <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(mean)))
    return F.when(flat, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - mean) / std)


def minmax(x, lo, hi) -> Column:
    """Scale into 0..1 between ``lo`` and ``hi``; NULL when they are equal."""
    x, lo, hi = _c(x), _c(lo), _c(hi)
    return F.when(hi != lo, (x - lo).cast("double") / (hi - lo).cast("double"))


def keyed_fraction(key, salt: str) -> Column:
    """A stable pseudo-random number in [0, 1) from a key, the same on every run and engine.

    Uses the first 32 bits of ``md5(salt || key)``, so samples and splits made from it are
    reproducible and keep all rows of one key together.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), _c(key).cast("string"))), 1, 8), 16, 10).cast("long")
    return h.cast("double") / F.lit(4294967296.0)


def starts_with_any(col, prefixes) -> Column:
    """True when the text starts with one of ``prefixes``."""
    col = _c(col)
    out = F.lit(False)
    for p in prefixes:
        out = out | col.startswith(p)
    return out
