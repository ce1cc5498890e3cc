"""Property tests of the clock, calendar and condition helpers against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from mallsense.functions.columns import clock_seconds, day_to_date, local_clock, local_day, local_hour
from mallsense.functions.conditions import OPERATORS, condition_column
from mallsense.functions.periods import add_days, calendar, day_range, period_of

EPOCHS = st.integers(min_value=946_684_800_000, max_value=2_000_000_000_000)
DAYS = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(EPOCHS, min_size=1, max_size=20))
def test_local_clock_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = df.select("ms", local_clock("ms", 8).alias("c"), local_hour("ms", 8).alias("h"), local_day("ms", 8).alias("d")).collect()
    tz = dt.timezone(dt.timedelta(hours=8))
    for r in got:
        t = dt.datetime.fromtimestamp(r["ms"] // 1000, tz)
        assert (r["c"], r["h"], r["d"]) == (t.strftime("%H:%M:%S"), t.hour, t.strftime("%Y%m%d"))


@settings(max_examples=20, deadline=None)
@given(DAYS, st.integers(min_value=0, max_value=40))
def test_calendar_matches_python(spark, start, length):
    s = start.strftime("%Y%m%d")
    e = add_days(s, length)
    rows = {r["day"]: r for r in calendar(spark, s, e).collect()}
    assert sorted(rows) == day_range(s, e)
    for day, r in rows.items():
        d = dt.datetime.strptime(day, "%Y%m%d").date()
        assert r["is_weekend"] == (d.weekday() >= 5)
        assert r["week_monday"] == (d - dt.timedelta(days=d.weekday())).strftime("%Y%m%d")
        assert (r["period_start"], r["period_end"]) == period_of(day, s)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=12),
       st.sampled_from(sorted(OPERATORS)), st.integers(-5, 5))
def test_conditions_match_python(spark, values, op, bound):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, x int")
    got = sorted(r["id"] for r in df.where(condition_column([("v", op, bound)], {"v": "x"})).collect())
    py = {"<": lambda a, b: a < b, "<=": lambda a, b: a <= b, "=": lambda a, b: a == b, ">=": lambda a, b: a >= b,
          ">": lambda a, b: a > b, "<>": lambda a, b: a != b}[op]
    assert got == [i for i, v in enumerate(values) if v is not None and py(v, bound)]
    assert df.where(condition_column([], {})).count() == len(values)


def test_clocks_need_no_text_formatter(spark):
    df = spark.createDataFrame([(v,) for v in (0, 57_599_999, 57_600_000, 1_677_600_006_867)], "ms long")
    out = df.select(local_clock("ms", 8).alias("c")).select("c", clock_seconds("c").alias("s"))
    assert [tuple(r) for r in out.collect()] == [("08:00:00", 28_800), ("23:59:59", 86_399), ("00:00:00", 0), ("00:00:06", 6)]
    # Every visit has two clocks, and a formatter takes several times as long.
    assert "format_string" not in out._jdf.queryExecution().optimizedPlan().toString()


@settings(max_examples=20, deadline=None)
@given(st.lists(DAYS, min_size=1, max_size=20))
def test_days_are_read_as_numbers(spark, days):
    df = spark.createDataFrame([(d.strftime("%Y%m%d"), d) for d in days] + [(None, None)], "day string, d date")
    out = df.select("d", day_to_date("day").alias("got"), F.to_date("day", "yyyyMMdd").alias("parsed"))
    assert all(r["got"] == r["d"] == r["parsed"] for r in out.collect())
    assert "make_date" in out._jdf.queryExecution().optimizedPlan().toString()
