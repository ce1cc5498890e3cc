"""Delivered text files: typed rows, rejected lines, and loading again."""

from pyspark.sql import functions as F

from mallsense.plans.deliveries import load_delivery_files
from mallsense.plans.pipeline import footfall
from mallsense.schemas import SIGNAL_TRACE
from mallsense.sources.deliveries import FEEDS, delivery_lines, parse_delivery


def test_lines_are_loaded_or_rejected_with_a_reason(spark):
    # Made-up connection lines for the test.
    good = ["20230301|a|b|13000000001|111|x|1|2|3", "20230301| a ||13000000001||x|-1|+2|", "||||||||"]
    numbers = ["20230301|a|b|1|1|x|1.5|2|3", "20230301|a|b|1|1|x|1|2|99999999999", "20230301|a|b|1|1|x| 1|2|3"]
    fields = ["", "20230301|a|b|1|1|x|1|2", "20230301|a|b|1|1|x|1|2|3|"]
    lines = spark.createDataFrame([(v,) for v in [*good, *numbers, *fields, None]], "value string")
    got = {}
    for r in parse_delivery(lines, SIGNAL_TRACE).collect():
        got.setdefault(r["status"], []).append(r)
    assert [r["value"] for r in got["number"]] == numbers and [r["value"] for r in got["fields"]] == [*fields, ""]
    assert [tuple(r)[2:] for r in got["loaded"]] == [
        ("a", "b", "13000000001", "111", "x", 1, 2, 3, "20230301"),
        (" a ", None, "13000000001", None, "x", -1, 2, None, "20230301"), (None,) * 9]
    assert all(r[name] is None for r in got["number"] + got["fields"] for name in SIGNAL_TRACE.names)


def test_files_load_back_equal_and_replace_their_days_only(spark, small_dir, scratch):
    inputs = footfall(spark, small_dir).inputs
    stray = spark.createDataFrame([("not a line",)], "value string")
    for feed, schema in FEEDS.items():
        delivery_lines(inputs(feed), schema).unionByName(stray).write.text(f"{scratch}/first/{feed}")
    report = load_delivery_files(spark, f"{scratch}/first", f"{scratch}/out")
    assert {r["feed"]: r["lines"] for r in report.where("status = 'fields' and part is null").collect()} == dict.fromkeys(FEEDS, 1)
    for feed, schema in FEEDS.items():
        want = inputs(feed).select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string"
                                     else F.col(f.name) for f in schema.fields))
        table = spark.read.schema(schema).parquet(f"{scratch}/out/{feed}").select(*schema.names)
        assert table.count() == want.count() and table.exceptAll(want).isEmpty()
        assert report.where((F.col("feed") == feed) & (F.col("status") == "loaded")).agg(F.sum("lines")).first()[0] == want.count()

    path, before = f"{scratch}/out/signal_trace", inputs("signal_trace").groupBy("part_date").count().collect()
    one = inputs("signal_trace").where(F.col("part_date") == "20230302").limit(3)
    delivery_lines(one, SIGNAL_TRACE).unionByName(stray).write.text(f"{scratch}/second/signal_trace")
    for _ in range(2):  # the second time changes nothing
        load_delivery_files(spark, f"{scratch}/second", f"{scratch}/out")
        counts = {r["part_date"]: r["count"] for r in spark.read.schema(SIGNAL_TRACE).parquet(path).groupBy("part_date").count().collect()}
        assert counts == {r["part_date"]: r["count"] for r in before} | {"20230302": 3}
        rejects = spark.read.parquet(f"{scratch}/out/rejects").groupBy("feed", "delivery").count().collect()
        assert sorted(map(tuple, rejects)) == sorted([*((f, "first", 1) for f in FEEDS), ("signal_trace", "second", 1)])


def test_an_empty_delivery_has_no_rows(spark, scratch):
    assert load_delivery_files(spark, f"{scratch}/none", f"{scratch}/out").count() == 0
