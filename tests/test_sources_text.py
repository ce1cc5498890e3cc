import pytest
from pyspark.sql import functions as F

from mallsense.functions.conditions import condition_column, parse_condition
from mallsense.functions.periods import calendar, period_of, staff_threshold
from mallsense.functions.ranking import global_row_number, grouped_row_number
from mallsense.plans import jobs
from mallsense.sources import loaders as L
from mallsense.sources import sinks


def test_customer_lines_repair_and_reject(spark):
    # Made-up customer records for the test.
    ok13 = "20230331|5|张**|2301|230101|一路1号|某公司|197601|汉族|普通话|中国|1|47"
    ok15 = "20230331|6|李**|2301|230101|二路|2号|3室|某公司|198002|汉族|普通话|中国|2|43"
    short = "20230331|7|王**|2301"
    bad_age = "20230331|8|赵**|2301|230101|三路|某公司|197601|汉族|普通话|中国|1|"
    df = spark.createDataFrame([(v, "20230331") for v in (ok13, ok15, short, bad_age, "")], "value string, file_date string")
    good, bad = L.load_customer_snapshot(df)
    rows = {r["cust_id"]: r for r in good.collect()}
    assert set(rows) == {"5", "6"}
    assert rows["6"]["cust_addr"] == "二路/2号/3室" and rows["6"]["unit_name"] == "某公司" and rows["6"]["age"] == 43
    assert rows["5"]["part_date"] == "20230331"
    assert bad.count() == 3
    staged = L.customer_text_staging(df).collect()
    assert staged[1]["cust_addr"] == "二路" and staged[4]["stat_date"] == "" and staged[4]["cust_id"] is None


def test_home_lines(spark):
    lines = ["13000000001|126.1|45.2|3", " 13000000002 | 126.5 |45.7 |28", "13000000003|-|45|3", "13000000004|126|45|1.5",
             "13000000005|126|45", "13000000006|126|45|2|extra"]
    got = L.load_home_locations(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [(r["userid"], r["days"]) for r in got] == [("13000000001", 3), ("13000000002", 28), ("13000000006", 2)]


def test_anchor_list_cleaning_and_rerun(spark, scratch):
    raw = spark.createDataFrame([("﻿111 ", " 126.5 ", "45.8 "), ("222", "126.6", "45.9")], "baseid string, lng string, lat string")
    new = L.clean_anchor_list(raw, "outlets")
    assert sorted((r["baseid"], r["lng"]) for r in new.collect()) == [("111", 126.5), ("222", 126.6)]
    path = f"{scratch}/mall_cell_info"
    sinks.append_table(L.merge_anchor_list(None, new), path)
    existing = spark.read.parquet(path)
    again = L.merge_anchor_list(existing, new).checkpoint(eager=True)
    sinks.append_table(again, path)
    assert spark.read.parquet(path).count() == 2


def test_write_partitions_replaces_only_loaded(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([("a", "20230301"), ("b", "20230302")], "v string, part_date string")
    sinks.write_partitions(df, path, ["part_date"])
    sinks.write_partitions(spark.createDataFrame([("c", "20230302")], df.schema), path, ["part_date"])
    got = sorted(tuple(r) for r in spark.read.schema(df.schema).parquet(path).collect())
    assert got == [("a", "20230301"), ("c", "20230302")]


def test_conditions(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "id int, x double")
    assert [r["id"] for r in df.where(condition_column([("v", ">=", 2)], {"v": "x"})).collect()] == [1, 3]
    assert [r["id"] for r in df.where(condition_column(["v<>2"], {"v": "x"})).collect()] == [3]
    assert parse_condition("loyalty>3") == ("loyalty", ">", "3")
    with pytest.raises(ValueError):
        condition_column([("y", ">", 1)], {"v": "x"})
    with pytest.raises(ValueError):
        condition_column([("v", "!=", 1)], {"v": "x"})


def test_calendar_and_periods(spark):
    assert staff_threshold("20200101", "20200107") == 4
    assert period_of("20230410", "20230301") == ("20230405", "20230411")
    cal = {r["day"]: r for r in calendar(spark, "20200101", "20200107").collect()}
    assert cal["20200104"]["is_weekend"] and not cal["20200103"]["is_weekend"]
    assert cal["20200101"]["week_monday"] == "20191230" and cal["20200107"]["month_end"] == "20200131"


def test_global_and_grouped_row_numbers(spark):
    import random
    rnd = random.Random(2)
    rows = [(f"u{i:03d}", rnd.choice(["a", "a", "a", "b"]), float(rnd.randint(0, 20))) for i in range(300)]
    df = spark.createDataFrame(rows, "userid string, g string, score double")
    got = {r["userid"]: r["rank"] for r in global_row_number(df, [F.col("score").desc(), F.col("userid")], "rank", 7).collect()}
    want = {u: i + 1 for i, (u, _, _) in enumerate(sorted(rows, key=lambda t: (-t[2], t[0])))}
    assert got == want
    got = {r["userid"]: r["rn"] for r in grouped_row_number(df, ["g"], [F.col("score").desc(), F.col("userid")], "rn", 5).collect()}
    for g in ("a", "b"):
        members = sorted((t for t in rows if t[1] == g), key=lambda t: (-t[2], t[0]))
        assert [got[u] for u, _, _ in members] == list(range(1, len(members) + 1))


def test_raw_file_round_trips(spark, scratch):
    from mallsense.schemas import CALL_CELL_DAILY_COLUMNS, SIGNAL_TRACE
    trace = spark.createDataFrame(
        [("20230301", "8986", None, "13000000001", "111", "X ", 1677636000000, 1677636060000, 2),
         ("20230302", "8987", "", "1300000000", "222", None, 1677722400000, 1677722300000, None)],
        "day string, iccid1 string, iccid2 string, userid string, baseid string, basein string, startt long, endt long, level int")
    sinks.export_delimited(trace, f"{scratch}/trace", compression="gzip")
    back = L.load_signalling_files(spark, f"{scratch}/trace")
    assert back.columns == [f.name for f in SIGNAL_TRACE.fields]
    rows = sorted(back.collect(), key=lambda r: r["part_date"])
    assert rows[0]["startt"] == 1677636000000 and rows[0]["part_date"] == "20230301" and rows[0]["basein"] == "X "
    assert rows[1]["level"] is None and rows[1]["endt"] == 1677722300000
    audit = {r["part_date"]: (r["rows"], r["users"]) for r in L.partition_profile(back, ["part_date"]).collect()}
    assert audit == {"20230301": (1, 1), "20230302": (1, 1)}
    line = "20230301|DAY|13000000001|L|C|B|100|60|40|5|3|2|7|1|4|0"
    with open(f"{scratch}/calls.txt", "w", encoding="utf-8") as fh:
        fh.write(line + "\n")
    daily = L.load_call_cell_daily(spark, f"{scratch}/calls.txt").first()
    assert (daily["toll_call_cnt"], daily["one_min_calling_cnt"], daily["local_call_cnt"]) == (7, 1, 4)
    assert daily["part_date"] == "20230301" and list(daily.asDict())[:16] == CALL_CELL_DAILY_COLUMNS
    with open(f"{scratch}/family.txt", "w", encoding="utf-8") as fh:
        fh.write("20230301|F1|2301|230101|U1|13000000001|1|0|2023-01-05|1|20200101|bad\n")
    fam = L.load_family_members(spark, f"{scratch}/family.txt").first()
    assert str(fam["offnet_date"]) == "2023-01-05" and str(fam["family_create_date"]) == "2020-01-01"
    assert fam["family_dismis_date"] is None
    cells = spark.createDataFrame([(",".join(["x"] * 7 + ["2301"] + ["x"] * 4 + ["126.5", "45.8", "C1"]),),
                                   ("short,line",)], "value string")
    assert [(r["baseid"], r["city"]) for r in L.parse_cell_csv(cells).collect()] == [("C1", "2301")]


def test_merged_days_replace_only_their_range(spark, scratch):
    def deliver(day, *users):
        rows = [(None, None, u, "b", None, 1, 2, None, day) for u in users]
        schema = ("iccid1 string, iccid2 string, userid string, baseid string, basein string, startt bigint, "
                  "endt bigint, level int, day string")
        # Columns in another order, as deliveries may have them.
        spark.createDataFrame(rows, schema).select("day", "userid", "baseid", "startt", "endt", "level", "iccid1", "iccid2",
                                                   "basein").write.mode("overwrite").parquet(f"{scratch}/in/trace_{day}")

    def stored():
        return sorted((r.part_date, r.userid) for r in spark.read.schema("userid string, part_date string").parquet(
            f"{scratch}/out").collect())

    deliver("20230228", "a", "a")
    deliver("20230302", "b")
    for _ in range(2):
        jobs.merge_daily_traces(spark, f"{scratch}/in", f"{scratch}/out")
        assert stored() == [("20230228", "a"), ("20230228", "a"), ("20230302", "b")]
    deliver("20230302")  # delivered again, now without rows
    got = jobs.merge_daily_traces(spark, f"{scratch}/in", f"{scratch}/out", "20230301", "20230305")
    assert got.count() == 0 and stored() == [("20230228", "a"), ("20230228", "a")]


def test_mall_file_keeps_texts_exactly(spark, scratch):
    # A made-up file with a comma, quotes, a line break, blanks and empty fields.
    with open(f"{scratch}/malls.csv", "w", encoding="utf-8") as f:
        f.write('store,labels,addr,lng,lat,lnum,label2,label3,area\n'
                '"A, ""B""",x," two\nlines ",126.5,45.25,3,, c ,\n"A, ""B""",x,,126.5,45.25,,"",c,Center\n')
    got = [tuple(r) for r in jobs.load_malls(spark, f"{scratch}/malls.csv", f"{scratch}/malls").collect()]
    assert sorted(got, key=lambda r: r[2]) == [
        ('A, "B"', "x", "", 126.5, 45.25, None, "", "c", "Center"),
        ('A, "B"', "x", " two\nlines ", 126.5, 45.25, 3, "", " c ", "")]
