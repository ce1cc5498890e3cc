"""Fixed schemas of the input tables, bound by column name when a table is read."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "float": T.FloatType(),
          "double": T.DoubleType(), "boolean": T.BooleanType()}


def _schema(text: str) -> T.StructType:
    """``"name type, ..."`` to a StructType (plain column types only; no session needed at import)."""
    fields = []
    for part in text.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


SIGNAL_TRACE = _schema(
    "iccid1 string, iccid2 string, userid string, baseid string, basein string, startt bigint, endt bigint, "
    "level int, part_date string")

APP_TRAFFIC = _schema(
    "userid string, flow int, appid string, appname string, lon double, lat double, hour string, part_date string")

CALL_CELLS = _schema(
    "stat_mon string, call_period string, serv_no string, home_region_code string, lac string, ci string, "
    "bs_id string, call_dur bigint, calling_dur bigint, called_dur bigint, call_cnt bigint, calling_cnt bigint, "
    "called_cnt bigint, one_min_calling_cnt bigint, local_call_cnt bigint, toll_call_cnt bigint, "
    "roam_call_cnt bigint, weekday_call_cnt bigint, weekday_calling_cnt bigint, weekday_called_cnt bigint, "
    "weekend_call_cnt bigint, weekend_calling_cnt bigint, weekend_called_cnt bigint, weekday_call_dur bigint, "
    "weekend_call_dur bigint, weekday_busycall_cnt bigint, part_month string")

CALL_PAIRS = _schema(
    "stat_mon string, serv_no string, opp_serv_no string, opp_type string, opp_region_code string, "
    "call_dur bigint, calling_dur bigint, called_dur bigint, call_cnt bigint, calling_cnt bigint, "
    "called_cnt bigint, busy_call_cnt bigint, idle_call_cnt bigint, busy_dur bigint, idle_dur bigint, "
    "weekday_sum_call_cnt bigint, weekday_work_sum_call_cnt bigint, weekday_offwork_sum_call_cnt bigint, "
    "weekend_sum_call_cnt bigint, weekday_sum_call_dur bigint, weekend_sum_call_dur bigint, call_days bigint, "
    "first_call_date string, last_call_date string, part_month string")

SUBSCRIBERS = _schema(
    "stat_mon string, user_id bigint, cust_id bigint, serv_no string, city_code string, county_code string, "
    "cust_name string, cust_gender string, cust_age int, cust_birth_date string, part_month string")

CUSTOMER_LINES = _schema("value string, file_date string")
HOME_LINES = _schema("value string")
BANK_MESSAGES = _schema("msg_id bigint, msg string")
CELL_SITES = _schema("baseid string, lng float, lat float, city string")
MALL_LIST = _schema(
    "store string, labels string, addr string, lng float, lat float, lnum int, label2 string, label3 string, "
    "area string")
ANCHOR_CELLS = _schema("baseid string, lng string, lat string")
POI_PLACES = _schema("store string, labels string, addr string, lng double, lat double, lnum int")

INPUTS = {
    "signal_trace": SIGNAL_TRACE,
    "app_traffic": APP_TRAFFIC,
    "call_cells": CALL_CELLS,
    "call_pairs": CALL_PAIRS,
    "subscribers": SUBSCRIBERS,
    "customer_lines": CUSTOMER_LINES,
    "home_lines": HOME_LINES,
    "bank_messages": BANK_MESSAGES,
    "cell_sites": CELL_SITES,
    "mall_list": MALL_LIST,
    "anchor_cells": ANCHOR_CELLS,
    "poi_places": POI_PLACES,
}

CUSTOMER_FIELDS = ["stat_date", "cust_id", "cust_name", "city_code", "county_code", "cust_addr", "unit_name",
                   "birth_month", "nation", "language", "nationality", "gender", "age"]


# Raw delimited files, in file column order.
SIGNAL_FILE = _schema(
    "day string, iccid1 string, iccid2 string, userid string, baseid string, basein string, startt bigint, endt bigint, "
    "level int")
# Daily calls per number and cell; the file holds toll, one-minute and local counts in that order.
CALL_CELL_DAILY_FILE = _schema(
    "stat_date string, call_period string, serv_no string, lac string, ci string, bs_id string, total_call_dur bigint, "
    "calling_dur bigint, called_dur bigint, call_cnt bigint, calling_cnt bigint, called_cnt bigint, toll_call_cnt bigint, "
    "one_min_calling_cnt bigint, local_call_cnt bigint, roam_call_cnt bigint")
CALL_CELL_DAILY_COLUMNS = ["stat_date", "call_period", "serv_no", "lac", "ci", "bs_id", "total_call_dur", "calling_dur",
                           "called_dur", "call_cnt", "calling_cnt", "called_cnt", "one_min_calling_cnt",
                           "local_call_cnt", "toll_call_cnt", "roam_call_cnt"]
FAMILY_FILE = _schema(
    "stat_date string, family_id string, city_code string, county_code string, user_id string, serv_no string, "
    "role_type string, offnet_flag string, offnet_date string, comm_flag string, family_create_date string, "
    "family_dismis_date string")
SMS_FILE = _schema(
    "statis_date string, user_type string, send_serv_no string, home_city_code string, reci_serv_no string, "
    "opp_city_code string, sms_count bigint")
SUBSCRIBER_FILE = T.StructType([f for f in SUBSCRIBERS.fields if f.name != "part_month"])
CALL_CELLS_FILE = T.StructType([f for f in CALL_CELLS.fields if f.name != "part_month"])
CALL_PAIRS_FILE = T.StructType([f for f in CALL_PAIRS.fields if f.name != "part_month"])
