"""DuckDB SQL restating jobs over the input tables, used by the tests as an independent check.

Each constant computes one job's result with its default parameters, over views named
after the input tables (``signal_trace``, ``mall_list``, ...). The SQL is written for
DuckDB: integer ``//``, ``list[1]`` indexing from 1, ``arg``-style ordered aggregates.
"""

from __future__ import annotations

from mallsense.config import FINANCE_APPS, PAYMENT_APPS, SHOPPING_APPS


def _clock(ms: str) -> str:
    """``HH:mm:ss`` on the UTC+8 clock of an epoch-millisecond expression."""
    return f"strftime(make_timestamp((({ms}) + 28800000) // 1000 * 1000000), '%H:%M:%S')"


def _hour(ms: str) -> str:
    return f"(((({ms}) + 28800000) // 1000) % 86400) // 3600"


_AREA = """CASE
  WHEN CAST(lng AS DOUBLE) > 126.457 AND CAST(lng AS DOUBLE) < 126.565 AND CAST(lat AS DOUBLE) > 45.795 AND CAST(lat AS DOUBLE) < 45.837 THEN 'songbei'
  WHEN CAST(lng AS DOUBLE) > 126.550 AND CAST(lng AS DOUBLE) < 126.605 AND CAST(lat AS DOUBLE) > 45.680 AND CAST(lat AS DOUBLE) < 45.895 THEN 'shida'
  WHEN CAST(lng AS DOUBLE) > 126.522 AND CAST(lng AS DOUBLE) < 126.707 AND CAST(lat AS DOUBLE) > 45.691 AND CAST(lat AS DOUBLE) < 45.801 THEN 'center'
END"""

TRACE_PARTITION_AUDIT_SQL = """
SELECT part_date, count(*) AS rows, count(DISTINCT userid) AS users FROM signal_trace GROUP BY part_date
"""

LOAD_CELLS_SQL = """
SELECT DISTINCT baseid, lng, lat, city FROM cell_sites WHERE baseid <> '' AND lng IS NOT NULL AND lat IS NOT NULL
"""

ASSIGN_MALL_AREA_SQL = f"""
SELECT * FROM (SELECT store, labels, addr, lng, lat, lnum, label2, label3, {_AREA} AS area FROM mall_list)
WHERE area IS NOT NULL
"""

_CLEAN_POIS = """
SELECT DISTINCT store, labels, addr, lng, lat, lnum,
  string_split(labels, ';')[2] AS label2,
  string_split(string_split(labels, '|')[1], ';')[3] AS label3
FROM poi_places
WHERE addr <> '[]' AND string_split(labels, ';')[1] = '购物服务'
"""

CLEAN_POIS_SQL = _CLEAN_POIS

SELECT_RETAIL_POIS_SQL = f"""
SELECT DISTINCT * FROM ({_CLEAN_POIS}) c
WHERE NOT suffix(store, '商行')
  AND (label2 IN ('商场', '个人用品/化妆品店', '服装鞋帽皮具店', '体育用品店')
       OR (label2 = '特色商业街' AND label3 IN ('步行街', '特色商业街'))
       OR (label2 = '专卖店' AND label3 IN ('儿童用品店', '礼品饰品店', '珠宝首饰工艺品')))
"""

POI_CATEGORY_COUNTS_SQL = f"""
WITH clean AS ({_CLEAN_POIS}),
levels AS (
  SELECT 'top' AS level, string_split(labels, ';')[1] AS category FROM (SELECT DISTINCT * FROM poi_places)
  UNION ALL SELECT 'label2', label2 FROM clean
  UNION ALL SELECT 'pair', label2 || ';' || label3 FROM clean),
counts AS (SELECT level, category, count(*) AS cnt FROM levels GROUP BY level, category)
SELECT level, category, cnt, cnt / sum(cnt) OVER (PARTITION BY level) AS share FROM counts
"""

_ANCHOR_LIST = """
SELECT DISTINCT ON (baseid) 'outlets' AS mall, baseid, lng, lat FROM (
  SELECT regexp_replace(baseid, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS baseid,
         TRY_CAST(regexp_replace(lng, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS DOUBLE) AS lng,
         TRY_CAST(regexp_replace(lat, '^[\\s\\x{FEFF}]+|\\s+$', '', 'g') AS DOUBLE) AS lat
  FROM anchor_cells)
"""

LOAD_ANCHOR_CELLS_SQL = _ANCHOR_LIST

_ANCHOR_TRACES = f"""
SELECT userid, baseid, startt, endt, level, part_date, 'outlets' AS part_mall FROM signal_trace
WHERE baseid IN (SELECT baseid FROM ({_ANCHOR_LIST}))
"""

ANCHOR_MALL_TRACES_SQL = f"""
SELECT * FROM ({_ANCHOR_TRACES}) WHERE part_date BETWEEN '20230301' AND '20230307'
"""

_DWELL = f"""
SELECT userid, part_date,
  CAST(trunc((max(endt) - min(startt)) / 60000.0) AS INTEGER) AS dura,
  CAST(trunc(sum(endt - startt) / 60000.0) AS INTEGER) AS dura_sum,
  CAST(trunc(sum(endt - startt) / (count(*) * 60000.0)) AS INTEGER) AS dura_avg,
  CAST(trunc(sum(endt - startt) / (count(*) * 1000.0)) AS INTEGER) AS dura_avg_s,
  {_clock('min(startt)')} AS enter, {_clock('max(endt)')} AS leave,
  CAST(count(*) AS INTEGER) AS base_conn_cnt, CAST(count(DISTINCT baseid) AS INTEGER) AS base_uniq_cnt,
  (array_agg(level ORDER BY startt, level NULLS LAST))[1] AS level
FROM ({_ANCHOR_TRACES}) GROUP BY userid, part_date
"""

ANCHOR_DAILY_DWELL_SQL = f"""
SELECT * FROM ({_DWELL}) WHERE part_date BETWEEN '20230301' AND '20230307'
"""

_VALID_DAYS = f"""
SELECT * FROM ({_DWELL})
WHERE length(userid) = 11 AND enter BETWEEN '09:00:00' AND '21:59:59' AND leave BETWEEN '09:00:00' AND '21:59:59'
  AND dura BETWEEN 20 AND 600 AND dura_avg > 0 AND base_uniq_cnt > 1
"""

_VIP_WEEK = f"""
SELECT userid, CAST(count(*) AS INTEGER) AS cnt, min(enter) AS enter_min, max(leave) AS leave_max,
  CAST(sum(dura) // count(*) AS INTEGER) AS timespan_avg, CAST(sum(dura_sum) // count(*) AS INTEGER) AS durasum_avg,
  CAST(sum(dura_sum) AS INTEGER) AS durasum_sum,
  CAST(sum(base_conn_cnt) // count(*) AS INTEGER) AS base_conn_cnt_avg,
  CAST(sum(base_uniq_cnt) // count(*) AS INTEGER) AS base_uniq_cnt_avg,
  (array_agg(level ORDER BY part_date))[1] AS level,
  '20230301' AS start_date, '20230307' AS end_date
FROM ({_VALID_DAYS}) WHERE part_date BETWEEN '20230301' AND '20230307'
GROUP BY userid HAVING count(*) <= 4
"""

VIP_WEEKLY_INFO_SQL = _VIP_WEEK

VIP_CLEANING_FUNNEL_SQL = f"""
WITH raw AS (SELECT * FROM ({_DWELL}) WHERE part_date BETWEEN '20230301' AND '20230307'),
valid AS (SELECT * FROM ({_VALID_DAYS}) WHERE part_date BETWEEN '20230301' AND '20230307'),
per_user AS (SELECT userid, count(*) AS n FROM valid GROUP BY userid)
SELECT '20230301' AS start_date, '20230307' AS end_date,
  (SELECT count(*) FROM raw) AS raw_days, (SELECT count(*) FROM valid) AS valid_days,
  (SELECT coalesce(sum(n), 0) FROM per_user WHERE n <= 4) AS kept_days
"""

ANCHOR_LOYALTY_RANKING_SQL = f"""
WITH w AS (SELECT *, ln(timespan_avg + 1) AS x FROM ({_VIP_WEEK})),
m AS (SELECT avg(x) AS mu, stddev_pop(x) AS sd FROM w),
s AS (SELECT userid, cnt, timespan_avg,
        (CASE WHEN cnt = 1 THEN 2.0 WHEN cnt = 2 THEN 3.0 ELSE 3.5 END)
        + least(greatest((CASE WHEN sd IS NULL OR sd <= 1e-12 * greatest(1, abs(mu)) THEN 0 ELSE (x - mu) / sd END) + 2, 0), 4)
        AS loyalty_cur
      FROM w, m)
SELECT userid, cnt, timespan_avg, CAST(loyalty_cur AS DOUBLE) AS loyalty_cur,
  CAST(row_number() OVER (ORDER BY loyalty_cur DESC, userid) AS INTEGER) AS rank FROM s
"""

_MATCH = f"""
WITH malls AS (SELECT * FROM (SELECT store, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat, {_AREA} AS area
                              FROM mall_list) WHERE area IS NOT NULL),
cells AS (SELECT DISTINCT baseid, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat FROM cell_sites
          WHERE baseid <> '' AND lng IS NOT NULL AND lat IS NOT NULL AND city = '2301'),
coords AS (SELECT DISTINCT lng, lat FROM cells),
pairs AS (SELECT m.store, m.area, c.lng, c.lat,
            1000 * sqrt(((m.lng - c.lng) * 77.521) * ((m.lng - c.lng) * 77.521)
                        + ((m.lat - c.lat) * 111.195) * ((m.lat - c.lat) * 111.195)) AS d
          FROM malls m, coords c
          WHERE ((m.lng - c.lng) * 77.521) * ((m.lng - c.lng) * 77.521)
                + ((m.lat - c.lat) * 111.195) * ((m.lat - c.lat) * 111.195) < 0.09),
near AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lng, lat ORDER BY d, store, area) AS rn FROM pairs)
         WHERE rn = 1),
top AS (SELECT * FROM (SELECT store, area, lng, lat, d,
                         row_number() OVER (PARTITION BY store, area ORDER BY d, lng, lat) AS rn FROM near) WHERE rn <= 5),
radius AS (SELECT *,
  coalesce(sum(CASE WHEN d <= 100 THEN 1 ELSE 0 END) OVER w, 0) AS n_near,
  coalesce(sum(CASE WHEN d > 100 AND d <= 180 THEN 1 ELSE 0 END) OVER w, 0) AS n_mid
  FROM top WINDOW w AS (PARTITION BY store, area ORDER BY d, lng, lat ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (SELECT * FROM radius
         WHERE d < CASE WHEN n_near >= 2 THEN 100 WHEN n_mid >= 1 THEN 180 ELSE 300 END
           AND NOT (starts_with(store, '松湾奥特莱斯') OR starts_with(store, '松湾里'))),
matched AS (SELECT * FROM (SELECT c.baseid, k.lng, k.lat, k.store, k.area, k.d,
                             row_number() OVER (PARTITION BY c.baseid, k.store ORDER BY k.d, k.lng, k.lat) AS rn
                           FROM kept k JOIN cells c ON k.lng = c.lng AND k.lat = c.lat) WHERE rn = 1),
mall_cell_match AS (
  SELECT baseid, lng, lat, store, CAST(dense_rank() OVER (ORDER BY store) AS INTEGER) AS store_id, area,
         round(d, 2) AS dis FROM matched
  UNION ALL
  SELECT baseid, lng, lat, 'outlets', 0, 'songbei', 0.0 FROM ({_ANCHOR_LIST}))
"""

MALL_CELL_MATCH_SQL = _MATCH + "SELECT * FROM mall_cell_match"

_TAGGED = f"""
SELECT t.userid, CAST((t.endt - t.startt) // 1000 AS INTEGER) AS dura_sec, m.store AS mall, m.area, t.startt, t.endt,
  t.level, t.part_date
FROM signal_trace t JOIN mall_cell_match m ON t.baseid = m.baseid
WHERE length(t.userid) = 11 AND {_hour('t.startt')} BETWEEN 9 AND 21 AND {_hour('t.endt')} BETWEEN 9 AND 21
  AND (t.endt - t.startt) / 1000.0 BETWEEN 30 AND 7200
"""

TAG_MALL_TRACES_SQL = _MATCH + f", tagged AS ({_TAGGED}) SELECT * FROM tagged WHERE part_date BETWEEN '20230301' AND '20230409'"

_VISITS = f"""
, tagged AS ({_TAGGED}),
g AS (SELECT userid, mall, area, part_date, min(startt) AS first_t, max(endt) AS last_t,
        (max(endt) - min(startt)) / 60000.0 AS span, sum(dura_sec) / 60.0 AS connected, avg(dura_sec) AS mean_sec,
        (array_agg(level ORDER BY startt, level NULLS LAST))[1] AS level
      FROM (SELECT DISTINCT * FROM tagged) GROUP BY userid, mall, area, part_date),
v AS (SELECT *, {_clock('first_t')} AS enter, {_clock('last_t')} AS leave FROM g
      WHERE span BETWEEN 20 AND 360 AND connected > 10),
o AS (SELECT *, lead(first_t) OVER w AS nf, lead(last_t) OVER w AS nl FROM v
      WINDOW w AS (PARTITION BY userid, part_date ORDER BY enter, mall, area)),
visits AS (SELECT userid, mall, area, part_date, CAST(trunc(span) AS INTEGER) AS timespan,
             CAST(trunc(connected) AS INTEGER) AS dura_sum_min, CAST(trunc(mean_sec / 60) AS INTEGER) AS dura_avg_min,
             CAST(trunc(mean_sec) AS INTEGER) AS dura_avg_sec, enter, leave, level
           FROM o WHERE nf IS NULL OR NOT (nf - first_t < 1200000 OR nl < last_t))
"""

MALL_VISIT_STATS_SQL = _MATCH + _VISITS + " SELECT * FROM visits WHERE part_date BETWEEN '20230301' AND '20230409'"

STAFF_BLACKLIST_SQL = _MATCH + _VISITS + """
SELECT userid, mall, CAST(count(DISTINCT part_date) AS INTEGER) AS visit_cnt, min(part_date) AS min_date,
  '20230301' AS start_date, '20230307' AS end_date
FROM visits WHERE part_date BETWEEN '20230301' AND '20230307'
GROUP BY userid, mall HAVING count(DISTINCT part_date) > 4
"""

APPROX_DWELL_QUANTILES_VISITS_SQL = _MATCH + _VISITS + " SELECT mall, count(*) AS visits FROM visits GROUP BY mall"

_CALL_STATS = """
WITH call_g AS (
  SELECT serv_no AS userid, part_month, count(*) AS loc_cnt, sum(calling_dur) AS calling_dur, sum(called_dur) AS called_dur,
    sum(calling_cnt) AS calling_cnt, sum(called_cnt) AS called_cnt, sum(one_min_calling_cnt) AS one_min_calling_cnt,
    sum(local_call_cnt) AS local_call_cnt, sum(toll_call_cnt) AS toll_call_cnt, sum(roam_call_cnt) AS roam_call_cnt
  FROM call_cells WHERE part_month = '202303' AND serv_no BETWEEN '1' AND '2' AND home_region_code = '451'
  GROUP BY serv_no, part_month),
call_s AS (SELECT *, calling_dur / nullif(calling_cnt, 0) AS calling_avg, called_dur / nullif(called_cnt, 0) AS called_avg FROM call_g),
call_x AS (SELECT *, calling_avg / nullif(calling_cnt, 0) AS calling_univ,
        ln(calling_avg + 1) AS a1, ln(called_avg + 1) AS a2,
        CASE WHEN calling_avg / nullif(calling_cnt, 0) > 0 THEN ln(calling_avg / nullif(calling_cnt, 0)) END AS a3,
        ln(calling_cnt + 1) AS a4, ln(called_cnt + 1) AS a5, ln(one_min_calling_cnt + 1) AS a6, ln(loc_cnt + 1) AS a7
      FROM call_s),
call_m AS (SELECT avg(a1) m1, stddev_pop(a1) s1, avg(a2) m2, stddev_pop(a2) s2, avg(a3) m3, stddev_pop(a3) s3,
        avg(a4) m4, stddev_pop(a4) s4, avg(a5) m5, stddev_pop(a5) s5, avg(a6) m6, stddev_pop(a6) s6,
        avg(a7) m7, stddev_pop(a7) s7 FROM call_x),
call_f AS (SELECT call_x.*, NOT coalesce(
        (coalesce(a1 > m1 + 3 * s1 + 1e-9 * greatest(1, abs(m1)), false) AND coalesce(a4 > m4 + s4 + 1e-9 * greatest(1, abs(m4)), false))
        OR (coalesce(a2 > m2 + 3 * s2 + 1e-9 * greatest(1, abs(m2)), false) AND coalesce(a5 > m5 + s5 + 1e-9 * greatest(1, abs(m5)), false))
        OR coalesce(a3 < m3 - 3 * s3 - 1e-9 * greatest(1, abs(m3)), false)
        OR coalesce(a4 > m4 + 3 * s4 + 1e-9 * greatest(1, abs(m4)), false)
        OR coalesce(a5 > m5 + 3 * s5 + 1e-9 * greatest(1, abs(m5)), false)
        OR coalesce(a6 > m6 + 3 * s6 + 1e-9 * greatest(1, abs(m6)), false)
        OR coalesce(a7 > m7 + 3 * s7 + 1e-9 * greatest(1, abs(m7)), false), false) AS part_valid
      FROM call_x, call_m)
"""

CALL_STATS_MONTHLY_SQL = _CALL_STATS + """
SELECT userid, part_month, CAST(loc_cnt AS INTEGER) AS loc_cnt, CAST(trunc(calling_avg) AS INTEGER) AS calling_avg,
  CAST(trunc(called_avg) AS INTEGER) AS called_avg, calling_cnt, called_cnt, calling_univ, one_min_calling_cnt,
  local_call_cnt, toll_call_cnt, roam_call_cnt, part_valid
FROM call_f
"""

CALL_THRESHOLD_COUNTS_SQL = _CALL_STATS + """
, k AS (SELECT unnest([1, 2, 3, 4]) AS k)
SELECT CAST(k AS INTEGER) AS k, (SELECT count(*) FROM call_x, call_m WHERE a4 > m4 + k.k * s4) AS above FROM k
"""

CALL_EDGES_MONTHLY_SQL = _CALL_STATS + """
, ok AS (SELECT userid FROM call_f WHERE part_valid),
p AS (SELECT * FROM call_pairs WHERE part_month = '202303' AND serv_no <> opp_serv_no
        AND length(serv_no) = 11 AND starts_with(serv_no, '1') AND length(opp_serv_no) = 11 AND starts_with(opp_serv_no, '1')
        AND (opp_region_code = '451' OR opp_region_code > 'I')
        AND serv_no IN (SELECT userid FROM ok) AND opp_serv_no IN (SELECT userid FROM ok))
SELECT serv_no AS userid, opp_serv_no AS opp_userid, sum(calling_dur) AS calling_dur, sum(calling_cnt) AS calling_cnt,
  sum(called_dur) AS called_dur, sum(called_cnt) AS called_cnt, sum(busy_dur) AS busy_dur, sum(busy_call_cnt) AS busy_cnt,
  sum(idle_dur) AS idle_dur, sum(idle_call_cnt) AS idle_cnt, CAST(max(call_days) AS INTEGER) AS call_days,
  CAST(date_diff('day', strptime(min(first_call_date), '%Y%m%d'), strptime(max(last_call_date), '%Y%m%d')) + 1 AS INTEGER)
    AS call_days_span,
  max(call_days) / nullif(date_diff('day', strptime(min(first_call_date), '%Y%m%d'),
                                    strptime(max(last_call_date), '%Y%m%d')) + 1, 0) AS call_dens
FROM p GROUP BY serv_no, opp_serv_no
"""

_EDGES = CALL_EDGES_MONTHLY_SQL.replace("SELECT serv_no AS userid, opp_serv_no AS opp_userid", ", edges AS (SELECT serv_no AS userid, opp_serv_no AS opp_userid", 1) + ")"

SOCIAL_CLOSENESS_SQL = _EDGES + """
, tie AS (SELECT *,
    calling_dur * (1 - (60.0 * busy_dur) / nullif(calling_dur + called_dur, 0)) / nullif(calling_cnt, 0) AS ca,
    calling_cnt * (1 - busy_cnt / nullif(calling_cnt + called_cnt, 0)) AS cc,
    called_dur * (1 - (60.0 * busy_dur) / nullif(calling_dur + called_dur, 0)) / nullif(called_cnt, 0) AS da,
    called_cnt * (1 - busy_cnt / nullif(calling_cnt + called_cnt, 0)) AS dc
  FROM edges),
r AS (SELECT userid, opp_userid,
    CAST(rank() OVER (PARTITION BY userid ORDER BY ca DESC NULLS LAST) AS INTEGER) AS calling_avg_r,
    CAST(rank() OVER (PARTITION BY userid ORDER BY cc DESC NULLS LAST) AS INTEGER) AS calling_cnt_r,
    CAST(rank() OVER (PARTITION BY userid ORDER BY call_days DESC NULLS LAST, call_days_span ASC NULLS LAST) AS INTEGER)
      AS calling_days_r,
    CAST(rank() OVER (PARTITION BY opp_userid ORDER BY da DESC NULLS LAST) AS INTEGER) AS called_avg_r,
    CAST(rank() OVER (PARTITION BY opp_userid ORDER BY dc DESC NULLS LAST) AS INTEGER) AS called_cnt_r,
    CAST(rank() OVER (PARTITION BY opp_userid ORDER BY call_days DESC NULLS LAST, call_days_span ASC NULLS LAST) AS INTEGER)
      AS called_days_r
  FROM tie),
scored AS (SELECT *, 2.0 / (3.0 / (1.0 / calling_avg_r + 1.0 / calling_cnt_r + 1.0 / calling_days_r)
                      + 3.0 / (1.0 / called_avg_r + 1.0 / called_cnt_r + 1.0 / called_days_r)) AS call_score FROM r)
SELECT userid, opp_userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY call_score DESC, opp_userid) AS INTEGER)
  AS score_r, call_score, calling_avg_r, calling_cnt_r, calling_days_r, called_avg_r, called_cnt_r, called_days_r
FROM scored
"""

def _pagerank(iterations: int = 10) -> str:
    """PageRank of the call graph unrolled into one CTE per step."""
    steps = []
    for i in range(1, iterations + 1):
        steps.append(f"""r{i} AS (SELECT v.v, 0.15 + 0.85 * coalesce(c.s, 0) AS r FROM vertices v LEFT JOIN
  (SELECT w.dst, sum(p.r * w.w) AS s FROM weighted w JOIN r{i - 1} p ON w.src = p.v GROUP BY w.dst) c ON v.v = c.dst)""")
    return _EDGES + f"""
, graph AS (SELECT userid AS src, opp_userid AS dst FROM edges WHERE calling_dur > 0 AND calling_cnt > 0),
outdeg AS (SELECT src, count(*) AS od FROM graph GROUP BY src),
weighted AS (SELECT e.src, e.dst, 1.0 / o.od AS w FROM graph e JOIN outdeg o ON e.src = o.src),
vertices AS (SELECT src AS v FROM graph UNION SELECT dst FROM graph),
r0 AS (SELECT v, 0.15 AS r FROM vertices),
{','.join(steps)},
indeg AS (SELECT dst, count(*) AS n FROM graph GROUP BY dst)
SELECT r.v AS userid, r.r AS score, CAST(row_number() OVER (ORDER BY r.r DESC, r.v) AS INTEGER) AS rank,
  CAST(coalesce(i.n, 0) AS INTEGER) AS in_d, CAST(coalesce(o.od, 0) AS INTEGER) AS out_d
FROM r{iterations} r LEFT JOIN indeg i ON r.v = i.dst LEFT JOIN outdeg o ON r.v = o.src
"""


INFLUENCE_PAGERANK_SQL = _pagerank()

LOAD_HOME_LOCATIONS_SQL = """
WITH s AS (SELECT string_split(value, '|') AS p FROM home_lines),
t AS (SELECT trim(p[1]) AS userid, trim(p[2]) AS lng, trim(p[3]) AS lat, trim(p[4]) AS days FROM s WHERE len(p) >= 4)
SELECT userid, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat, CAST(days AS INTEGER) AS days FROM t
WHERE regexp_full_match(lng, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  AND regexp_full_match(days, '[+-]?[0-9]+')
"""

_CUSTOMERS = """
WITH s AS (SELECT value, file_date, string_split(value, '|') AS p FROM customer_lines),
ok AS (SELECT *, len(p) AS n FROM s WHERE len(p) >= 13 AND regexp_full_match(p[len(p)], '[+-]?[0-9]+'))
SELECT p[1] AS stat_date, p[2] AS cust_id, p[3] AS cust_name, p[4] AS city_code, p[5] AS county_code,
  array_to_string(p[6:n - 7], '/') AS cust_addr, p[n - 6] AS unit_name, p[n - 5] AS birth_month, p[n - 4] AS nation,
  p[n - 3] AS language, p[n - 2] AS nationality, p[n - 1] AS gender, CAST(p[n] AS INTEGER) AS age, p[1] AS part_date
FROM ok
"""

LOAD_CUSTOMER_SNAPSHOT_SQL = _CUSTOMERS

CUSTOMER_TEXT_STAGING_SQL = """
SELECT p[1] AS stat_date, p[2] AS cust_id, p[3] AS cust_name, p[4] AS city_code, p[5] AS county_code, p[6] AS cust_addr,
  p[7] AS unit_name, p[8] AS birth_month, p[9] AS nation, p[10] AS language, p[11] AS nationality, p[12] AS gender,
  p[13] AS age, file_date
FROM (SELECT string_split(value, '|') AS p, file_date FROM customer_lines)
"""

DEMOGRAPHICS_MONTHLY_SQL = f"""
WITH sub AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY serv_no ORDER BY user_id DESC) AS rn FROM subscribers
    WHERE part_month = '202303' AND length(serv_no) = 11 AND city_code = '2301') WHERE rn = 1),
cust AS (SELECT DISTINCT * FROM ({_CUSTOMERS}) WHERE part_date = '20230331')
SELECT s.serv_no AS userid, CAST(s.user_id AS VARCHAR) AS user_id, c.cust_id,
  coalesce(s.cust_gender, c.gender) AS gender, CAST(coalesce(s.cust_age, c.age) AS INTEGER) AS age,
  coalesce(s.cust_birth_date, c.birth_month) AS birth_date, c.nation, c.language, '202303' AS part_month
FROM sub s JOIN cust c ON CAST(s.cust_id AS VARCHAR) = c.cust_id
"""

LOAD_SUBSCRIBERS_SQL = "SELECT * FROM subscribers WHERE part_month = '202303'"
LOAD_CALL_PAIRS_SQL = "SELECT * FROM call_pairs WHERE part_month = '202303'"
LOAD_CALL_CELLS_SQL = "SELECT * FROM call_cells WHERE part_month = '202303'"
LOAD_SIGNAL_TRACE_SQL = "SELECT * FROM signal_trace WHERE part_date BETWEEN '20230301' AND '20230409'"

REDATE_APP_TRAFFIC_SQL = """
SELECT userid, flow, appid, appname, lon, lat, hour, '202401' || right(part_date, 2) AS part_date
FROM app_traffic WHERE starts_with(part_date, '202303')
"""

EXPORT_TRACE_TEXT_SQL = """
SELECT concat_ws('|', coalesce(iccid1, ''), coalesce(iccid2, ''), coalesce(userid, ''), coalesce(baseid, ''),
  coalesce(basein, ''), coalesce(CAST(startt AS VARCHAR), ''), coalesce(CAST(endt AS VARCHAR), ''),
  coalesce(CAST(level AS VARCHAR), ''), coalesce(part_date, '')) AS line
FROM signal_trace WHERE part_date = '20230305'
"""

def _sec(clock: str) -> str:
    return (f"(CAST(substr({clock}, 1, 2) AS INTEGER) * 3600 + CAST(substr({clock}, 4, 2) AS INTEGER) * 60"
            f" + CAST(substr({clock}, 7, 2) AS INTEGER))")


_PERIOD_IDX = "date_diff('day', DATE '2023-03-01', CAST(strptime(part_date, '%Y%m%d') AS DATE)) // 7"

_DAILY = _MATCH + _VISITS + f"""
, pv AS (SELECT *, {_PERIOD_IDX} AS pidx FROM visits),
bl AS (SELECT userid, mall, pidx FROM pv GROUP BY userid, mall, pidx HAVING count(DISTINCT part_date) > 4),
first_bl AS (SELECT userid, mall, min(pidx) AS first_p FROM bl GROUP BY userid, mall),
kept_visits AS (SELECT pv.* FROM pv LEFT JOIN first_bl b ON pv.userid = b.userid AND pv.mall = b.mall
         WHERE b.first_p IS NULL OR b.first_p > pv.pidx),
daily AS (
  SELECT userid, part_date, min(enter) AS start_time, max(leave) AS end_time,
    ({_sec('max(leave)')} - {_sec('min(enter)')}) / 60.0 AS total_exact,
    avg(timespan) AS span_exact, sum(dura_sum_min) AS dss, avg(dura_sum_min) AS dsa_exact, count(*) AS mc,
    list_sort(list(mall)) AS mall_list,
    count_if(area = 'center') AS ac, count_if(area = 'songbei') AS asb, count_if(area = 'shida') AS ash,
    (array_agg(level ORDER BY enter, level NULLS LAST))[1] AS level
  FROM kept_visits GROUP BY userid, part_date)
"""

DAILY_VISIT_SUMMARY_SQL = _DAILY + """
SELECT userid, part_date, start_time, end_time, CAST(trunc(total_exact) AS INTEGER) AS timespan_total,
  CAST(trunc(span_exact) AS INTEGER) AS timespan_avg, CAST(dss AS INTEGER) AS dura_sum_sum,
  CAST(trunc(dsa_exact) AS INTEGER) AS dura_sum_avg, CAST(mc AS INTEGER) AS mall_cnt, mall_list,
  CAST(ac AS INTEGER) AS area_center_cnt, CAST(asb AS INTEGER) AS area_songbei_cnt, CAST(ash AS INTEGER) AS area_shida_cnt,
  level
FROM daily WHERE part_date BETWEEN '20230301' AND '20230409'
"""

PERIOD_VISIT_SUMMARY_SQL = _DAILY + """
, wk AS (SELECT * FROM daily WHERE part_date BETWEEN '20230301' AND '20230307'),
hist AS (SELECT userid, MAP(list(mall ORDER BY mall), list(c ORDER BY mall)) AS mall_list FROM (
           SELECT userid, m AS mall, CAST(count(*) AS INTEGER) AS c FROM (SELECT userid, unnest(mall_list) AS m FROM wk)
           GROUP BY userid, m) GROUP BY userid)
SELECT w.userid, '20230301' AS start_date, '20230307' AS end_date, CAST(count(*) AS INTEGER) AS visit_cnt,
  min(start_time) AS start_min, max(end_time) AS end_max, CAST(trunc(avg(total_exact)) AS INTEGER) AS timespan_day_avg,
  CAST(trunc(avg(span_exact)) AS INTEGER) AS timespan_mall_avg, CAST(trunc(avg(dss)) AS INTEGER) AS dura_day_avg,
  CAST(trunc(sum(dss) / sum(mc)) AS INTEGER) AS dura_mall_avg, CAST(sum(mc) AS INTEGER) AS mall_cnt,
  any_value(h.mall_list) AS mall_list, CAST(sum(ac) AS INTEGER) AS area_center_cnt,
  CAST(sum(asb) AS INTEGER) AS area_songbei_cnt, CAST(sum(ash) AS INTEGER) AS area_shida_cnt
FROM wk w JOIN hist h ON w.userid = h.userid GROUP BY w.userid
"""

MALL_DAILY_FOOTFALL_SQL = _MATCH + _VISITS + f"""
, pv AS (SELECT *, {_PERIOD_IDX} AS pidx FROM visits),
bl AS (SELECT userid, mall, pidx FROM pv GROUP BY userid, mall, pidx HAVING count(DISTINCT part_date) > 4),
kept_visits AS (SELECT pv.* FROM pv ANTI JOIN bl ON pv.userid = bl.userid AND pv.mall = bl.mall AND pv.pidx = bl.pidx)
SELECT mall, part_date, count(DISTINCT userid) AS visitors, CAST(sum(timespan) AS BIGINT) AS minutes,
  sum(timespan) / count(DISTINCT userid) AS avg_minutes
FROM kept_visits GROUP BY mall, part_date
"""

ANCHOR_CROSS_SHOPPING_SQL = _MATCH + _VISITS + f"""
, customers AS (SELECT DISTINCT userid FROM ({_VIP_WEEK})),
n AS (SELECT count(*) AS n FROM customers)
SELECT mall, count(DISTINCT userid) AS shoppers, count(DISTINCT userid) / any_value(n.n) AS share
FROM visits, n
WHERE mall <> 'outlets' AND part_date BETWEEN '20230301' AND '20230307' AND userid IN (SELECT userid FROM customers)
GROUP BY mall
"""

_LOYALTY_CHAIN_ALL = f"""
WITH RECURSIVE days AS (SELECT *, {_PERIOD_IDX} AS pidx FROM ({_VALID_DAYS})),
weeks AS (SELECT userid, pidx, count(*) AS cnt, sum(dura) // count(*) AS timespan_avg FROM days
          WHERE pidx BETWEEN 0 AND LAST_PERIOD GROUP BY userid, pidx HAVING count(*) <= 4),
x AS (SELECT *, ln(timespan_avg + 1) AS lx FROM weeks),
m AS (SELECT pidx, avg(lx) AS mu, stddev_pop(lx) AS sd FROM x GROUP BY pidx),
scores AS (SELECT x.userid, x.pidx,
             (CASE WHEN cnt = 1 THEN 2.0 WHEN cnt = 2 THEN 3.0 ELSE 3.5 END)
             + least(greatest((CASE WHEN sd IS NULL OR sd <= 1e-12 * greatest(1, abs(mu)) THEN 0
                                    ELSE (lx - mu) / sd END) + 2, 0), 4) AS cur
           FROM x JOIN m ON x.pidx = m.pidx),
firsts AS (SELECT userid, min(pidx) AS p0 FROM scores GROUP BY userid),
chain(userid, pidx, cur, loy) AS (
  SELECT f.userid, f.p0, CAST(s.cur AS DOUBLE), CAST(s.cur AS DOUBLE)
  FROM firsts f JOIN scores s ON s.userid = f.userid AND s.pidx = f.p0
  UNION ALL
  SELECT c.userid, c.pidx + 1, CAST(coalesce(s.cur, 0) AS DOUBLE),
         CAST(coalesce(s.cur, 0) + (CASE WHEN c.loy > 0.3 THEN c.loy ELSE 0 END) / 2 AS DOUBLE)
  FROM chain c LEFT JOIN scores s ON s.userid = c.userid AND s.pidx = c.pidx + 1
  WHERE c.pidx < LAST_PERIOD)
"""

# Whole periods of the history: 20230301 to 20230404.
_LOYALTY_CHAIN = _LOYALTY_CHAIN_ALL.replace("LAST_PERIOD", "4")

VIP_LOYALTY_HISTORY_SQL = _LOYALTY_CHAIN + """
SELECT userid, strftime(DATE '2023-03-01' + INTERVAL (7 * pidx) DAY, '%Y%m%d') AS start_date,
  strftime(DATE '2023-03-01' + INTERVAL (7 * pidx + 6) DAY, '%Y%m%d') AS end_date,
  cur AS loyalty_cur, loy AS loyalty
FROM chain WHERE loy > 0.3
"""

_SUMMARIES = f"""
, summ AS (SELECT userid, {_PERIOD_IDX} AS pidx, sum(mc) AS mall_cnt, trunc(avg(span_exact)) AS tma
           FROM daily GROUP BY userid, {_PERIOD_IDX})
"""

TARGET_PORTRAIT_SQL = _DAILY + _SUMMARIES + """
, wk AS (SELECT * FROM summ WHERE pidx = 0),
act AS (SELECT userid, part_date, count(*) AS act_d FROM tagged
        WHERE part_date BETWEEN '20230301' AND '20230307' AND userid IN (SELECT userid FROM wk)
        GROUP BY userid, part_date),
acts AS (SELECT userid,
    avg(CASE WHEN dayofweek(CAST(strptime(part_date, '%Y%m%d') AS DATE)) NOT IN (0, 6) THEN act_d END) AS act_weekday,
    avg(CASE WHEN dayofweek(CAST(strptime(part_date, '%Y%m%d') AS DATE)) IN (0, 6) THEN act_d END) AS act_weekend,
    CAST(sum(act_d) AS DOUBLE) AS act_w
  FROM act GROUP BY userid)
SELECT w.userid, '20230301' AS start_date, '20230307' AS end_date, CAST(w.mall_cnt AS INTEGER) AS cnt_w,
  CAST(w.mall_cnt AS INTEGER) AS cnt_m, CAST(w.tma * w.mall_cnt AS INTEGER) AS duration_w,
  CAST(w.tma * w.mall_cnt AS INTEGER) AS duration_m, CAST(w.tma AS INTEGER) AS duration_avg_w,
  CAST(w.tma AS INTEGER) AS duration_avg_m, a.act_weekday, a.act_weekend, a.act_w, a.act_w AS act_m
FROM wk w LEFT JOIN acts a ON w.userid = a.userid
"""

MONTHLY_COHORT_SQL = (_DAILY.replace("\nWITH malls AS", "\nWITH RECURSIVE malls AS", 1) + _SUMMARIES + ", "
                      + _LOYALTY_CHAIN.replace("WITH RECURSIVE ", "", 1) + """
SELECT DISTINCT userid, 'vip' AS part_type FROM chain WHERE loy > 0.3
UNION SELECT DISTINCT userid, 'vip' FROM weeks
UNION SELECT DISTINCT userid, 'target' FROM summ WHERE pidx BETWEEN 0 AND 4
""")

# Every period with data, including 20230405..20230411 (April's audience).
_COHORTS = (_DAILY.replace("\nWITH malls AS", "\nWITH RECURSIVE malls AS", 1) + _SUMMARIES + ", "
            + _LOYALTY_CHAIN_ALL.replace("LAST_PERIOD", "5").replace("WITH RECURSIVE ", "", 1) + """
, cohorts AS (
  SELECT DISTINCT userid, 'vip' AS part_type, '202303' AS month FROM chain WHERE loy > 0.3 AND pidx <= 4
  UNION SELECT DISTINCT userid, 'vip', '202303' FROM weeks WHERE pidx <= 4
  UNION SELECT DISTINCT userid, 'target', '202303' FROM summ WHERE pidx BETWEEN 0 AND 4
  UNION SELECT DISTINCT userid, 'vip', '202304' FROM chain WHERE loy > 0.3 AND pidx = 5
  UNION SELECT DISTINCT userid, 'vip', '202304' FROM weeks WHERE pidx = 5
  UNION SELECT DISTINCT userid, 'target', '202304' FROM summ WHERE pidx = 5)
""")

APP_TRAFFIC_HOURLY_SQL = _COHORTS + """
, t AS (SELECT *, TRY_CAST(hour AS INTEGER) AS h FROM app_traffic)
SELECT t.userid, c.part_type, t.part_date, t.appid, t.appname, t.h AS hour, sum(t.flow) AS flow
FROM t JOIN cohorts c ON t.userid = c.userid AND substr(t.part_date, 1, 6) = c.month
WHERE t.h IS NOT NULL
GROUP BY t.userid, c.part_type, t.part_date, t.appid, t.appname, t.h
"""

_head, _tail = APP_TRAFFIC_HOURLY_SQL.rsplit("\nSELECT t.userid", 1)
APP_PEAK_HOUR_SQL = _head + "\n, hourly AS (SELECT t.userid" + _tail + """)
, sums AS (SELECT userid, part_type, hour, sum(flow) AS flow FROM hourly
           WHERE part_date BETWEEN '20230301' AND '20230307' AND starts_with(appid, 'C')
           GROUP BY userid, part_type, hour HAVING sum(flow) IS NOT NULL)
SELECT userid, part_type, '20230301' AS start_date, '20230307' AS end_date, CAST(arg_max(hour, (flow, -hour)) AS INTEGER) AS hour,
  CAST(max(flow) AS BIGINT) AS flow
FROM sums GROUP BY userid, part_type
"""

def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_shop, _pay, _fin = _in_list(SHOPPING_APPS), _in_list(PAYMENT_APPS), _in_list(FINANCE_APPS)
_listed = _in_list(SHOPPING_APPS + PAYMENT_APPS + FINANCE_APPS)

CONSUMPTION_PORTRAIT_SQL = _head + "\n, hourly AS (SELECT t.userid" + _tail + f""")
, daily_app AS (SELECT userid, part_type, part_date, appid, appname, sum(flow) AS flow FROM hourly
                GROUP BY userid, part_type, part_date, appid, appname),
listed AS (SELECT *, ln(flow) AS lx FROM daily_app
           WHERE appid IN {_listed} AND flow > 0),
mom AS (SELECT appid, appname, part_date, avg(lx) AS mu, stddev_pop(lx) AS sd FROM listed GROUP BY appid, appname, part_date),
sc AS (SELECT l.userid, l.part_type, l.part_date, l.appid,
         least(greatest(3 + CASE WHEN m.sd IS NULL OR m.sd <= 1e-12 * greatest(1, abs(m.mu)) THEN 0
                                 ELSE (l.lx - m.mu) / m.sd END, 1), 5) AS score
       FROM listed l JOIN mom m ON l.appid = m.appid AND l.appname IS NOT DISTINCT FROM m.appname
         AND l.part_date = m.part_date),
cat AS (SELECT userid, part_type, part_date,
          coalesce(max(CASE WHEN appid IN {_shop} THEN score END), 0) AS shop_score,
          coalesce(max(CASE WHEN appid IN {_pay} THEN score END), 0) AS pay_score,
          coalesce(max(CASE WHEN appid IN {_fin} THEN score END), 0) AS fin_score
        FROM sc GROUP BY userid, part_type, part_date),
hsum AS (SELECT userid, part_type, part_date, hour, sum(flow) AS flow FROM hourly WHERE starts_with(appid, 'C')
         GROUP BY userid, part_type, part_date, hour HAVING sum(flow) IS NOT NULL),
peak AS (SELECT userid, part_type, part_date, arg_max(hour, (flow, -hour)) AS act_hour FROM hsum
         GROUP BY userid, part_type, part_date),
active AS (SELECT userid, part_type, part_date FROM cat UNION SELECT userid, part_type, part_date FROM peak),
first_days AS (SELECT userid, part_type, min(part_date) AS d0 FROM active
               WHERE part_date BETWEEN '20230301' AND '20230409' GROUP BY userid, part_type),
spine AS (SELECT userid, part_type, strftime(d, '%Y%m%d') AS part_date FROM first_days,
            generate_series(CAST(strptime(d0, '%Y%m%d') AS DATE), DATE '2023-04-09', INTERVAL 1 DAY) AS g(d)),
rows_ AS (SELECT s.userid, s.part_type, s.part_date, coalesce(c.shop_score, 0) AS shop_score,
            coalesce(c.pay_score, 0) AS pay_score, coalesce(c.fin_score, 0) AS fin_score,
            CAST(coalesce(p.act_hour, -1) AS INTEGER) AS act_hour
          FROM spine s LEFT JOIN cat c USING (userid, part_type, part_date) LEFT JOIN peak p USING (userid, part_type, part_date)),
lagged AS (SELECT *, lag(shop_score) OVER w AS ps, lag(pay_score) OVER w AS pp, lag(fin_score) OVER w AS pf FROM rows_
           WINDOW w AS (PARTITION BY userid, part_type ORDER BY part_date))
SELECT userid, part_type, part_date, CAST(shop_score AS DOUBLE) AS shop_score, CAST(pay_score AS DOUBLE) AS pay_score,
  CAST(fin_score AS DOUBLE) AS fin_score,
  CAST(CASE WHEN shop_score = 0 OR ps IS NULL OR ps = 0 THEN 0 ELSE shop_score - ps END AS DOUBLE) AS shop_incr,
  CAST(CASE WHEN pay_score = 0 OR pp IS NULL OR pp = 0 THEN 0 ELSE pay_score - pp END AS DOUBLE) AS pay_incr,
  CAST(CASE WHEN fin_score = 0 OR pf IS NULL OR pf = 0 THEN 0 ELSE fin_score - pf END AS DOUBLE) AS fin_incr,
  act_hour
FROM lagged
"""

_chead, _ctail = CONSUMPTION_PORTRAIT_SQL.rsplit("\nSELECT userid, part_type, part_date, CAST(shop_score", 1)


def _growth(cur: str, prev: str) -> str:
    return f"CASE WHEN {prev} IS NULL OR {prev} = 0 THEN 0.0 ELSE coalesce({cur} / {prev} - 1, 0.0) END"


INTENTION_PORTRAIT_SQL = _chead + "\n, consumption AS (SELECT userid, part_type, part_date, CAST(shop_score" + _ctail + f""")
, vip_rows AS (
    SELECT u.userid, u.pidx, coalesce(w.cnt, 0) AS cnt_w, coalesce(w.timespan_avg * w.cnt, 0) AS duration_w,
      coalesce(w.timespan_avg, 0) AS duration_avg_w, c.cur AS act
    FROM (SELECT userid, pidx FROM chain WHERE loy > 0.3 AND pidx IN (0, 1)
          UNION SELECT userid, 0 FROM weeks WHERE pidx <= 0
          UNION SELECT userid, 1 FROM weeks WHERE pidx <= 1) u
    LEFT JOIN weeks w ON w.userid = u.userid AND w.pidx = u.pidx
    LEFT JOIN chain c ON c.userid = u.userid AND c.pidx = u.pidx AND c.loy > 0.3),
target_members AS (SELECT userid, 0 AS pidx FROM summ WHERE pidx <= 0 UNION SELECT userid, 1 FROM summ WHERE pidx <= 1),
acts AS (SELECT a.userid, m.pidx, CAST(sum(a.act_d) AS DOUBLE) AS act_w
         FROM (SELECT userid, part_date, count(*) AS act_d FROM tagged GROUP BY userid, part_date) a
         JOIN target_members m ON a.userid = m.userid AND {_PERIOD_IDX.replace('part_date', 'a.part_date')} = m.pidx
         GROUP BY a.userid, m.pidx),
target_rows AS (
    SELECT m.userid, m.pidx, coalesce(s.mall_cnt, 0) AS cnt_w, coalesce(s.tma * s.mall_cnt, 0) AS duration_w,
      coalesce(s.tma, 0) AS duration_avg_w, a.act_w AS act
    FROM target_members m LEFT JOIN summ s ON s.userid = m.userid AND s.pidx = m.pidx
    LEFT JOIN acts a ON a.userid = m.userid AND a.pidx = m.pidx),
offline AS (SELECT *, 'vip' AS part_type FROM vip_rows UNION ALL SELECT *, 'target' FROM target_rows),
online AS (SELECT userid, part_type, {_PERIOD_IDX} AS pidx, avg(shop_score) AS shop_score FROM consumption
           GROUP BY userid, part_type, {_PERIOD_IDX}),
period_peak AS (SELECT userid, part_type, arg_max(hour, (flow, -hour)) AS hour FROM (
    SELECT userid, part_type, hour, sum(flow) AS flow FROM hourly
    WHERE part_date BETWEEN '20230308' AND '20230314' AND starts_with(appid, 'C')
    GROUP BY userid, part_type, hour HAVING sum(flow) IS NOT NULL) GROUP BY userid, part_type)
SELECT o.userid, o.part_type, '20230308' AS start_date, '20230314' AS end_date, CAST(o.cnt_w AS INTEGER) AS visit_cnt,
  CAST(o.duration_avg_w AS INTEGER) AS visit_avg, {_growth('o.duration_w', 'p.duration_w')} AS visit_incr,
  {_growth('o.act', 'p.act')} AS act_incr, n.shop_score,
  CASE WHEN n.userid IS NULL THEN NULL WHEN q.shop_score IS NULL OR q.shop_score = 0 THEN 0.0
       ELSE n.shop_score - q.shop_score END AS shop_incr,
  CASE WHEN n.userid IS NULL THEN NULL ELSE CAST(coalesce(k.hour, -1) AS INTEGER) END AS act_hour
FROM offline o
LEFT JOIN offline p ON p.userid = o.userid AND p.part_type = o.part_type AND p.pidx = 0
LEFT JOIN online n ON n.userid = o.userid AND n.part_type = o.part_type AND n.pidx = 1
LEFT JOIN online q ON q.userid = o.userid AND q.part_type = o.part_type AND q.pidx = 0
LEFT JOIN period_peak k ON k.userid = o.userid AND k.part_type = o.part_type
WHERE o.pidx = 1
"""

_rhead, _rtail = INFLUENCE_PAGERANK_SQL.rsplit("\nSELECT r.v AS userid", 1)

SOCIAL_USER_PORTRAIT_SQL = _COHORTS + ", " + _rhead.replace("WITH ", "", 1) + "\n, ranking AS (SELECT r.v AS userid" + _rtail + """)
, members AS (SELECT DISTINCT userid, part_type FROM cohorts WHERE month = '202303'),
j AS (SELECT c.userid, c.part_type,
        ln(coalesce(trunc(f.calling_avg), 0) * f.calling_cnt + coalesce(trunc(f.called_avg), 0) * f.called_cnt + 1) AS td,
        ln(f.calling_cnt + f.called_cnt + 1) AS tc
      FROM members c JOIN call_f f ON c.userid = f.userid),
mo AS (SELECT avg(td) AS mu_d, stddev_pop(td) AS sd_d, avg(tc) AS mu_c, stddev_pop(tc) AS sd_c FROM j),
z AS (SELECT j.userid, j.part_type,
        CASE WHEN sd_d IS NULL OR sd_d <= 1e-12 * greatest(1, abs(mu_d)) THEN (CASE WHEN td IS NOT NULL THEN 0.0 END)
             ELSE (td - mu_d) / sd_d END AS score_dur,
        CASE WHEN sd_c IS NULL OR sd_c <= 1e-12 * greatest(1, abs(mu_c)) THEN (CASE WHEN tc IS NOT NULL THEN 0.0 END)
             ELSE (tc - mu_c) / sd_c END AS score_cnt
      FROM j CROSS JOIN mo)
SELECT z.userid, z.part_type, z.score_dur, z.score_cnt, r.score AS score_pr,
  CAST(dense_rank() OVER (ORDER BY r.rank) AS INTEGER) AS rank_l, r.rank AS rank_g
FROM z JOIN ranking r ON z.userid = r.userid
"""

_khead, _ktail = SOCIAL_CLOSENESS_SQL.rsplit("\nSELECT userid, opp_userid, CAST(row_number()", 1)

SOCIAL_MUTUAL_PORTRAIT_SQL = (_COHORTS + ", " + _khead.replace("WITH ", "", 1)
                              + "\n, close AS (SELECT userid, opp_userid, CAST(row_number()" + _ktail + """)
SELECT c.userid, c.part_type, k.opp_userid, k.calling_avg_r AS rank_avg, k.calling_cnt_r AS rank_cnt, k.score_r AS rank_dis,
  k.call_score AS score_dis
FROM (SELECT DISTINCT userid, part_type FROM cohorts WHERE month = '202303') c JOIN close k ON c.userid = k.userid
""")

_dhead, _dtail = DEMOGRAPHICS_MONTHLY_SQL.rsplit("\nSELECT s.serv_no AS userid", 1)
_DEMO = _COHORTS + ", " + _dhead.replace("WITH ", "", 1) + "\n, demo AS (SELECT s.serv_no AS userid" + _dtail + ")"

COHORT_DEMOGRAPHICS_SQL = _DEMO + """
SELECT c.userid, c.part_type, d.gender, d.age, d.birth_date, d.nation, d.language
FROM (SELECT DISTINCT userid, part_type FROM cohorts WHERE month = '202303') c JOIN demo d ON c.userid = d.userid
"""

_HOMES = "(" + LOAD_HOME_LOCATIONS_SQL + ")"

COHORT_HOME_LOCATIONS_SQL = _COHORTS + f"""
SELECT c.userid, c.part_type, h.lng, h.lat, h.days
FROM (SELECT DISTINCT userid, part_type FROM cohorts WHERE month = '202303') c JOIN {_HOMES} h ON c.userid = h.userid
"""

HOME_COVERAGE_SQL = _COHORTS + f"""
, homes AS (SELECT * FROM {_HOMES}),
aud AS (SELECT c.part_type, h.days FROM (SELECT DISTINCT userid, part_type FROM cohorts WHERE month = '202303') c
        JOIN homes h ON c.userid = h.userid)
SELECT h.days, count(*) AS rows, count(DISTINCT h.userid) AS users,
  coalesce((SELECT count(*) FROM aud WHERE aud.days = h.days AND part_type = 'vip'), 0) AS vip_rows,
  coalesce((SELECT count(*) FROM aud WHERE aud.days = h.days AND part_type = 'target'), 0) AS target_rows
FROM homes h GROUP BY h.days
"""

_uhead, _utail = SOCIAL_USER_PORTRAIT_SQL.rsplit("\nSELECT z.userid, z.part_type", 1)

SEED_CLUSTERS_SQL = (_uhead + "\n, sup AS (SELECT z.userid, z.part_type" + _utail + ")"
                     + ", " + _dhead.replace("\nWITH ", "", 1) + "\n, demo AS (SELECT s.serv_no AS userid" + _dtail + ")" + """
, dual AS (SELECT userid FROM cohorts WHERE month = '202303' GROUP BY userid HAVING count(DISTINCT part_type) = 2),
cand AS (SELECT d.userid, m.gender AS g, m.age, c.loy AS loyalty,
           CASE WHEN m.age BETWEEN 18 AND 25 THEN 0 WHEN m.age BETWEEN 26 AND 35 THEN 1 WHEN m.age BETWEEN 36 AND 45 THEN 2
                WHEN m.age BETWEEN 46 AND 60 THEN 3 ELSE 4 END AS band
         FROM dual d JOIN demo m ON d.userid = m.userid
         JOIN chain c ON c.userid = d.userid AND c.pidx = 0 AND c.loy > 0.3
         WHERE m.age BETWEEN 18 AND 75 AND m.gender <> '3' AND c.loy > 2
           AND d.userid IN (SELECT userid FROM sup WHERE part_type = 'vip')),
seg AS (SELECT *, CAST(2 * band + CASE WHEN g = '1' THEN 1 ELSE 2 END AS INTEGER) AS cid FROM cand),
num AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY loyalty DESC, userid) AS rn,
          count(*) OVER (PARTITION BY cid) AS n FROM seg)
SELECT userid, cid, CASE WHEN g = '1' THEN 'm' ELSE 'w' END AS gender, age, loyalty,
  '20230301' AS start_date, '20230307' AS end_date
FROM num WHERE rn < floor(0.6 * n)
""")

_shead, _stail = SEED_CLUSTERS_SQL.rsplit("\nSELECT userid, cid, CASE WHEN g = '1'", 1)

SEED_MALL_HISTOGRAM_SQL = _shead + "\n, seeds AS (SELECT userid, cid, CASE WHEN g = '1'" + _stail + """)
SELECT s.cid, v.mall, CAST(count(*) AS INTEGER) AS mcnt
FROM seeds s JOIN kept_visits v ON s.userid = v.userid
WHERE v.pidx = 0 AND NOT (starts_with(v.mall, '松湾奥特莱斯') OR starts_with(v.mall, '松湾里'))
GROUP BY s.cid, v.mall
"""

SEED_ACTIVITY_DESCRIPTOR_SQL = _shead + "\n, seeds AS (SELECT userid, cid, CASE WHEN g = '1'" + _stail + """)
, act0 AS (SELECT userid, part_date, count(*) AS act_d FROM tagged
           WHERE part_date BETWEEN '20230301' AND '20230307' AND userid IN (SELECT userid FROM summ WHERE pidx = 0)
           GROUP BY userid, part_date),
acts0 AS (SELECT userid,
    avg(CASE WHEN dayofweek(CAST(strptime(part_date, '%Y%m%d') AS DATE)) NOT IN (0, 6) THEN act_d END) AS wd,
    avg(CASE WHEN dayofweek(CAST(strptime(part_date, '%Y%m%d') AS DATE)) IN (0, 6) THEN act_d END) AS we
  FROM act0 GROUP BY userid),
x0 AS (SELECT s.cid, ln(1 + coalesce(a.wd, 0)) AS xw, ln(1 + coalesce(a.we, 0)) AS xe
       FROM seeds s LEFT JOIN acts0 a ON s.userid = a.userid)
SELECT cid, avg(xw) AS act_weekday_avg, stddev_pop(xw) AS act_weekday_std, avg(xe) AS act_weekend_avg,
  stddev_pop(xe) AS act_weekend_std
FROM x0 GROUP BY cid
"""

_TIES = (_shead + "\n, seeds AS (SELECT userid, cid, CASE WHEN g = '1'" + _stail + ")" + _khead[len(_EDGES):]
          + "\n, close AS (SELECT userid, opp_userid, CAST(row_number()" + _ktail + ")"
          + """
, ties AS (SELECT s.userid, k.opp_userid, s.cid, k.call_score AS social_inti FROM seeds s JOIN close k ON s.userid = k.userid)
""")

SEED_SOCIAL_TIES_SQL = _TIES + "SELECT * FROM ties"

PROSPECT_SOCIAL_SIMILARITY_SQL = _TIES + "SELECT opp_userid AS userid, max(social_inti) AS social_sim FROM ties GROUP BY opp_userid"

_ihead, _itail = INTENTION_PORTRAIT_SQL.rsplit("\nSELECT o.userid, o.part_type, '20230308'", 1)
_SEED_INTENT = (_shead + "\n, seeds AS (SELECT userid, cid, CASE WHEN g = '1'" + _stail + ")"
                + _ihead[len(_COHORTS):]
                + "\n, intent_p1 AS (SELECT o.userid, o.part_type, '20230308'" + _itail + ")")

# The seed descriptors use the first period's intention rows (20230301..20230307).
_SEED_INTENT_P0 = (_SEED_INTENT.replace("AND n.pidx = 1", "AND n.pidx = 0").replace("AND q.pidx = 0", "AND q.pidx = -1")
                   .replace("WHERE o.pidx = 1", "WHERE o.pidx = 0")
                   .replace("AND p.pidx = 0", "AND p.pidx = -1")
                   .replace("WHERE part_date BETWEEN '20230308' AND '20230314' AND starts_with(appid, 'C')",
                            "WHERE part_date BETWEEN '20230301' AND '20230307' AND starts_with(appid, 'C')"))

SEED_SHOP_DESCRIPTOR_SQL = _SEED_INTENT_P0 + """
, j0 AS (SELECT s.cid, i.shop_score FROM seeds s LEFT JOIN intent_p1 i ON s.userid = i.userid AND i.part_type = 'vip')
SELECT cid, avg(shop_score) AS shop_avg, stddev_pop(shop_score) AS shop_std,
  count_if(shop_score IS NULL OR shop_score = 0) / count(*) AS null_score
FROM j0 GROUP BY cid
"""

SEED_HOUR_SIMILARITY_SQL = _SEED_INTENT_P0 + """
, h0 AS (SELECT s.cid, i.act_hour, count(*) AS n FROM seeds s JOIN intent_p1 i ON s.userid = i.userid AND i.part_type = 'vip'
         WHERE i.act_hour > 0 GROUP BY s.cid, i.act_hour)
SELECT cid, act_hour, CASE WHEN max(n) OVER w <> min(n) OVER w
                           THEN (n - min(n) OVER w) / (max(n) OVER w - min(n) OVER w) END AS act_sim
FROM h0 WINDOW w AS (PARTITION BY cid)
"""

SEED_AGE_SIMILARITY_SQL = _shead + "\n, seeds AS (SELECT userid, cid, CASE WHEN g = '1'" + _stail + """)
, seen AS (SELECT gender, age, CAST(count(*) AS BIGINT) AS cnt FROM seeds GROUP BY gender, age),
pts AS (SELECT gender, age, cnt FROM seen UNION ALL SELECT DISTINCT gender, 17, CAST(0 AS BIGINT) FROM seen),
nx AS (SELECT *, lead(age) OVER (PARTITION BY gender ORDER BY age) AS na, lead(cnt) OVER (PARTITION BY gender ORDER BY age) AS nc
       FROM pts),
filled AS (SELECT gender, age, cnt FROM seen
           UNION ALL SELECT gender, g2, nc + ((cnt - nc) >> (g2 - a0))
           FROM (SELECT gender, age AS a0, cnt, nc, unnest(range(age + 1, na)) AS g2 FROM nx WHERE na > age + 1)),
banded AS (SELECT *, CAST(2 * (CASE WHEN age BETWEEN 18 AND 25 THEN 0 WHEN age BETWEEN 26 AND 35 THEN 1
                                    WHEN age BETWEEN 36 AND 45 THEN 2 WHEN age BETWEEN 46 AND 60 THEN 3 ELSE 4 END)
                          + CASE WHEN gender = 'm' THEN 1 ELSE 2 END AS INTEGER) AS cid
           FROM filled WHERE age >= 18)
SELECT cid, CAST(age AS INTEGER) AS age, gender,
  CASE WHEN max(cnt) OVER w <> min(cnt) OVER w THEN (cnt - min(cnt) OVER w) / (max(cnt) OVER w - min(cnt) OVER w) END
    AS age_sim
FROM banded WINDOW w AS (PARTITION BY cid)
"""

VIP_PORTRAIT_SQL = _LOYALTY_CHAIN + """
, loyal AS (SELECT userid, cur, loy FROM chain WHERE pidx = 1 AND loy > 0.3),
wk AS (SELECT userid, cnt, timespan_avg FROM weeks WHERE pidx = 1),
mtd AS (SELECT userid, sum(cnt) AS cnt_m, sum(timespan_avg * cnt) AS duration_m FROM weeks WHERE pidx <= 1 GROUP BY userid),
users AS (SELECT userid FROM loyal UNION SELECT userid FROM wk UNION SELECT userid FROM mtd)
SELECT u.userid, CAST(coalesce(w.cnt, 0) AS INTEGER) AS cnt_w, CAST(coalesce(m.cnt_m, 0) AS INTEGER) AS cnt_m,
  CAST(coalesce(w.timespan_avg * w.cnt, 0) AS INTEGER) AS duration_w, CAST(coalesce(m.duration_m, 0) AS INTEGER) AS duration_m,
  CAST(coalesce(w.timespan_avg, 0) AS INTEGER) AS duration_avg_w,
  CAST(coalesce(m.duration_m // nullif(m.cnt_m, 0), 0) AS INTEGER) AS duration_avg_m,
  l.cur AS loyalty_cur, l.loy AS loyalty, '20230308' AS start_date, '20230314' AS end_date
FROM users u LEFT JOIN loyal l ON u.userid = l.userid LEFT JOIN wk w ON u.userid = w.userid
  LEFT JOIN mtd m ON u.userid = m.userid
"""

_PERIOD = "CAST(date_diff('day', DATE '2023-03-01', CAST(strptime(part_date, '%Y%m%d') AS DATE)) // 7 AS INTEGER)"


def _day(days: str) -> str:
    return f"strftime(DATE '2023-03-01' + CAST({days} AS INTEGER), '%Y%m%d')"


MALL_WEEKLY_LOYALTY_MIX_SQL = _MATCH + _VISITS + f"""
, d AS (SELECT mall, userid, {_PERIOD} AS k, count(DISTINCT part_date) AS n FROM visits GROUP BY ALL)
SELECT mall, {_day('7 * k')} AS start_date, {_day('7 * k + 6')} AS end_date, CAST(n AS INTEGER) AS visit_days,
  count(*) AS visitors, count(*) / sum(count(*)) OVER (PARTITION BY mall, k) AS share
FROM d WHERE n <= 4 GROUP BY mall, k, n
"""

ANCHOR_CUSTOMER_RETENTION_SQL = f"""
WITH p AS (SELECT k FROM (SELECT unnest(range(0, 1000)) AS k)
           WHERE {_day('7 * k + 6')} <= (SELECT max(part_date) FROM signal_trace)),
w AS (SELECT userid, k FROM (SELECT userid, {_PERIOD} AS k FROM ({_VALID_DAYS})) WHERE k IN (SELECT k FROM p)
      GROUP BY userid, k HAVING count(*) <= 4),
f AS (SELECT userid, min(k) AS f FROM w GROUP BY userid),
c AS (SELECT f, count(*) AS customers FROM f GROUP BY f),
r AS (SELECT f, k, count(*) AS returned FROM w JOIN f USING (userid) GROUP BY f, k)
SELECT {_day('7 * c.f')} AS first_start, {_day('7 * p.k')} AS start_date, customers,
  coalesce(returned, 0) AS returned, coalesce(returned, 0) / customers AS share
FROM c JOIN p ON p.k >= c.f LEFT JOIN r ON r.f = c.f AND r.k = p.k
"""

INFER_HOME_LOCATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT baseid, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat FROM cell_sites
           WHERE baseid <> '' AND lng IS NOT NULL AND lat IS NOT NULL),
n AS (SELECT t.userid, c.lng, c.lat, count(DISTINCT (t.startt + 36000000) // 86400000) AS days
      FROM signal_trace t JOIN c ON t.baseid = c.baseid
      WHERE length(t.userid) = 11 AND {_hour('t.startt')} NOT BETWEEN 9 AND 21 GROUP BY ALL)
SELECT DISTINCT ON (userid) userid, lng, lat, CAST(days AS INTEGER) AS days FROM n ORDER BY userid, days DESC, lng, lat
"""

MALL_CATCHMENT_SQL = _MATCH + _VISITS + f"""
, h AS (SELECT DISTINCT ON (userid) * FROM ({LOAD_HOME_LOCATIONS_SQL}) ORDER BY userid, days DESC, lng, lat),
t AS (SELECT userid, CAST(floor(CAST(lng AS DECIMAL(18, 10)) * 100) AS INTEGER) AS tile_x,
        CAST(floor(CAST(lat AS DECIMAL(18, 10)) * 100) AS INTEGER) AS tile_y FROM h),
d AS (SELECT mall, userid, {_PERIOD} AS k FROM visits GROUP BY ALL HAVING count(DISTINCT part_date) <= 4),
r AS (SELECT tile_x, tile_y, count(*) AS residents FROM t GROUP BY ALL),
visiting AS (SELECT mall, tile_x, tile_y, count(DISTINCT userid) AS visitors FROM d JOIN t USING (userid) GROUP BY ALL)
SELECT mall, tile_x, tile_y, visitors, residents, visitors / residents AS share
FROM visiting JOIN r USING (tile_x, tile_y)
"""

BY_JOB = {
    "mall_weekly_loyalty_mix": MALL_WEEKLY_LOYALTY_MIX_SQL,
    "anchor_customer_retention": ANCHOR_CUSTOMER_RETENTION_SQL,
    "infer_home_locations": INFER_HOME_LOCATIONS_SQL,
    "mall_catchment": MALL_CATCHMENT_SQL,
    "trace_partition_audit": TRACE_PARTITION_AUDIT_SQL,
    "load_cells": LOAD_CELLS_SQL,
    "assign_mall_area": ASSIGN_MALL_AREA_SQL,
    "clean_pois": CLEAN_POIS_SQL,
    "select_retail_pois": SELECT_RETAIL_POIS_SQL,
    "poi_category_counts": POI_CATEGORY_COUNTS_SQL,
    "load_anchor_cells": LOAD_ANCHOR_CELLS_SQL,
    "anchor_mall_traces": ANCHOR_MALL_TRACES_SQL,
    "anchor_daily_dwell": ANCHOR_DAILY_DWELL_SQL,
    "vip_weekly_info": VIP_WEEKLY_INFO_SQL,
    "vip_cleaning_funnel": VIP_CLEANING_FUNNEL_SQL,
    "anchor_loyalty_ranking": ANCHOR_LOYALTY_RANKING_SQL,
    "mall_cell_match": MALL_CELL_MATCH_SQL,
    "tag_mall_traces": TAG_MALL_TRACES_SQL,
    "mall_visit_stats": MALL_VISIT_STATS_SQL,
    "staff_blacklist": STAFF_BLACKLIST_SQL,
    "call_stats_monthly": CALL_STATS_MONTHLY_SQL,
    "call_threshold_counts": CALL_THRESHOLD_COUNTS_SQL,
    "call_edges_monthly": CALL_EDGES_MONTHLY_SQL,
    "load_home_locations": LOAD_HOME_LOCATIONS_SQL,
    "load_customer_snapshot": LOAD_CUSTOMER_SNAPSHOT_SQL,
    "customer_text_staging": CUSTOMER_TEXT_STAGING_SQL,
    "demographics_monthly": DEMOGRAPHICS_MONTHLY_SQL,
    "load_subscribers": LOAD_SUBSCRIBERS_SQL,
    "load_call_pairs": LOAD_CALL_PAIRS_SQL,
    "load_call_cells": LOAD_CALL_CELLS_SQL,
    "load_signal_trace": LOAD_SIGNAL_TRACE_SQL,
    "redate_app_traffic": REDATE_APP_TRAFFIC_SQL,
    "export_trace_text": EXPORT_TRACE_TEXT_SQL,
    "daily_visit_summary": DAILY_VISIT_SUMMARY_SQL,
    "period_visit_summary": PERIOD_VISIT_SUMMARY_SQL,
    "mall_daily_footfall": MALL_DAILY_FOOTFALL_SQL,
    "anchor_cross_shopping": ANCHOR_CROSS_SHOPPING_SQL,
    "vip_loyalty_history": VIP_LOYALTY_HISTORY_SQL,
    "vip_portrait": VIP_PORTRAIT_SQL,
    "social_closeness": SOCIAL_CLOSENESS_SQL,
    "influence_pagerank": INFLUENCE_PAGERANK_SQL,
    "target_portrait": TARGET_PORTRAIT_SQL,
    "monthly_cohort": MONTHLY_COHORT_SQL,
    "app_traffic_hourly": APP_TRAFFIC_HOURLY_SQL,
    "app_peak_hour": APP_PEAK_HOUR_SQL,
    "consumption_portrait": CONSUMPTION_PORTRAIT_SQL,
    "intention_portrait": INTENTION_PORTRAIT_SQL,
    "social_user_portrait": SOCIAL_USER_PORTRAIT_SQL,
    "social_mutual_portrait": SOCIAL_MUTUAL_PORTRAIT_SQL,
    "cohort_demographics": COHORT_DEMOGRAPHICS_SQL,
    "cohort_home_locations": COHORT_HOME_LOCATIONS_SQL,
    "home_coverage": HOME_COVERAGE_SQL,
    "seed_clusters": SEED_CLUSTERS_SQL,
    "seed_mall_histogram": SEED_MALL_HISTOGRAM_SQL,
    "seed_activity_descriptor": SEED_ACTIVITY_DESCRIPTOR_SQL,
    "seed_social_ties": SEED_SOCIAL_TIES_SQL,
    "prospect_social_similarity": PROSPECT_SOCIAL_SIMILARITY_SQL,
    "seed_shop_descriptor": SEED_SHOP_DESCRIPTOR_SQL,
    "seed_hour_similarity": SEED_HOUR_SIMILARITY_SQL,
    "seed_age_similarity": SEED_AGE_SIMILARITY_SQL,
}
