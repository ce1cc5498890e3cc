"""Audience queries: filter a portrait with typed conditions and export it.

Each query reads one table, applies ``(option, operator, value)`` conditions joined by
AND, orders by the table key and keeps the first ``limit`` rows where a limit applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallsense.functions.conditions import condition_column

# Option names of each query and the columns they test.
VIP_OPTIONS = {"cnt": "cnt_w", "avg": "duration_avg_w", "loyalty_cur": "loyalty_cur", "loyalty": "loyalty"}
TARGET_OPTIONS = {"cnt": "cnt_w", "avg": "duration_avg_w", "act": "act_w"}
CONSUMPTION_OPTIONS = {"shop": "shop_score", "pay": "pay_score", "fin": "fin_score", "hour": "act_hour"}
INTENTION_OPTIONS = {"cnt": "visit_cnt", "visit_incr": "visit_incr", "act_incr": "act_incr", "shop": "shop_score",
                     "shop_incr": "shop_incr"}
SOCIAL_USER_OPTIONS = {"cnt": "score_cnt", "dur": "score_dur", "pr": "score_pr", "rank": "rank_l"}
SOCIAL_MUTUAL_OPTIONS = {"sim": "score_dis"}
DEMOGRAPHIC_OPTIONS = {"age": "age"}
GENDER_CODES = {"m": "1", "w": "2"}


def cohort_filter(df: DataFrame, kind: str) -> DataFrame:
    """``both`` keeps both cohorts; ``vip`` or ``target`` keeps one."""
    if kind == "both":
        return df.where(F.col("part_type").isin("vip", "target"))
    if kind in ("vip", "target"):
        return df.where(F.col("part_type") == kind)
    raise ValueError(f"unknown audience type {kind!r}")


def audience(df: DataFrame, conditions, options: dict, key: list[str], limit: int | None) -> DataFrame:
    """Rows passing every condition, ordered by ``key``; the first ``limit`` rows when a limit is given."""
    out = df.where(condition_column(conditions, options)).orderBy(*key)
    return out.limit(limit) if limit is not None else out
