"""Typed filter conditions for the audience queries.

A condition is ``(name, operator, value)``. ``name`` is one of the query's public option
names, mapped to a column; an unknown name or operator raises ``ValueError``, so a typo
can never silently widen an audience. A NULL column value fails its condition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATORS = {
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    ">=": lambda c, v: c >= v,
    ">": lambda c, v: c > v,
    "<>": lambda c, v: c != v,
}


def parse_condition(text: str) -> tuple[str, str, str]:
    """Split ``'loyalty>3'`` style text into ``('loyalty', '>', '3')``."""
    for op in ("<=", ">=", "<>", "<", ">", "="):
        if op in text:
            name, value = text.split(op, 1)
            return name.strip(), op, value.strip()
    raise ValueError(f"no comparison operator in condition {text!r}")


def condition_column(conditions: Iterable, columns: Mapping[str, str]) -> Column:
    """AND of all conditions as one Column; an empty list accepts every row."""
    out = F.lit(True)
    for cond in conditions:
        if isinstance(cond, str):
            cond = parse_condition(cond)
        name, op, value = cond
        if name not in columns:
            raise ValueError(f"unknown condition column {name!r}; allowed: {sorted(columns)}")
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {op!r}; allowed: {sorted(OPERATORS)}")
        col = F.col(columns[name])
        test = OPERATORS[op](col, F.lit(value).cast("double") if _is_number(value) else F.lit(value))
        out = out & F.coalesce(test, F.lit(False))
    return out


def _is_number(value) -> bool:
    if isinstance(value, (int, float)):
        return True
    try:
        float(value)
        return True
    except (TypeError, ValueError):
        return False
