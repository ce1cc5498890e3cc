"""Text files that the carrier delivers: typed rows, and every bad line with the reason.

A feed's line holds the partition value first and then the table's other columns in order,
separated by ``|`` and without quotes. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallsense.schemas import CALL_CELLS, CALL_PAIRS, SIGNAL_TRACE, SUBSCRIBERS
from mallsense.sources.loaders import INTEGER_TEXT

#: Schema of each feed's table; the last column is the partition.
FEEDS = {"signal_trace": SIGNAL_TRACE, "subscribers": SUBSCRIBERS, "call_cells": CALL_CELLS, "call_pairs": CALL_PAIRS}
LOADED, FIELDS, NUMBER = "loaded", "fields", "number"


def parse_delivery(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` for each line (``value``), with the line and its ``status``.

    ``fields`` marks a line with too many or too few fields, ``number`` one where a numeric
    column holds anything but an integer that fits, and ``loaded`` a good one. The columns
    of a bad line are NULL.
    """
    *others, partition = schema.fields
    order = [partition, *others]
    parts = F.split(F.col("value"), r"\|", -1)

    def typed(place: int, field: T.StructField) -> Column:
        text = F.nullif(F.get("_parts", F.lit(place)), F.lit(""))
        return text if field.dataType == T.StringType() else F.when(text.rlike(INTEGER_TEXT), text.try_cast(field.dataType))

    def misread(place: int, field: T.StructField) -> Column:
        return (F.get("_parts", F.lit(place)) != "") & typed(place, field).isNull()

    numbers = [misread(i, f) for i, f in enumerate(order) if f.dataType != T.StringType()]
    wrong = F.lit(False)
    for number in numbers:
        wrong = wrong | number
    status = F.when(F.size("_parts") != len(order), FIELDS).when(wrong, NUMBER).otherwise(LOADED)
    rows = lines.select(F.coalesce("value", F.lit("")).alias("value")).withColumn("_parts", parts).withColumn("status", status)
    columns = {f.name: F.when(F.col("status") == LOADED, typed(i, f)).alias(f.name) for i, f in enumerate(order)}
    return rows.select("value", "status", *(columns[f.name] for f in schema.fields))


def delivery_lines(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` as lines (``value``) that :func:`parse_delivery` reads; line breaks in a text become blanks."""
    *others, partition = schema.names
    texts = [F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"[\r\n]", " ") for c in (partition, *others)]
    return rows.select(F.concat_ws("|", *texts).alias("value"))
