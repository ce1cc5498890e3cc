"""Writing result tables.

Partitioned tables are replaced one partition at a time ("dynamic" overwrite): a rerun of
one day or month rewrites exactly the partitions present in the new rows and leaves
every other partition untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallsense.plans.store import path_exists


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitions(df: DataFrame, path: str, keys: list[str], schema=None) -> None:
    """Create or update a Parquet table at ``path``, replacing only the partitions present in ``df``."""
    if schema is not None:
        df = conform(df, schema)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def reload_partitions(df: DataFrame, path: str, key: str, first: str, last: str) -> None:
    """Replace the partitions ``first..last`` of a table by the rows of ``df``; those without new rows become empty."""
    def values(rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.where(F.col(key).between(first, last)).select(key).distinct().collect()}

    spark = df.sparkSession
    stored = values(spark.read.schema(df.schema).parquet(path)) if path_exists(spark, path) else set()
    write_partitions(df, path, [key])
    for value in sorted(stored - values(df)) if stored else []:
        df.drop(key).limit(0).write.mode("overwrite").parquet(f"{path}/{key}={value}")


def write_table(df: DataFrame, path: str, schema=None) -> None:
    """Replace a whole unpartitioned Parquet table."""
    if schema is not None:
        df = conform(df, schema)
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with CSV and a header; one file when asked (for small audiences).

    Rows are finished and stored in parallel first, so the single task only writes them, in order.
    """
    out = df.checkpoint(eager=True).coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def export_delimited(df: DataFrame, path: str, sep: str = "|", compression: str | None = "gzip") -> None:
    """Write rows as delimited text without a header; NULL becomes an empty field."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    writer = df.select(line.alias("value")).write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
