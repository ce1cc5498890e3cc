"""Input tables of one data folder, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.plans.store import file_times
from mallsense.schemas import INPUTS


class InputTables:
    """Reads ``<folder>/<name>.parquet`` (a file or a partitioned directory) by table name.

    Known tables are read with their declared schema, bound by column name, so a column
    that changes type fails loudly instead of shifting values.

    With ``until``, tables by delivery day end with that day, as they did on its evening.
    """

    def __init__(self, spark: SparkSession, folder: str, until: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.until = until

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in INPUTS:
            reader = reader.schema(INPUTS[name])
        rows = reader.parquet(self.path(name))
        return rows.where(F.col("part_date") <= self.until) if self.until and "part_date" in rows.columns else rows

    __call__ = read

    def signature(self) -> tuple:
        """Sizes and times of the input files, to tell one data version from another."""
        return tuple((name, file_times(self.spark, self.path(name))) for name in sorted(INPUTS))

    def files(self, name: str) -> str:
        """A text that changes when the table's files do, those in its partitions too; no column is read."""
        rows = self.read(name).select("_metadata.file_size", "_metadata.file_modification_time")
        return str(tuple(rows.agg(F.count("*"), F.sum("file_size"), F.max("file_modification_time").cast("double")).first()))

    def day_files(self, name: str) -> dict[str, str]:
        """For each delivery day of a table a text that changes when the day's files do.

        Only the day and the files' own data are read, no other column.
        """
        rows = self.read(name).select("part_date", "_metadata.file_size", "_metadata.file_modification_time")
        days = rows.groupBy("part_date").agg(F.count("*").alias("n"), F.sum("file_size").alias("size"),
                                             F.max("file_modification_time").cast("double").alias("time")).collect()
        return {d["part_date"]: f"{d['n']}-{d['size']}-{d['time']}" for d in days}

    def contents(self, name: str, days: list[str] | None = None) -> dict[str, str]:
        """For each of ``days`` a text that depends on the table's rows of it, whatever their order and files.

        Without days there is one text for the whole table, under an empty name.
        """
        rows = self.read(name)
        day = F.lit("") if days is None else F.col("part_date")
        row = F.xxhash64(*sorted(rows.columns))
        found = (rows if days is None else rows.where(day.isin(days))).groupBy(day.alias("day")).agg(
            F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(F.pmod(row, F.lit(2**31 - 1))).alias("s")).collect()
        return {r["day"]: f"{r['n']}-{r['x']}-{r['s']}" for r in found}
