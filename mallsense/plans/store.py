"""A folder of stage tables written by one pipeline run.

Each stage is written once as Parquet and read back, which cuts the lineage (a lost
executor re-reads the table instead of recomputing the chain) and lets later jobs reuse
it. The folder lives under the session's checkpoint directory, a shared path on a
cluster, so every executor can read it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local-mode session
    without one gets a fresh private folder; on a cluster the setting is required, since
    a machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="mallsense-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mallsense jobs")
        root = sc.getCheckpointDir()
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (through the Hadoop file system, so it works on any cluster store)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that appears whole or not at all; an error if it is there already."""
    fs, p = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".draft-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(f"{path} was written by another run")


def file_times(spark: SparkSession, path: str) -> tuple:
    """Size and time of a file, or of the files and folders in a folder; nothing if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    own = fs.getFileStatus(p)
    entries = fs.listStatus(p) if own.isDirectory() else [own]
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in entries))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path that this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class StageStore:
    """Stage tables of one run: ``<root>/<name>``, written once, then read from disk."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/mallsense-{uuid.uuid4().hex[:12]}").rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return name in self._tables

    def put(self, name: str, df: DataFrame, partition_by: list[str] | None = None, table: str | None = None,
            where: dict | None = None) -> DataFrame:
        """Write ``df`` as stage ``name`` and return the stored rows.

        With ``table`` the rows go into that shared table (replacing only their partitions)
        and ``where`` (partition column to value) selects them when read back.
        """
        path = self.path(table or name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
        writer.parquet(path)
        # The explicit schema keeps partition values as text ('20230301' is not a number).
        stored = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        for col, value in (where or {}).items():
            stored = stored.where(stored[col] == value)
        self._tables[name] = stored
        return stored

    def remember(self, name: str, df: DataFrame) -> DataFrame:
        """Register a table written elsewhere in this run under stage ``name``."""
        self._tables[name] = df
        return df

    def get(self, name: str, build, partition_by: list[str] | None = None, table: str | None = None,
            where: dict | None = None) -> DataFrame:
        """The stored stage ``name``, built and written on first use."""
        if name not in self._tables:
            self.put(name, build(), partition_by, table, where)
        return self._tables[name]
