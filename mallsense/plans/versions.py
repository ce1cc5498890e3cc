"""Tables that later sessions read and that change in one step.

New rows go to a folder of their own. A small state file then names, for each value of the
table's first key, the folder that holds its rows; writing it is the switch. Readers see the
whole old or the whole new version, and a run that stops before it leaves the table as it was.

With each value the state keeps a stamp of what its rows were made from, so a later run can
tell which ones are out of date. One run at a time may write a table. Folders of earlier
versions stay, for readers that still use them, until the operator of the store clears them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.plans.store import children, create_text


class VersionedTable:
    """A Parquet table below ``path``, partitioned by ``keys``."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] = ("start_date", "end_date")):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys

    def _states(self) -> list[str]:
        return [name for name in children(self.spark, f"{self.path}/state") if name.endswith(".json")]

    def state(self) -> dict:
        """The current version: its schema, and for each value of the first key ``folder`` and ``stamp``."""
        names = self._states()
        if not names:
            return {"schema": None, "parts": {}}
        return json.loads(self.spark.read.text(f"{self.path}/state/{names[-1]}", wholetext=True).first()[0])

    def read(self) -> DataFrame | None:
        """All rows of the current version; None before the first one."""
        state = self.state()
        if state["schema"] is None:
            return None
        rows = None
        for folder in sorted({part["folder"] for part in state["parts"].values()}):
            own = [value for value, part in state["parts"].items() if part["folder"] == folder]
            part = self.spark.read.schema(", ".join(map(" ".join, state["schema"]))).parquet(f"{self.path}/{folder}").where(
                F.col(self.keys[0]).isin(own)).select(*[name for name, _ in state["schema"]])
            rows = part if rows is None else rows.unionByName(part)
        return rows

    def replace(self, rows: DataFrame, stamps: dict[str, str]) -> None:
        """Make ``rows`` the content of the values in ``stamps``; the table's other values stay as they are.

        A value of ``stamps`` without rows becomes empty, and rows with another value are left out.
        """
        state, number = self.state(), len(self._states())
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        rows.where(F.col(self.keys[0]).isin(list(stamps))).write.partitionBy(*self.keys).parquet(f"{self.path}/{folder}")
        state["schema"] = [[f.name, f.dataType.simpleString()] for f in rows.schema]
        state["parts"] |= {value: {"folder": folder, "stamp": stamp} for value, stamp in stamps.items()}
        create_text(self.spark, f"{self.path}/state/{number:06}.json", json.dumps(state))
