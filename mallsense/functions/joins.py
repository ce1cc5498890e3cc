"""How tables are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame


def per_user(df: DataFrame) -> DataFrame:
    """Marks a table with rows for every user: a join shuffles it and never gathers it on the driver.

    Spark would collect such a table and copy it to every executor while it's still small,
    so that the driver's share grows with the number of users and of joins.
    """
    return df.hint("merge")
