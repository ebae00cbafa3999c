"""Joins to a table with one row per key, where one key may own a large share of the other side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(rows: DataFrame, parents: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``parents`` on the integer ``key``, which both have; that of ``rows`` is kept.

    Adaptive execution splits a heavy key only if both sides were shuffled for the
    join. ``parents`` usually come out of a grouping by the same key and would not
    be shuffled again, so the join compares the key as a decimal.
    """
    apart = parents.withColumn("_key", F.col(key).cast("decimal(20,0)")).drop(key)
    return rows.withColumn("_key", F.col(key).cast("decimal(20,0)")).join(apart, "_key", how).drop("_key")
