"""Insert-if-absent merge into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorteio.operators.dedup import first_per_key
from sorteio.sources import tables


def new_rows(batch: DataFrame, stored: DataFrame, key: str = "id", order: tuple[str, ...] = ("arquivo", "linha")) -> DataFrame:
    """The first batch row (in ``order``) of each non-NULL key that is not stored.

    The anti join reads only the stored keys.
    """
    first = first_per_key(batch, key, order)
    return first.join(stored.select(key), key, "left_anti")


def insert_if_absent(batch: DataFrame, table: str, key: str = "id",
                     order: tuple[str, ...] = ("arquivo", "linha")) -> int:
    """Append to ``table`` the first batch row of each new key; stored rows never change.

    NULL keys are never inserted; an empty batch changes nothing; merging the
    same batch twice equals merging it once. Returns the number of rows added.
    """
    spark = batch.sparkSession
    rows = new_rows(batch, spark.table(table), key, order)
    staged = rows.checkpoint(eager=True)
    added = staged.count()
    if added:
        tables.append(staged, table)
    return added
