"""First row per key in input order.

Landing rows are ordered by ``(arquivo, linha)``; file names sort by landing
day, so the first row of a key is the one that landed first. Rows equal in
``(arquivo, linha)`` are copies of one line (a file landed twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("arquivo", "linha")


def first_per_key(df: DataFrame, key: str = "id", order: tuple[str, ...] = ORDER) -> DataFrame:
    """The first row of each non-NULL key, by ``order``.

    One aggregation keyed on ``key``: the minimum of a struct led by the
    order columns. It combines map-side, so a key repeated many times costs
    one row per map task in the shuffle.
    """
    others = [c for c in df.columns if c != key and c not in order]
    first = (df.where(F.col(key).isNotNull())
             .groupBy(key)
             .agg(F.min(F.struct(*[F.col(c) for c in (*order, *others)])).alias("_first")))
    return first.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in df.columns])


def rank_rows_per_key(df: DataFrame, key: str = "id", order: tuple[str, ...] = ORDER, per: tuple[str, ...] = ()) -> DataFrame:
    """Annotate every landing line with how it stands among the rows of its key.

    One row per line (rows equal in ``key`` and ``order``) with ``_copies`` (rows of
    that line) and ``_candidate`` (the line is the first of its key, or with ``per`` the
    first of its key for each value of these columns, which copies of a line share).
    Lines without a key are kept, each on its own, and are never candidates.

    The rows are shuffled and sorted once, by ``_spot``: the key, or a hash of the
    position where there is none, so that such lines do not meet in one task. What is
    joined on ``_spot`` next needs no further shuffle; a line without a key may match there.
    """
    spot = F.coalesce(F.col(key), F.xxhash64(*order))
    rows = df.withColumn("_spot", spot).repartition("_spot")
    # Copies of a line are peers in this order: they share their rank and the count up to them.
    of_key = Window.partitionBy("_spot", key, *per).orderBy(*order)
    ranked = rows.select("*", F.row_number().over(of_key).alias("_row"), F.rank().over(of_key).alias("_rank"),
                         F.count(F.lit(1)).over(of_key).alias("_up_to"))
    return ranked.where("_row = _rank").select(*rows.columns, (F.col(key).isNotNull() & (F.col("_row") == 1)).alias("_candidate"),
                                               (F.col("_up_to") - F.col("_rank") + 1).alias("_copies"))
