"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sorteio.operators.lookup import lookup
from sorteio.session import fresh_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read again, which ends its lineage."""
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` that has a link.

    ``links`` has two long columns ``a`` and ``b``. Each step hangs the larger
    neighbours of a node on its smallest one, then the smaller neighbours on the
    smallest of them, until every component is a star. Only minima are gathered
    per node, so a node with very many links costs no more than its links.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = lookup(both.where("v > u"), least, "u", "inner").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(lookup(edges, least, "a", "inner").select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "links")
