"""How fast the contracts begun in one month are redeemed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import month_start


def redemption_cohorts(contracts: DataFrame, redemptions: DataFrame, as_of: str) -> DataFrame:
    """Share of each start month's contracts redeemed by every age in months.

    A contract is redeemed at its earliest redemption that is not before its
    start. Every age from 0 to the month of ``as_of`` has a row, so the share can
    be read off for any age; redemptions after that month are not shown.

    Contracts are counted per start month and age first. What follows works on
    that small grid.
    """
    end = F.trunc(F.to_date(F.lit(as_of)), "month")

    def months_between(later: F.Column, earlier: F.Column) -> F.Column:
        return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")

    started = contracts.where(F.col("data_inicio").isNotNull()).select("id", "data_inicio")
    dated = redemptions.where(F.col("data_resgate").isNotNull() & F.col("contrato_id").isNotNull()).select(F.col("contrato_id").alias("id"), "data_resgate")
    first = (dated.join(started, "id").where(F.col("data_resgate") >= F.col("data_inicio"))
             .groupBy("id").agg(F.min("data_resgate").alias("redeemed")))
    counted = (started.join(first, "id", "left")
               .groupBy(month_start("data_inicio").alias("safra"), months_between(F.col("redeemed"), F.col("data_inicio")).alias("meses"))
               .agg(F.count(F.lit(1)).alias("n")))
    sizes = counted.groupBy("safra").agg(F.sum("n").alias("contratos")).where(F.col("safra") <= end)
    grid = sizes.select("safra", "contratos", F.explode(F.sequence(F.lit(0), months_between(end, F.col("safra")))).alias("meses"))
    so_far = Window.partitionBy("safra").orderBy("meses")
    redeemed = F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint")
    return (grid.join(counted, ["safra", "meses"], "left").withColumn("resgatados", redeemed)
            .select("safra", "meses", "contratos", "resgatados", (F.col("resgatados") / F.col("contratos")).alias("taxa")))
