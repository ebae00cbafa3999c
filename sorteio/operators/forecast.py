"""Expected redemptions of the coming months, from how often contracts of each age were redeemed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import month_number, month_of_number


def redemption_forecast(contracts: DataFrame, redemptions: DataFrame, as_of: str, observed_from: str, months: int = 12) -> DataFrame:
    """Expected redemptions and their amount in each of the ``months`` after ``as_of``.

    A contract is redeemed at its earliest redemption that is not before its start
    (the smallest id if there are several that day). The rate of an age in months is
    the share of contracts redeemed at that age, among those that reached it between
    the month of ``observed_from`` and that of ``as_of``. An age that no contract had
    takes the rate of the nearest lower one, or 0.

    Contracts are counted per start month and month of redemption first. All that
    follows works on that small grid, whose size depends on the span of dates alone.
    """
    end = F.to_date(F.lit(as_of))
    last_day, first_day = datetime.date.fromisoformat(as_of), datetime.date.fromisoformat(observed_from)
    last, first = last_day.year * 12 + last_day.month - 1, first_day.year * 12 + first_day.month - 1
    started = contracts.where(F.col("data_inicio") <= end).select("id", "data_inicio")
    dated = (redemptions.where((F.col("data_resgate") <= end) & F.col("contrato_id").isNotNull())
             .select(F.col("contrato_id").alias("id"), F.struct("data_resgate", F.col("id").alias("resgate"), "valor").alias("r")))
    redeemed = dated.join(started, "id").where(F.col("r.data_resgate") >= F.col("data_inicio")).groupBy("id").agg(F.min("r").alias("r"))
    counted = (started.join(redeemed, "id", "left")
               .groupBy(month_number("data_inicio").alias("start"), month_number("r.data_resgate").alias("end"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("r.valor").alias("total"), F.count("r.valor").alias("paid")))
    # Kept, as what follows reads the grid several times and would count all contracts anew for each.
    counted = counted.checkpoint(eager=True)

    # Ages that the contracts of a grid cell had in the observed months, up to their redemption.
    low = F.greatest(F.lit(first), F.col("start")) - F.col("start")
    high = F.least(F.lit(last), F.col("end")) - F.col("start")
    ages = counted.where(high >= low).select("start", "end", "n", F.explode(F.sequence(low, high)).alias("age"))
    rates = ages.groupBy("age").agg(
        (F.coalesce(F.sum(F.when(F.col("end") - F.col("start") == F.col("age"), F.col("n"))), F.lit(0)) / F.sum("n")).alias("rate"))

    ahead = counted.where("end is null").select("start", "n", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("step"))
    ahead = ahead.withColumn("age", F.lit(last) + F.col("step") - F.col("start"))
    # One row per age in months: the window runs over a few hundred rows.
    wanted = ahead.select("age").union(rates.select("age")).distinct().join(rates, "age", "left")
    filled = wanted.select("age", F.coalesce(F.last("rate", ignorenulls=True).over(Window.orderBy("age")), F.lit(0.0)).alias("rate"))
    before = Window.partitionBy("start").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("n") * F.coalesce(F.product(1 - F.col("rate")).over(before), F.lit(1.0))
    expected = (ahead.join(filled, "age").select("step", "rate", left.alias("left")).groupBy("step")
                .agg(F.sum("left").alias("em_aberto"), F.sum(F.col("left") * F.col("rate")).alias("resgates")))

    mean = counted.where(F.col("end") >= first).agg((F.sum("total").cast("double") / F.nullif(F.sum("paid"), F.lit(0))).alias("mean"), F.lit(1).alias("one"))
    steps = contracts.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias("step"), F.lit(1).alias("one"))
    # The mean is a single row.
    return (steps.join(F.broadcast(mean), "one").join(expected, "step", "left").na.fill(0.0, ["em_aberto", "resgates"])
            .select(month_of_number(F.lit(last) + F.col("step")).alias("mes"), "em_aberto", "resgates", (F.col("resgates") * F.col("mean")).alias("valor")))
