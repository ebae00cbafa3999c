"""Values over time: contract balances with interest, and amounts in constant prices.

Both multiply monthly factors over a span of months. The factors are kept as one
running product per calendar month, so a span costs one division whatever its
length, and no payment is expanded into a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import month_start
from sorteio.operators.report import ACTIVE


def _month_number(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def growth_by_start(first_month: F.Column, as_of: str, monthly_rates: DataFrame) -> DataFrame:
    """Per start month up to that of ``as_of``: what one unit paid every month has grown to.

    ``first_month`` is an aggregate-free date, the earliest start month needed.
    ``monthly_rates`` has ``competencia`` and ``cdi_am``; a month without a rate
    adds nothing. A payment earns the rate of its own month and of all later ones.
    """
    spark = monthly_rates.sparkSession
    last = F.trunc(F.to_date(F.lit(as_of)), "month")
    months = spark.range(1).select(F.explode(F.sequence(first_month, last, F.expr("interval 1 month"))).alias("competencia"))
    # One row per calendar month: the windows below run over a few hundred rows.
    later = Window.orderBy(F.desc("competencia")).rowsBetween(Window.unboundedPreceding, 0)
    rated = months.join(monthly_rates.select("competencia", "cdi_am"), "competencia", "left")
    factor = rated.select("competencia", F.product(1 + F.coalesce("cdi_am", F.lit(0.0))).over(later).alias("growth"))
    return factor.select("competencia", F.sum("growth").over(later).alias("grown"))


def active_balances(contracts: DataFrame, monthly_rates: DataFrame, as_of: str) -> DataFrame:
    """Each active contract's payments so far and what they have grown to.

    ``contracts`` has the current values per id. A contract pays ``valor_mensal``
    once per calendar month from its start month to that of ``as_of``. Without any
    rate at all the balance is NULL.
    """
    end = F.to_date(F.lit(as_of))
    active = contracts.where((F.col("status") == ACTIVE) & F.col("valor_mensal").isNotNull() & (F.col("data_inicio") <= end))
    earliest = active.agg(month_start(F.min("data_inicio")).alias("m")).first()["m"]
    rated = not monthly_rates.isEmpty()
    if earliest is None or not rated:
        paid = active.withColumn("grown", F.lit(None).cast("double"))
    else:
        # One row per calendar month between the earliest start and the end.
        growth = growth_by_start(F.lit(earliest), as_of, monthly_rates)
        paid = active.withColumn("competencia", month_start("data_inicio")).join(F.broadcast(growth), "competencia", "left")
    count = (F.year(end) * 12 + F.month(end) - _month_number("data_inicio") + 1).cast("int")
    return paid.select("id", "cliente_id", "valor_mensal", "data_inicio", count.alias("parcelas"),
                       (F.col("valor_mensal") * count).cast("decimal(22,2)").alias("total_pago"),
                       (F.col("valor_mensal").cast("double") * F.col("grown")).alias("saldo"))


def price_factors(inflation: DataFrame) -> DataFrame:
    """``mes, ipca_am, fator`` per month of a series of ``data`` and ``ipca_am`` (percent per month).

    A month's rate is its earliest observation, the lowest on a tie. ``fator``
    lifts a month's prices to those of the latest month observed; it is NULL if
    a month in between has no observation, as gaps are neither filled nor skipped.
    """
    monthly = (inflation.groupBy(month_start("data").alias("mes")).agg(F.min(F.struct("data", "ipca_am")).alias("first"))
               .select("mes", F.col("first.ipca_am").alias("ipca_am")))
    # One row per observed month: the windows run over a few hundred rows.
    newest_first = Window.orderBy(F.desc("mes"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    missed = F.max(_month_number("mes")).over(Window.partitionBy()) - _month_number("mes") + 1 - F.row_number().over(newest_first)
    product = F.coalesce(F.product(1 + F.col("ipca_am") / 100).over(later), F.lit(1.0))
    return monthly.select("mes", "ipca_am", F.when(missed == 0, product).alias("fator"))


def constant_prices(monthly: DataFrame, inflation: DataFrame) -> DataFrame:
    """Monthly totals (``mes, total_mensal``) with their value in prices of the latest month observed.

    A month without an observation of its own still has a factor if every later
    month up to the latest has one. Months without a date are left out.
    """
    factors = price_factors(inflation)
    # The span after a month is that of the next month and the next month's own rate.
    after = factors.select(F.add_months("mes", -1).alias("mes"), (F.col("fator") * (1 + F.col("ipca_am") / 100)).alias("after"))
    known = factors.select("mes", "ipca_am", F.when(F.col("mes") == F.max("mes").over(Window.partitionBy()), F.lit(1.0)).alias("base"))
    dated = monthly.where(F.col("mes").isNotNull())
    joined = dated.join(F.broadcast(known), "mes", "left").join(F.broadcast(after), "mes", "left")
    factor = F.coalesce("base", "after")
    return joined.select("mes", "total_mensal", "ipca_am", factor.alias("fator"), (F.col("total_mensal").cast("double") * factor).alias("total_real"))
