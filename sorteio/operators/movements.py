"""What changes the portfolio of active contracts from one month's end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import month_start
from sorteio.operators.report import ACTIVE

GAINS = ["novo", "retorno"]
EXITS = ["cancelado", "resgatado", "outra_saida"]
REPRICED = "reajuste"
MOVEMENTS = ["abertura", *GAINS, *EXITS, REPRICED, "fechamento"]


def month_end_changes(versions: DataFrame) -> DataFrame:
    """One row per contract and month that ends in another state than it began: ``mes, movimento, valor``.

    Only the last version begun in a month is seen at its end, and it stays until a
    later month has one, so contracts are never expanded into a row per month.
    """
    ends = (versions.groupBy("id", month_start("valido_de").alias("mes"))
            .agg(F.max(F.struct("versao", "status", "valor_mensal")).alias("now")))
    both = ends.withColumn("then", F.lag("now").over(Window.partitionBy("id").orderBy("mes")))

    def active(when: str) -> F.Column:
        return F.coalesce(F.col(f"{when}.status") == ACTIVE, F.lit(False))

    def amount(when: str) -> F.Column:
        return F.coalesce(F.col(f"{when}.valor_mensal"), F.lit(0))

    status = F.col("now.status")
    movement = (F.when(active("now") & F.col("then").isNull(), "novo")
                .when(active("now") & ~active("then"), "retorno")
                .when(active("now") & ~F.col("now.valor_mensal").eqNullSafe(F.col("then.valor_mensal")), REPRICED)
                .when(~active("now") & active("then"),
                      F.when(status == "CANCELADO", "cancelado").when(status == "RESGATADO", "resgatado").otherwise("outra_saida")))
    value = (F.when(F.col("movimento") == REPRICED, amount("now") - amount("then"))
             .when(F.col("movimento").isin(EXITS), amount("then")).otherwise(amount("now")))
    return both.withColumn("movimento", movement).where("movimento is not null").select("mes", "movimento", value.alias("valor"))


def portfolio_movements(versions: DataFrame) -> DataFrame:
    """Number and monthly value of contracts per month and movement, opening and closing included.

    ``versions`` is the history of contracts. Every month between its first and last
    change has all eight movements. The closing is the running total of the changes
    and the next month's opening; a missing amount counts as 0.
    """
    changes = month_end_changes(versions)
    sums = changes.groupBy("mes").agg(*[c for m in [*GAINS, *EXITS, REPRICED] for c in (
        F.count(F.when(F.col("movimento") == m, 1)).alias(f"n_{m}"), F.sum(F.when(F.col("movimento") == m, F.col("valor"))).alias(f"v_{m}"))])
    span = versions.agg(month_start(F.min("valido_de")).alias("first"), month_start(F.max("valido_de")).alias("last"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("mes"))
    by_month = months.join(sums, "mes", "left").na.fill(0)
    # One row per calendar month: the windows run over a few hundred rows.
    so_far = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, 0)
    for kind, extra in (("n", []), ("v", [REPRICED])):
        net = sum(F.col(f"{kind}_{m}") for m in [*GAINS, *extra]) - sum(F.col(f"{kind}_{m}") for m in EXITS)
        by_month = (by_month.withColumn(f"{kind}_fechamento", F.sum(net).over(so_far))
                    .withColumn(f"{kind}_abertura", F.coalesce(F.lag(f"{kind}_fechamento").over(Window.orderBy("mes")), F.lit(0))))
    rows = F.array(*[F.struct(F.lit(m).alias("movimento"), F.col(f"n_{m}").cast("bigint").alias("contratos"),
                              F.col(f"v_{m}").cast("decimal(22,2)").alias("valor")) for m in MOVEMENTS])
    return by_month.select("mes", F.inline(rows))
