"""Report aggregates: the monthly contribution KPI and the chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sorteio.functions import format_brazilian, month_start
from sorteio.operators.lookup import lookup
from sorteio.operators.rounding import mean_half_even

ACTIVE = "ATIVO"
CLOSED = ("CANCELADO", "RESGATADO")

INDICATOR_LABELS = {
    "clientes": "Clientes Cadastrados",
    "contratos": "Contratos Totais",
    "ativos": "Contratos Ativos",
    "total_mensal": "Total Contribuído (R$)",
}


def monthly_contributions(contracts: DataFrame) -> DataFrame:
    """Sum of ``valor_mensal`` per start month; NULL starts form one row.

    Each contract counts once, in its start month; all statuses count.
    """
    return (contracts.groupBy(month_start("data_inicio").alias("mes"))
            .agg(F.sum("valor_mensal").cast("decimal(22,2)").alias("total_mensal")))


def contracts_by_age_band(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Contracts (not customers) per stored age band of the holder.

    Contracts are counted per ``cliente_id`` before the join, so the join
    carries one row per customer however many contracts one customer holds.
    """
    per_customer = (contracts.where(F.col("cliente_id").isNotNull())
                    .groupBy("cliente_id").agg(F.count(F.lit(1)).alias("n")))
    bands = customers.where(F.col("faixa_etaria").isNotNull()).select(
        F.col("id").alias("cliente_id"), "faixa_etaria")
    return (per_customer.join(bands, "cliente_id", "inner")
            .groupBy("faixa_etaria").agg(F.sum("n").cast("bigint").alias("contratos")))


def avg_value_by_bond_type(contracts: DataFrame) -> DataFrame:
    """Exact mean ``valor_mensal`` per non-NULL bond type, rounded half to even."""
    agg = (contracts.where(F.col("tipo_titulo").isNotNull())
           .groupBy("tipo_titulo")
           .agg(F.sum("valor_mensal").alias("s"), F.count("valor_mensal").alias("n")))
    return agg.select("tipo_titulo", mean_half_even(F.col("s"), F.col("n")).alias("media"))


def summary_indicators(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: customers, contracts, active contracts and total contributed (0 if none)."""
    c = contracts.agg(
        F.count(F.lit(1)).alias("contratos"),
        F.count(F.when(F.col("status") == ACTIVE, 1)).alias("ativos"),
        F.coalesce(F.sum("valor_mensal"), F.lit(0)).cast("decimal(22,2)").alias("total_mensal"),
        F.lit(1).alias("_k"))
    k = customers.agg(F.count(F.lit(1)).alias("clientes"), F.lit(1).alias("_k"))
    # Both sides are global aggregates: exactly one row each.
    return (F.broadcast(k).join(F.broadcast(c), "_k")
            .select("clientes", "contratos", "ativos", "total_mensal"))


def format_indicators(indicators: DataFrame) -> DataFrame:
    """The four indicators as ``(indicador, valor)`` text rows in Brazilian style."""
    text = indicators.select(
        *[format_brazilian(F.col(c), 0).alias(c) for c in ("clientes", "contratos", "ativos")],
        format_brazilian(F.col("total_mensal"), 2).alias("total_mensal"))
    pairs = ", ".join(f"'{label}', `{col}`" for col, label in INDICATOR_LABELS.items())
    return text.selectExpr(f"stack({len(INDICATOR_LABELS)}, {pairs}) as (indicador, valor)")


def report_long(kpi: DataFrame, by_band: DataFrame, by_type: DataFrame,
                indicators: DataFrame) -> DataFrame:
    """The four report datasets as long ``(dataset, label, value)`` rows."""
    value = "decimal(22,2)"
    pairs = ", ".join(f"'{label}', cast(`{col}` as {value})" for col, label in INDICATOR_LABELS.items())
    parts = [
        kpi.select(F.lit("kpi_mensal").alias("dataset"), F.date_format("mes", "yyyy-MM").alias("label"),
                   F.col("total_mensal").cast(value).alias("value")),
        by_band.select(F.lit("contratos_por_faixa").alias("dataset"), F.col("faixa_etaria").alias("label"),
                       F.col("contratos").cast(value).alias("value")),
        by_type.select(F.lit("media_por_tipo").alias("dataset"), F.col("tipo_titulo").alias("label"),
                       F.col("media").cast(value).alias("value")),
        indicators.selectExpr("'indicadores' as dataset",
                              f"stack({len(INDICATOR_LABELS)}, {pairs}) as (label, value)"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_customers(contracts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` holders with most contracts (ties: smaller id), ranked from 1."""
    per = (contracts.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id")
           .agg(F.count(F.lit(1)).alias("contratos"),
                F.count(F.when(F.col("status") == ACTIVE, 1)).alias("ativos"),
                F.sum("valor_mensal").cast("decimal(22,2)").alias("valor_total")))
    top = per.orderBy(F.desc("contratos"), F.asc("cliente_id")).limit(n)
    # The ranking window runs over the n rows kept.
    w = Window.orderBy(F.desc("contratos"), F.asc("cliente_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "cliente_id", "contratos", "ativos", "valor_total")


def contract_customer_wide(contracts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each contract with its holder's attributes (NULL when there is no holder).

    A lookup join on ``cliente_id``: one customer may hold a large share of
    all contracts; ``lookup`` lets adaptive execution split that key across
    tasks, or broadcast the customer side when its measured size allows.
    """
    cust = customers.select(F.col("id").alias("cliente_id"), "nome", "estado", "idade",
                            "faixa_etaria", "renda_mensal")
    return (lookup(contracts, cust, "cliente_id")
            .select("id", "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo",
                    "nome", "estado", "idade", "faixa_etaria", "renda_mensal"))


def monthly_prizes_and_redemptions(prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Prizes and redemptions per month of their own date (NULL dates in one row)."""
    p = prizes.select(month_start("data_premio").alias("mes"), F.lit(True).alias("is_prize"),
                      F.col("valor"), F.lit(None).cast("bigint").alias("contrato_id"))
    r = redemptions.select(month_start("data_resgate").alias("mes"), F.lit(False).alias("is_prize"),
                           F.col("valor"), F.col("contrato_id"))
    both = p.unionByName(r)
    return both.groupBy("mes").agg(
        F.count(F.when(F.col("is_prize"), 1)).alias("premios"),
        F.sum(F.when(F.col("is_prize"), F.col("valor"))).cast("decimal(22,2)").alias("valor_premios"),
        F.count(F.when(~F.col("is_prize"), 1)).alias("resgates"),
        F.sum(F.when(~F.col("is_prize"), F.col("valor"))).cast("decimal(22,2)").alias("valor_resgates"),
        F.count_distinct(F.col("contrato_id")).alias("contratos_resgatados"))
