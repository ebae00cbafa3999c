"""Dashboard measure jobs: the portfolio totals and its slices.

``*_SQL`` constants restate each result in SQL over the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.operators import entities, measures
from sorteio.operators.clean import FIRST_CLEAN_CTES_SQL


def _facts(spark: SparkSession, folder: str, *contract_cols: str):
    """Contracts with the columns the measures need, prizes and redemptions."""
    return (entities.contracts(spark, folder, "status", "valor_mensal", *contract_cols),
            entities.prizes(spark, folder, "contrato_id", "valor"),
            entities.redemptions(spark, folder, "contrato_id"))


def bi_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The eight measures over the whole portfolio."""
    return measures.overall_measures(*_facts(spark, folder))


def measures_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures_by_status(*_facts(spark, folder))


def measures_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures_by(*_facts(spark, folder, "cliente_id"), {"estado": F.col("estado")},
                                customers=entities.customers(spark, folder, "estado"))


def measures_by_start_month(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures_by(*_facts(spark, folder, "data_inicio"),
                                {"ano_mes": F.date_format("data_inicio", "yyyy-MM")},
                                contract_cols=["data_inicio"])


def measures_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures_by(*_facts(spark, folder, "cliente_id"), {"cliente_id": F.col("cliente_id")},
                                contract_cols=["cliente_id"])


def measures_by_bond_type_and_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measures_by(*_facts(spark, folder, "cliente_id", "tipo_titulo"),
                                {"tipo_titulo": F.col("tipo_titulo"), "faixa_etaria": F.col("faixa_etaria")},
                                customers=entities.customers(spark, folder, "faixa_etaria"),
                                contract_cols=["tipo_titulo"])


def measures_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per calendar year and quarter of the contract start (the day dimension's
    ``ano`` and ``trimestre``); contracts without a start, and orphan facts, form the NULL group."""
    return measures.measures_by(*_facts(spark, folder, "data_inicio"),
                                {"ano": F.year("data_inicio").cast("int"),
                                 "trimestre": F.quarter("data_inicio").cast("int")},
                                contract_cols=["data_inicio"])


def measures_filtered(spark: SparkSession, folder: str, estado: str | None = "SP", ano: int | None = 2024,
                      status: str | None = "RESGATADO") -> DataFrame:
    """Measures per bond type under slicers on customer state, start year and contract status.

    A slicer that is None lets everything pass.
    """
    holders = None if estado is None else entities.customers(spark, folder, "estado").where(F.col("estado") == estado)
    return measures.measures_filtered(
        *_facts(spark, folder, "cliente_id", "tipo_titulo", "data_inicio"), ["tipo_titulo"],
        contract_filter=None if ano is None else F.year("data_inicio") == ano,
        status_filter=None if status is None else F.col("status") == status, holders=holders)


def approx_measures_by_state(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """State slice with HyperLogLog distinct counts (relative standard error ``rsd``).

    Distinct counts are mergeable sketches combined map-side, so no step
    needs the exact set of contract ids of a state in one place; the value
    total stays exact.
    """
    contracts, prizes, redemptions = _facts(spark, folder, "cliente_id")
    customers = entities.customers(spark, folder, "estado")
    facts = measures.facts_per_contract(prizes, redemptions)
    c = contracts.select("id", "cliente_id", "status", "valor_mensal")
    j = c.join(facts, c["id"] == facts["contrato_id"], "full_outer")
    cust = customers.select(F.col("id").alias("cliente_id"), "estado")
    k = F.coalesce(F.col("id"), F.col("contrato_id"))
    rows = (j.select(F.col("id"), k.alias("k"), "cliente_id", "status", "valor_mensal", "redeemed")
            .join(cust, "cliente_id", "left"))
    active = F.when(F.col("status") == "ATIVO", F.col("id"))
    closed = F.when(F.col("status").isin("CANCELADO", "RESGATADO"), F.col("id"))
    redeemed = F.when(F.col("redeemed") == 1, F.coalesce(F.col("k"), F.lit(-1).cast("bigint")))
    g = rows.groupBy("estado").agg(
        F.approx_count_distinct("id", rsd).alias("contratos"),
        F.approx_count_distinct(active, rsd).alias("ativos"),
        F.approx_count_distinct(closed, rsd).alias("encerrados"),
        F.sum("valor_mensal").cast("decimal(22,2)").alias("valor_total"),
        F.approx_count_distinct(redeemed, rsd).alias("n_redeemed"))
    n = F.col("contratos")
    return g.select("estado", "contratos", "ativos", "encerrados", "valor_total",
                    F.when(n > 0, F.col("n_redeemed") / n).otherwise(F.lit(0.0)).cast("double").alias("taxa_resgate"))


_OVERALL_ACTIVE_SQL = {
    "a": "(SELECT count(*) FILTER (WHERE status = 'ATIVO') FROM first_contratos)",
    "e": "(SELECT count(*) FILTER (WHERE status IN ('CANCELADO', 'RESGATADO')) FROM first_contratos)",
    "va": "(SELECT sum(valor_mensal) FILTER (WHERE status = 'ATIVO') FROM first_contratos)",
}


def _measures_sql(dims: list[tuple[str, str]], join_customers: bool, overall_status: bool = False) -> str:
    cust = "LEFT JOIN first_clientes cu ON j.cliente_id = cu.id" if join_customers else ""
    dim_select = "".join(f"{expr} AS {name}, " for expr, name in dims)
    dim_names = "".join(f"{name}, " for _, name in dims)
    group = ("GROUP BY " + ", ".join(str(i + 1) for i in range(len(dims)))) if dims else ""
    a, e, va = (_OVERALL_ACTIVE_SQL[k] if overall_status else k for k in ("a", "e", "va"))
    return FIRST_CLEAN_CTES_SQL + f""",
facts AS (
  SELECT contrato_id, sum(premio) AS premio_total, max(resg) AS redeemed FROM (
    SELECT contrato_id, valor AS premio, 0 AS resg FROM first_premios
    UNION ALL SELECT contrato_id, NULL, 1 FROM first_resgates) GROUP BY contrato_id),
j AS (
  SELECT k.*, (k.id IS NOT NULL) AS is_contract, f.premio_total, coalesce(f.redeemed, 0) AS redeemed
  FROM first_contratos k FULL OUTER JOIN facts f ON k.id = f.contrato_id),
g AS (
  SELECT {dim_select}
         count(*) FILTER (WHERE is_contract) AS n,
         count(*) FILTER (WHERE is_contract AND status = 'ATIVO') AS a,
         count(*) FILTER (WHERE is_contract AND status IN ('CANCELADO', 'RESGATADO')) AS e,
         sum(valor_mensal) AS vt,
         sum(valor_mensal) FILTER (WHERE status = 'ATIVO') AS va,
         sum(premio_total) AS pp,
         count(*) FILTER (WHERE redeemed = 1) AS nr
  FROM j {cust} {group})
SELECT {dim_names}
       CAST(n AS BIGINT) AS contratos, CAST({a} AS BIGINT) AS ativos, CAST({e} AS BIGINT) AS encerrados,
       CAST(vt AS DECIMAL(22,2)) AS valor_total, CAST({va} AS DECIMAL(22,2)) AS valor_ativo,
       CASE WHEN n > 0 THEN CAST(vt AS DOUBLE) / n END AS valor_medio,
       CAST(pp AS DECIMAL(22,2)) AS premios_pagos,
       CASE WHEN n > 0 THEN CAST(nr AS DOUBLE) / n ELSE 0.0 END AS taxa_resgate
FROM g"""


BI_MEASURES_SQL = _measures_sql([], False)
MEASURES_BY_STATUS_SQL = _measures_sql([("status", "status")], False, overall_status=True)
MEASURES_BY_STATE_SQL = _measures_sql([("cu.estado", "estado")], True)
MEASURES_BY_CUSTOMER_SQL = _measures_sql([("j.cliente_id", "cliente_id")], False)
MEASURES_BY_START_MONTH_SQL = _measures_sql([("strftime(data_inicio, '%Y-%m')", "ano_mes")], False)
MEASURES_BY_QUARTER_SQL = _measures_sql(
    [("CAST(year(data_inicio) AS INT)", "ano"), ("CAST(quarter(data_inicio) AS INT)", "trimestre")], False)
MEASURES_BY_BOND_TYPE_AND_AGE_BAND_SQL = _measures_sql(
    [("j.tipo_titulo", "tipo_titulo"), ("cu.faixa_etaria", "faixa_etaria")], True)


MEASURES_FILTERED_SQL = FIRST_CLEAN_CTES_SQL + """,
k AS (SELECT c.*, coalesce(c.status = 'RESGATADO', false) AS chosen,
             (SELECT sum(valor) FROM first_premios p WHERE p.contrato_id = c.id) AS premio,
             EXISTS (SELECT 1 FROM first_resgates r WHERE r.contrato_id = c.id) AS redeemed
      FROM first_contratos c JOIN first_clientes h ON h.id = c.cliente_id
      WHERE h.estado = 'SP' AND year(c.data_inicio) = 2024)
SELECT tipo_titulo, count(*) FILTER (WHERE chosen) AS contratos, count(*) FILTER (WHERE status = 'ATIVO') AS ativos,
       count(*) FILTER (WHERE status IN ('CANCELADO', 'RESGATADO')) AS encerrados,
       CAST(sum(valor_mensal) FILTER (WHERE chosen) AS DECIMAL(22,2)) AS valor_total,
       CAST(sum(valor_mensal) FILTER (WHERE status = 'ATIVO') AS DECIMAL(22,2)) AS valor_ativo,
       CAST(sum(valor_mensal) FILTER (WHERE chosen) AS DOUBLE) / nullif(count(*) FILTER (WHERE chosen), 0) AS valor_medio,
       CAST(sum(premio) FILTER (WHERE chosen) AS DECIMAL(22,2)) AS premios_pagos,
       coalesce(count(*) FILTER (WHERE chosen AND redeemed) / nullif(count(*) FILTER (WHERE chosen), 0), 0.0) AS taxa_resgate
FROM k GROUP BY 1"""
