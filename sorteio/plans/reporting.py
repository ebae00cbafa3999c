"""Report jobs over the landing tables: KPI, chart datasets, indicators, extracts.

Each job reads the landing folder, keeps the first cleaned row per id and
aggregates. The ``*_SQL`` constants restate each result in SQL over the same
tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.operators import entities, report
from sorteio.operators.clean import (
    CLEAN_CONTRACTS_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_PRIZES_SQL, CLEAN_REDEMPTIONS_SQL,
    FIRST_CLEAN_CTES_SQL, clean,
)
from sorteio.sources.landing import read_landing
from sorteio.sources import publish, tables


def clean_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw contract row, cleaned for the star model."""
    return clean(read_landing(spark, folder, "contratos"), "contratos")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw customer row, cleaned."""
    return clean(read_landing(spark, folder, "clientes"), "clientes")


def clean_prizes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw prize row, cleaned."""
    return clean(read_landing(spark, folder, "premios"), "premios")


def clean_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw redemption row, cleaned."""
    return clean(read_landing(spark, folder, "resgates"), "resgates")


def monthly_contributions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Monthly contribution KPI; when ``table`` is named it is replaced with the result."""
    kpi = report.monthly_contributions(entities.contracts(spark, folder, "valor_mensal", "data_inicio"))
    if table is None:
        return kpi
    tables.replace_table(kpi, table)
    return spark.table(table)


def monthly_contributions_table(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Rebuild ``kpi_contribuicoes_mensais`` in a star namespace (a new one when not named)."""
    from sorteio.plans import star
    from sorteio.session import fresh_database
    database = database or fresh_database(spark, "star")
    star.setup(spark, database)
    kpi = report.monthly_contributions(entities.contracts(spark, folder, "valor_mensal", "data_inicio"))
    target = star.name(database, "kpi_contribuicoes_mensais")
    publish.publish(spark, database, [publish.stage_replacement(kpi, target)])
    return spark.table(target)


def contracts_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return report.contracts_by_age_band(entities.contracts(spark, folder, "cliente_id"),
                                        entities.customers(spark, folder, "faixa_etaria"))


def avg_value_by_bond_type(spark: SparkSession, folder: str) -> DataFrame:
    return report.avg_value_by_bond_type(entities.contracts(spark, folder, "tipo_titulo", "valor_mensal"))


def summary_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return report.summary_indicators(entities.contracts(spark, folder, "status", "valor_mensal"),
                                     entities.customers(spark, folder, "id"))


def format_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return report.format_indicators(summary_indicators(spark, folder))


def report_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The four report datasets as long rows, in report order.

    Each dataset is also written as a headered CSV folder ``output/<dataset>``
    (a new folder under the shared root when not given), replacing an
    earlier export.
    """
    from sorteio.session import fresh_location
    contracts = entities.contracts(spark, folder, "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo")
    customers = entities.customers(spark, folder, "faixa_etaria")
    long = report.report_long(report.monthly_contributions(contracts),
                              report.contracts_by_age_band(contracts, customers),
                              report.avg_value_by_bond_type(contracts),
                              report.summary_indicators(contracts, customers))
    return write_report(long, output or fresh_location(spark, "report"))


def write_report(long: DataFrame, output: str) -> DataFrame:
    """Write each report dataset as a headered CSV folder under ``output``; returns all rows in report order."""
    spark, output = long.sparkSession, output.rstrip("/")
    long.write.mode("overwrite").parquet(f"{output}/_all")
    staged = spark.read.parquet(f"{output}/_all")
    for name in ("kpi_mensal", "contratos_por_faixa", "media_por_tipo", "indicadores"):
        part = staged.where(F.col("dataset") == name).drop("dataset").orderBy(F.asc_nulls_last("label"))
        part.write.mode("overwrite").option("header", True).option("escape", '"').csv(f"{output}/{name}")
    return staged.orderBy(F.asc("dataset"), F.asc_nulls_last("label"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_customers(entities.contracts(spark, folder, "cliente_id", "status", "valor_mensal"))


def contract_customer_wide(spark: SparkSession, folder: str) -> DataFrame:
    return report.contract_customer_wide(
        entities.contracts(spark, folder),
        entities.customers(spark, folder, "nome", "estado", "idade", "faixa_etaria", "renda_mensal"))


def monthly_prizes_and_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return report.monthly_prizes_and_redemptions(entities.prizes(spark, folder, "data_premio", "valor"),
                                                 entities.redemptions(spark, folder, "contrato_id", "data_resgate", "valor"))


MONTHLY_CONTRIBUTIONS_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT CAST(date_trunc('month', data_inicio) AS DATE) AS mes,
       CAST(sum(valor_mensal) AS DECIMAL(22,2)) AS total_mensal
FROM first_contratos GROUP BY 1"""

CONTRACTS_BY_AGE_BAND_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT c.faixa_etaria, CAST(count(*) AS BIGINT) AS contratos
FROM first_contratos k JOIN first_clientes c ON k.cliente_id = c.id
WHERE c.faixa_etaria IS NOT NULL GROUP BY 1"""

AVG_VALUE_BY_BOND_TYPE_SQL = FIRST_CLEAN_CTES_SQL + """
,
s AS (SELECT tipo_titulo, CAST(sum(valor_mensal) * 100 AS HUGEINT) AS t, count(valor_mensal) AS n
      FROM first_contratos WHERE tipo_titulo IS NOT NULL GROUP BY 1),
q AS (SELECT tipo_titulo, t, n, abs(t) // n AS q, abs(t) % n AS r FROM s WHERE n > 0)
SELECT s.tipo_titulo,
       CAST(sign(q.t) * (q.q + CASE WHEN 2 * q.r > q.n OR (2 * q.r = q.n AND q.q % 2 = 1) THEN 1 ELSE 0 END)
            / 100.0 AS DECIMAL(12,2)) AS media
FROM s LEFT JOIN q ON s.tipo_titulo = q.tipo_titulo"""

SUMMARY_INDICATORS_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM first_clientes) AS clientes,
       CAST(count(*) AS BIGINT) AS contratos,
       CAST(count(*) FILTER (WHERE status = 'ATIVO') AS BIGINT) AS ativos,
       CAST(coalesce(sum(valor_mensal), 0) AS DECIMAL(22,2)) AS total_mensal
FROM first_contratos"""

TOP_CUSTOMERS_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY contratos DESC, cliente_id) AS INT) AS rank, *
FROM (SELECT cliente_id, CAST(count(*) AS BIGINT) AS contratos,
             CAST(count(*) FILTER (WHERE status = 'ATIVO') AS BIGINT) AS ativos,
             CAST(sum(valor_mensal) AS DECIMAL(22,2)) AS valor_total
      FROM first_contratos WHERE cliente_id IS NOT NULL GROUP BY 1)
ORDER BY contratos DESC, cliente_id LIMIT 20"""

CONTRACT_CUSTOMER_WIDE_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT k.id, k.cliente_id, k.valor_mensal, k.data_inicio, k.status, k.tipo_titulo,
       c.nome, c.estado, c.idade, c.faixa_etaria, c.renda_mensal
FROM first_contratos k LEFT JOIN first_clientes c ON k.cliente_id = c.id"""

MONTHLY_PRIZES_AND_REDEMPTIONS_SQL = FIRST_CLEAN_CTES_SQL + """,
ev AS (SELECT CAST(date_trunc('month', data_premio) AS DATE) AS mes, true AS is_prize, valor, NULL::BIGINT AS contrato_id FROM first_premios
       UNION ALL
       SELECT CAST(date_trunc('month', data_resgate) AS DATE), false, valor, contrato_id FROM first_resgates)
SELECT mes,
       CAST(count(*) FILTER (WHERE is_prize) AS BIGINT) AS premios,
       CAST(sum(valor) FILTER (WHERE is_prize) AS DECIMAL(22,2)) AS valor_premios,
       CAST(count(*) FILTER (WHERE NOT is_prize) AS BIGINT) AS resgates,
       CAST(sum(valor) FILTER (WHERE NOT is_prize) AS DECIMAL(22,2)) AS valor_resgates,
       CAST(count(DISTINCT contrato_id) AS BIGINT) AS contratos_resgatados
FROM ev GROUP BY 1"""

FORMAT_INDICATORS_SQL = FIRST_CLEAN_CTES_SQL + """,
s AS (SELECT (SELECT count(*) FROM first_clientes) AS clientes, count(*) AS contratos,
             count(*) FILTER (WHERE status = 'ATIVO') AS ativos, coalesce(sum(valor_mensal), 0) AS total_mensal
      FROM first_contratos)
SELECT 'Clientes Cadastrados' AS indicador, translate(format('{:,}', clientes), ',.', '.,') AS valor FROM s
UNION ALL SELECT 'Contratos Totais', translate(format('{:,}', contratos), ',.', '.,') FROM s
UNION ALL SELECT 'Contratos Ativos', translate(format('{:,}', ativos), ',.', '.,') FROM s
UNION ALL SELECT 'Total Contribuído (R$)', translate(format('{:,.2f}', CAST(total_mensal AS DOUBLE)), ',.', '.,') FROM s"""

__all__ = [
    "CLEAN_CONTRACTS_SQL", "CLEAN_CUSTOMERS_SQL", "CLEAN_PRIZES_SQL", "CLEAN_REDEMPTIONS_SQL",
]
