"""Jobs on the value and the life of contracts.

Balances, constant prices, redemption cohorts and forecasts, monthly movements,
yearly statements of holders, and an extract without personal data.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession

from sorteio import AS_OF
from sorteio.operators import anonymise, cohorts, entities, forecast, movements, report, statements, valuation
from sorteio.operators.clean import CLEAN_CUSTOMERS_SQL, FIRST_CLEAN_CTES_SQL
from sorteio.plans import rates
from sorteio.plans.history import CONTRACT_VERSIONS_CTES_SQL, contract_versions


def active_contract_balances(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """What is owed to the holder of each active contract: payments so far with interest."""
    contracts = entities.current_contracts(spark, folder, "cliente_id", "valor_mensal", "data_inicio", "status")
    return valuation.active_balances(contracts, rates.monthly_cdi_rate(spark, folder), as_of)


def contributions_in_constant_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly contribution KPI in prices of the latest month with an inflation figure."""
    monthly = report.monthly_contributions(entities.contracts(spark, folder, "valor_mensal", "data_inicio"))
    return valuation.constant_prices(monthly, rates.ipca_observations(rates.series_refresh(spark, folder)))


def redemption_cohorts(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Cumulative share of each start month's contracts that have been redeemed, by age."""
    return cohorts.redemption_cohorts(entities.contracts(spark, folder, "data_inicio"),
                                      entities.redemptions(spark, folder, "contrato_id", "data_resgate"), as_of)


def redemption_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF, observed_from: str = "2024-05-01") -> DataFrame:
    """Redemptions expected in each of the next twelve months, so that cash can be set aside."""
    return forecast.redemption_forecast(entities.contracts(spark, folder, "data_inicio"),
                                        entities.redemptions(spark, folder, "contrato_id", "data_resgate", "valor"), as_of, observed_from)


def portfolio_movements(spark: SparkSession, folder: str) -> DataFrame:
    """What changed the active portfolio in each month: new, returning, ended and repriced contracts."""
    return movements.portfolio_movements(contract_versions(spark, folder))


def holder_annual_statements(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """What each holder paid in, won and redeemed in a year, over all their contracts."""
    return statements.annual_statements(
        contract_versions(spark, folder), entities.prizes(spark, folder, "contrato_id", "data_premio", "valor"),
        entities.redemptions(spark, folder, "contrato_id", "data_resgate", "valor"),
        entities.current_customers(spark, folder, "nome", "cpf_cnpj"), year)


@functools.cache
def _secret_of_process() -> bytes:
    return secrets.token_bytes(32)


def anonymised_extract(spark: SparkSession, folder: str, secret: bytes | None = None, smallest: int = 10) -> DataFrame:
    """All contracts without personal data, for development and analysis.

    Extracts under the same ``secret`` have the same keys. When none is named, one is
    drawn for this process and never stored, so that nobody can return to the ids.
    """
    return anonymise.anonymised_contracts(
        entities.contracts(spark, folder, "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo"),
        entities.customers(spark, folder, "estado", "faixa_etaria"), entities.prizes(spark, folder, "contrato_id"),
        entities.redemptions(spark, folder, "contrato_id"), secret or _secret_of_process(), smallest)


REDEMPTION_COHORTS_SQL = FIRST_CLEAN_CTES_SQL + f""",
redeemed AS (SELECT c.id, min(r.data_resgate) AS d FROM first_contratos c JOIN first_resgates r ON r.contrato_id = c.id
             WHERE r.data_resgate >= c.data_inicio GROUP BY 1),
aged AS (SELECT CAST(date_trunc('month', data_inicio) AS DATE) AS safra, datediff('month', data_inicio, d) AS age
         FROM first_contratos LEFT JOIN redeemed USING (id) WHERE data_inicio IS NOT NULL),
grid AS (SELECT safra, unnest(range(0, datediff('month', safra, DATE '{AS_OF}') + 1)) AS meses FROM (SELECT DISTINCT safra FROM aged))
SELECT safra, CAST(meses AS INT) AS meses, count(*) AS contratos, count(*) FILTER (WHERE age <= meses) AS resgatados,
       count(*) FILTER (WHERE age <= meses) / count(*) AS taxa
FROM grid JOIN aged USING (safra) GROUP BY 1, 2"""


REDEMPTION_FORECAST_SQL = FIRST_CLEAN_CTES_SQL + f""",
redeemed AS (SELECT c.id, r.data_resgate AS d, r.valor FROM first_contratos c JOIN first_resgates r ON r.contrato_id = c.id
             WHERE r.data_resgate >= c.data_inicio AND r.data_resgate <= DATE '{AS_OF}'
             QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.data_resgate, r.id) = 1),
life AS (SELECT id, data_inicio, d, valor FROM first_contratos LEFT JOIN redeemed USING (id) WHERE data_inicio <= DATE '{AS_OF}'),
observed AS (SELECT unnest(generate_series(DATE '2024-05-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS m),
rates AS (SELECT datediff('month', data_inicio, m) AS age, count(*) FILTER (WHERE date_trunc('month', d) = m) / count(*) AS taxa
          FROM life JOIN observed ON date_trunc('month', data_inicio) <= m AND (d IS NULL OR date_trunc('month', d) >= m) GROUP BY 1),
steps AS (SELECT unnest(range(1, 13)) AS k),
ahead AS (SELECT id, k, coalesce((SELECT arg_max(taxa, age) FROM rates WHERE age <= datediff('month', data_inicio, DATE '{AS_OF}') + k), 0) AS taxa
          FROM life, steps WHERE d IS NULL),
survival AS (SELECT *, coalesce(product(1 - taxa) OVER (PARTITION BY id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s FROM ahead)
SELECT CAST(DATE '2024-12-01' + to_months(CAST(k AS INT)) AS DATE) AS mes, coalesce(sum(s), 0) AS em_aberto, coalesce(sum(s * taxa), 0) AS resgates,
       coalesce(sum(s * taxa), 0) * (SELECT CAST(sum(valor) AS DOUBLE) / nullif(count(valor), 0) FROM life WHERE d >= DATE '2024-05-01') AS valor
FROM steps LEFT JOIN survival USING (k) GROUP BY k"""

PORTFOLIO_MOVEMENTS_SQL = CONTRACT_VERSIONS_CTES_SQL + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(valido_de)), max(valido_de), INTERVAL 1 MONTH)) AS DATE) AS mes FROM versoes),
held AS (SELECT m.mes, v.* FROM months m JOIN versoes v ON v.valido_de <= last_day(m.mes) AND (v.valido_ate IS NULL OR v.valido_ate >= last_day(m.mes))),
pairs AS (SELECT n.mes, n.status IS NOT DISTINCT FROM 'ATIVO' AS now, t.status IS NOT DISTINCT FROM 'ATIVO' AS before, t.id IS NOT NULL AS known, n.status,
                 n.valor_mensal AS a, t.valor_mensal AS b, coalesce(n.valor_mensal, 0) AS na, coalesce(t.valor_mensal, 0) AS nb
          FROM held n LEFT JOIN held t ON t.id = n.id AND t.mes = n.mes - INTERVAL 1 MONTH),
moved AS (SELECT mes, 'abertura' AS movimento, nb AS v FROM pairs WHERE before
  UNION ALL SELECT mes, 'novo', na FROM pairs WHERE now AND NOT known
  UNION ALL SELECT mes, 'retorno', na FROM pairs WHERE now AND known AND NOT before
  UNION ALL SELECT mes, CASE status WHEN 'CANCELADO' THEN 'cancelado' WHEN 'RESGATADO' THEN 'resgatado' ELSE 'outra_saida' END, nb FROM pairs WHERE before AND NOT now
  UNION ALL SELECT mes, 'reajuste', na - nb FROM pairs WHERE before AND now AND a IS DISTINCT FROM b
  UNION ALL SELECT mes, 'fechamento', na FROM pairs WHERE now),
kinds AS (SELECT unnest(['abertura', 'novo', 'retorno', 'cancelado', 'resgatado', 'outra_saida', 'reajuste', 'fechamento']) AS movimento)
SELECT mes, movimento, count(v) AS contratos, CAST(coalesce(sum(v), 0) AS DECIMAL(22,2)) AS valor
FROM (SELECT * FROM months, kinds) LEFT JOIN moved USING (mes, movimento) GROUP BY 1, 2"""

HOLDER_ANNUAL_STATEMENTS_SQL = CONTRACT_VERSIONS_CTES_SQL + ", " + FIRST_CLEAN_CTES_SQL.removeprefix("WITH ") + f""",
months AS (SELECT last_day(CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)) AS fim),
holders AS (SELECT id, cliente_id FROM versoes WHERE atual),
events AS (
  SELECT v.id, v.id AS pagou, v.valor_mensal AS c, 0 AS p, 0 AS r FROM versoes v JOIN months ON (v.valido_de <= fim OR v.versao = 1) AND (v.valido_ate IS NULL OR v.valido_ate >= fim)
  WHERE v.status = 'ATIVO' AND v.valor_mensal IS NOT NULL AND v.data_inicio <= fim
  UNION ALL SELECT contrato_id, NULL, 0, coalesce(valor, 0), 0 FROM first_premios WHERE year(data_premio) = 2024
  UNION ALL SELECT contrato_id, NULL, 0, 0, coalesce(valor, 0) FROM first_resgates WHERE year(data_resgate) = 2024),
names AS (SELECT id AS cliente_id, nome, nullif(regexp_replace(cpf_cnpj, '[^0-9]', '', 'g'), '') AS documento FROM ({CLEAN_CUSTOMERS_SQL})
          WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY arquivo DESC, linha DESC) = 1)
SELECT cliente_id, any_value(nome) AS nome, any_value(documento) AS documento, count(DISTINCT pagou) AS contratos, CAST(sum(c) AS DECIMAL(22,2)) AS contribuicoes,
       CAST(sum(p) AS DECIMAL(22,2)) AS premios, CAST(sum(r) AS DECIMAL(22,2)) AS resgates
FROM events JOIN holders USING (id) LEFT JOIN names USING (cliente_id) WHERE cliente_id IS NOT NULL GROUP BY 1"""
