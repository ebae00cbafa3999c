"""Data-quality and timeliness jobs over the landing tables.

``*_SQL`` constants restate each result in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.functions import month_start
from sorteio.operators import entities, quality
from sorteio.operators.clean import (
    FIRST_CLEAN_CTES_SQL, _NUMBER_SQL, _clean_select_sql, _date_sql, _text_sql,
)
from sorteio.sources.landing import read_landing

ENTITIES = ("clientes", "contratos", "premios", "resgates")


def landing_tables(spark: SparkSession, folder: str, names=ENTITIES) -> dict[str, DataFrame]:
    return {n: read_landing(spark, folder, n) for n in names}


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_violations(landing_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(landing_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(landing_tables(spark, folder))


def age_band_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.age_band_mismatches(entities.customers(spark, folder, "idade", "faixa_etaria"))


def conflicting_key_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_key_versions(landing_tables(spark, folder))


def fact_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fact_date_anomalies(entities.contracts(spark, folder, "data_inicio", "status"),
                                       entities.prizes(spark, folder, "contrato_id", "data_premio"),
                                       entities.redemptions(spark, folder, "contrato_id", "data_resgate"))


def late_arrivals_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_by_file(landing_tables(spark, folder, ("contratos", "premios", "resgates")))


def late_parent_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_parent_arrivals(landing_tables(spark, folder))


def repeated_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_redemptions(entities.contracts(spark, folder, "status"),
                                        entities.redemptions(spark, folder, "contrato_id", "data_resgate", "valor"))


def redemption_value_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Redemption rows, amounts and redeemed contracts per current contract status."""
    return quality.redemption_value_by_status(entities.current_contracts(spark, folder, "status"),
                                              entities.redemptions(spark, folder, "contrato_id", "valor"))


def prize_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of prize amounts per draw month.

    Greenwald-Khanna summaries per month, merged map-side; with the default
    accuracy the rank error is at most n/10000.
    """
    p = entities.prizes(spark, folder, "data_premio", "valor").where(F.col("data_premio").isNotNull() & F.col("valor").isNotNull())
    q = (p.groupBy(month_start("data_premio").alias("mes"))
         .agg(F.count(F.lit(1)).alias("premios"),
              F.percentile_approx(F.col("valor").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("mes", "premios", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Contracts and approximate distinct holders per start month (HyperLogLog++)."""
    c = entities.contracts(spark, folder, "data_inicio", "cliente_id").where(
        F.col("data_inicio").isNotNull() & F.col("cliente_id").isNotNull())
    return (c.groupBy(month_start("data_inicio").alias("mes"))
            .agg(F.count(F.lit(1)).alias("contratos"),
                 F.approx_count_distinct("cliente_id", rsd).cast("bigint").alias("clientes")))


def _amount_failure_sql(c: str) -> str:
    t = _text_sql(c)
    return (f"(CASE WHEN {t} IS NULL THEN NULL WHEN NOT regexp_matches({t}, '{_NUMBER_SQL}') THEN 'not_a_number' "
            f"WHEN TRY_CAST({t} AS DECIMAL(12,2)) IS NULL AND TRY_CAST({t} AS DOUBLE) <> 0 THEN 'overflow' END)")


TYPE_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, arquivo, linha, id, {c} AS raw_value, "
     f"{_amount_failure_sql(c)} AS reason FROM {t}" for t, c in quality.AMOUNT_COLUMNS.items()]
    + [f"SELECT 'clientes', 'estado', arquivo, linha, id, estado, "
       f"CASE WHEN length({_text_sql('estado')}) > 2 THEN 'too_long' END FROM clientes"]
) + ") WHERE reason IS NOT NULL"

_VALUE_COLS = {
    "clientes": "nome, estado, idade, faixa_etaria, renda_mensal, data_inicio, cpf_cnpj",
    "contratos": "cliente_id, valor_mensal, data_inicio, status, tipo_titulo",
    "premios": "contrato_id, data_premio, valor",
    "resgates": "contrato_id, data_resgate, valor",
}

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions "
    f"FROM (SELECT id, {v}, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY id "
    f"HAVING id IS NULL OR sum(n) > 1" for t, v in _VALUE_COLS.items())

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, id AS child_id, '{parent}' AS parent_table, {ref} AS missing_id "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arquivo, linha) AS rn FROM {child} "
    f"WHERE id IS NOT NULL) k WHERE rn = 1 AND {ref} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = k.{ref})"
    for child, (ref, parent) in quality.REFERENCES.items())

AGE_BAND_MISMATCHES_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT id, idade, faixa_etaria, expected_band FROM (
  SELECT id, idade, faixa_etaria,
         CASE WHEN idade IS NULL THEN NULL WHEN idade <= 25 THEN '18–25' WHEN idade <= 35 THEN '26–35'
              WHEN idade <= 45 THEN '36–45' WHEN idade <= 60 THEN '46–60' ELSE '60+' END AS expected_band
  FROM first_clientes)
WHERE faixa_etaria IS DISTINCT FROM expected_band"""


def _versions_sql(t: str) -> str:
    return (f"SELECT '{t}' AS table_name, v.id, k.arquivo AS kept_arquivo, k.linha AS kept_linha, "
            f"v.arquivo, v.linha FROM "
            f"(SELECT id, {_VALUE_COLS[t]}, arg_min(arquivo, (arquivo, linha)) AS arquivo, "
            f" arg_min(linha, (arquivo, linha)) AS linha FROM ({'SELECT ' + _clean_select_sql(t) + ' FROM ' + t}) "
            f" WHERE id IS NOT NULL GROUP BY ALL) v "
            f"JOIN (SELECT id, arg_min(arquivo, (arquivo, linha)) AS arquivo, arg_min(linha, (arquivo, linha)) AS linha "
            f" FROM {t} WHERE id IS NOT NULL GROUP BY id) k ON v.id = k.id "
            f"WHERE (v.arquivo, v.linha) <> (k.arquivo, k.linha)")


CONFLICTING_KEY_VERSIONS_SQL = " UNION ALL ".join(_versions_sql(t) for t in _VALUE_COLS)

FACT_DATE_ANOMALIES_SQL = FIRST_CLEAN_CTES_SQL + """,
f AS (SELECT 'premios' AS fact_table, id AS fact_id, contrato_id, data_premio AS fact_date FROM first_premios
      UNION ALL SELECT 'resgates', id, contrato_id, data_resgate FROM first_resgates),
j AS (SELECT f.*, c.data_inicio AS contract_start, c.status AS contract_status
      FROM f JOIN first_contratos c ON f.contrato_id = c.id)
SELECT fact_table, fact_id, 'before_start' AS anomaly, contrato_id, fact_date, contract_start, contract_status
FROM j WHERE fact_date < contract_start
UNION ALL
SELECT fact_table, fact_id, 'not_redeemed', contrato_id, fact_date, contract_start, contract_status
FROM j WHERE fact_table = 'resgates' AND contract_status IS DISTINCT FROM 'RESGATADO'"""

_DAY_SQL = "CAST(strptime(regexp_extract(arquivo, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE)"

LATE_ARRIVALS_BY_FILE_SQL = "SELECT table_name, landing_day, CAST(count(*) AS BIGINT) AS rows, " \
    "CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_rows, CAST(max(delay) AS INT) AS max_delay FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, {_DAY_SQL} AS landing_day, "
        f"datediff('day', {_date_sql(c)}, {_DAY_SQL}) AS delay FROM {t}"
        for t, c in quality.EVENT_DATE.items()) + ") GROUP BY 1, 2"

LATE_PARENT_ARRIVALS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, k.id AS child_id, k.{ref} AS parent_id, k.child_day, p.parent_day, "
    f"CAST(datediff('day', k.child_day, p.parent_day) AS INT) AS days_early FROM "
    f"(SELECT id, {ref}, {_DAY_SQL} AS child_day FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arquivo, linha) rn "
    f" FROM {child} WHERE id IS NOT NULL) WHERE rn = 1 AND {ref} IS NOT NULL) k "
    f"JOIN (SELECT id, min({_DAY_SQL}) AS parent_day FROM {parent} WHERE id IS NOT NULL GROUP BY id) p "
    f"ON k.{ref} = p.id WHERE p.parent_day > k.child_day"
    for child, (ref, parent) in quality.REFERENCES.items())

REPEATED_REDEMPTIONS_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT r.contrato_id, r.resgates, r.valor_total, r.first_date, r.last_date, c.status FROM (
  SELECT contrato_id, CAST(count(*) AS BIGINT) AS resgates, CAST(sum(valor) AS DECIMAL(22,2)) AS valor_total,
         min(data_resgate) AS first_date, max(data_resgate) AS last_date
  FROM first_resgates WHERE contrato_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2) r
LEFT JOIN first_contratos c ON r.contrato_id = c.id"""

REDEMPTION_VALUE_BY_STATUS_SQL = FIRST_CLEAN_CTES_SQL + f""", last_contratos AS (
SELECT id, {_text_sql('status')} AS status FROM (SELECT *, row_number() OVER (
  PARTITION BY id ORDER BY arquivo DESC, linha DESC, status DESC NULLS LAST) AS _rn FROM contratos WHERE id IS NOT NULL) WHERE _rn = 1)
SELECT c.status, CAST(count(*) AS BIGINT) AS resgates, CAST(sum(r.valor) AS DECIMAL(22,2)) AS valor_resgates,
       CAST(count(DISTINCT r.contrato_id) AS BIGINT) AS contratos
FROM first_resgates r LEFT JOIN last_contratos c ON r.contrato_id = c.id
GROUP BY c.status"""
