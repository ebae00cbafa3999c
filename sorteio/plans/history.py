"""The stored history of contracts: every version with the days on which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorteio.operators.clean import CLEAN_CONTRACTS_SQL
from sorteio.operators.history import CONTRACT_VALUES, versions
from sorteio.session import fresh_database
from sorteio.sources import publish, tables
from sorteio.sources.landing import read_landing

TABLE = "historico_contrato"
LAYOUT = [("id", "bigint"), ("versao", "int"), ("cliente_id", "bigint"), ("valor_mensal", "decimal(12,2)"), ("data_inicio", "date"),
          ("status", "string"), ("tipo_titulo", "string"), ("valido_de", "date"), ("valido_ate", "date"), ("atual", "boolean")]


def contract_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions(read_landing(spark, folder, "contratos"), "contratos", CONTRACT_VALUES)


def contract_history(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Store the history in ``historico_contrato`` of a namespace (a new one when not named) and return it.

    The history follows from the landing files alone: the same files give the same
    rows, and a file that arrives late finds its place between the others. The old
    rows stay until all new ones are written.
    """
    database = database or fresh_database(spark, "history")
    tables.create_database(spark, database)
    publish.finish_interrupted(spark, database)
    table = tables.qualified(database, TABLE)
    tables.create_table(spark, table, LAYOUT, ["id", "versao"])
    publish.publish(spark, database, [publish.stage_replacement(contract_versions(spark, folder), table)])
    return spark.table(table)


CONTRACT_VERSIONS_CTES_SQL = f"""WITH cleaned AS ({CLEAN_CONTRACTS_SQL}),
days AS (SELECT *, CAST(strptime(regexp_extract(arquivo, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS dia FROM cleaned WHERE id IS NOT NULL),
lasts AS (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY id, dia ORDER BY arquivo DESC, linha DESC) = 1),
marked AS (SELECT *, row_number() OVER d = 1 OR cliente_id IS DISTINCT FROM lag(cliente_id) OVER d
             OR valor_mensal IS DISTINCT FROM lag(valor_mensal) OVER d OR data_inicio IS DISTINCT FROM lag(data_inicio) OVER d
             OR status IS DISTINCT FROM lag(status) OVER d OR tipo_titulo IS DISTINCT FROM lag(tipo_titulo) OVER d AS starts
           FROM lasts WINDOW d AS (PARTITION BY id ORDER BY dia)),
versoes AS (SELECT id, CAST(row_number() OVER d AS INT) AS versao, cliente_id, valor_mensal, data_inicio, status, tipo_titulo,
                   dia AS valido_de, CAST(lead(dia) OVER d - INTERVAL 1 DAY AS DATE) AS valido_ate, lead(dia) OVER d IS NULL AS atual
            FROM marked WHERE starts WINDOW d AS (PARTITION BY id ORDER BY dia))"""

CONTRACT_HISTORY_SQL = CONTRACT_VERSIONS_CTES_SQL + " SELECT * FROM versoes"
