"""BI model: five tables in their own namespace, a validated full refresh and five views.

The BI tables keep text as received (untrimmed), parse dates and amounts,
and rename amount columns for the dashboard. A refresh validates every
input before anything is written: a NULL or repeated id in any table fails
the whole run, leaving the stored tables and calendar as they were.
Views live in a separate namespace from the star tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio import AS_OF
from sorteio.operators.clean import clean
from sorteio.plans.calendar import extend_calendar
from sorteio.schemas import BI, CALENDAR, REQUIRED
from sorteio.session import fresh_database
from sorteio.sources import publish, tables
from sorteio.sources.landing import read_landing, read_table

# BI table -> (landing table, renames applied after cleaning).
SOURCES = {
    "clientes": ("clientes", {}),
    "contratos": ("contratos", {"valor_mensal": "valor"}),
    "premios": ("premios", {"valor": "valor_premio"}),
    "resgates": ("resgates", {"valor": "valor_resgate", "data_resgate": "data_ref"}),
}

# View -> [(view column, BI table column)], in view order.
VIEWS = {
    "dim_calendario": ("dim_calendario", [("date", "dt")] + [(c, c) for c, _ in CALENDAR]),
    "dim_cliente": ("clientes", [("cliente_id", "id"), ("nome", "nome"), ("estado", "estado"), ("idade", "idade"),
                                 ("faixa_etaria", "faixa_etaria"), ("renda_mensal", "renda_mensal"),
                                 ("data_inicio", "data_inicio"), ("cpf_cnpj", "cpf_cnpj")]),
    "fact_contrato": ("contratos", [("contrato_id", "id"), ("cliente_id", "cliente_id"),
                                    ("data_inicio", "data_inicio"), ("valor", "valor"), ("status", "status"),
                                    ("tipo_titulo", "tipo_titulo")]),
    "fact_premio": ("premios", [("contrato_id", "contrato_id"), ("data_premio", "data_premio"),
                                ("valor_premio", "valor_premio")]),
    "fact_resgate": ("resgates", [("contrato_id", "contrato_id"), ("data_resgate", "data_ref"),
                                  ("valor_resgate", "valor_resgate")]),
}


def setup(spark: SparkSession, database: str, calendar: DataFrame | None = None) -> DataFrame:
    """Create the namespace and the five tables if absent; stored rows are kept.

    ``calendar`` seeds ``dim_calendario`` when that table is created here.
    Returns the catalog description of the five tables.
    """
    tables.create_database(spark, database)
    publish.finish_interrupted(spark, database)
    for table, layout in BI.items():
        name = tables.qualified(database, table)
        new = not tables.exists(spark, name)
        tables.create_table(spark, name, layout, REQUIRED[table])
        if new and table == "dim_calendario" and calendar is not None:
            calendar.select(*[c for c, _ in CALENDAR]).write.insertInto(name)
    return tables.describe(spark, database, list(BI))


def prepared(landing: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Landing rows in BI layout: dates and amounts parsed, text untrimmed, renamed."""
    out = {}
    for table, (source, renames) in SOURCES.items():
        df = clean(landing[source], source, trim_text=False).withColumnsRenamed(renames)
        out[table] = tables.conform(df, tables.struct_for(BI[table]))
    return out


def key_failures(rows: dict[str, DataFrame]) -> DataFrame:
    """One row per table and id that is NULL or on more than one row, with its row count."""
    parts = [df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("id").isNull() | (F.col("rows") > 1))
             .select(F.lit(t).alias("table_name"), "id", "rows") for t, df in rows.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_views(spark: SparkSession, database: str, views_database: str) -> DataFrame:
    """Create or replace the five views; returns each view column with its source column."""
    tables.create_database(spark, views_database)
    rows = []
    for view, (table, cols) in VIEWS.items():
        select = ", ".join(f"`{src}` AS `{col}`" for col, src in cols)
        spark.sql(f"CREATE OR REPLACE VIEW {tables.qualified(views_database, view)} AS "
                  f"SELECT {select} FROM {tables.qualified(database, table)}")
        rows += [(view, i, col, src) for i, (col, src) in enumerate(cols, start=1)]
    return spark.createDataFrame(rows, "view_name string, position int, column_name string, source_column string")


def refresh(spark: SparkSession, folder: str, database: str, views_database: str,
            as_of: str = AS_OF) -> DataFrame:
    """Validate, then replace the four tables, extend the calendar and publish the views.

    Returns the key failures; when there are any, nothing is written.
    """
    landing = {s: read_landing(spark, folder, s) for s, _ in SOURCES.values()}
    setup(spark, database)
    rows = prepared(landing)
    failures = key_failures(rows)
    if not failures.isEmpty():
        return failures
    # All four tables are written before any of them changes.
    publish.publish(spark, database, [publish.stage_replacement(df, tables.qualified(database, t)) for t, df in rows.items()])
    extend_calendar(spark, folder, tables.qualified(database, "dim_calendario"), as_of)
    publish_views(spark, database, views_database)
    return failures


def views_database_of(spark: SparkSession, database: str) -> str:
    """The views namespace paired with a BI namespace, stored beside it."""
    views = f"{database}_analytics"
    location = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first()
    where = f" LOCATION '{location.info_value}_analytics'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{views}`{where}")
    return views


def bi_schema_setup(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Set up the BI tables in a namespace whose day dimension is the stored ``calendario``."""
    database = database or fresh_database(spark, "bi")
    calendar = read_table(spark, folder, "calendario")
    setup(spark, database, calendar)
    return setup(spark, database, calendar)


def bi_load(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Full refresh of the BI model (a new namespace seeded with ``calendario`` when not named)."""
    calendar = read_table(spark, folder, "calendario")
    for source, _ in SOURCES.values():
        read_landing(spark, folder, source)  # a missing input fails before anything is written
    database = database or fresh_database(spark, "bi")
    setup(spark, database, calendar)
    return refresh(spark, folder, database, views_database_of(spark, database))


def bi_views_publish(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish the views over a BI model refreshed from the landing tables."""
    database = database or fresh_database(spark, "bi")
    bi_load(spark, folder, database)
    return publish_views(spark, database, views_database_of(spark, database))


BI_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY id "
    f"HAVING id IS NULL OR count(*) > 1" for t in SOURCES)
