"""From raw landing data to the dashboard: star load, BI model of the accepted rows, monthly overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio import AS_OF
from sorteio.operators import calendar
from sorteio.plans import bi, star, warehouse
from sorteio.session import fresh_database
from sorteio.sources import publish, tables
from sorteio.sources.landing import read_table

# View -> date column, amount column, and the names of its count and sum in the overview.
EVENTS = {"fact_contrato": ("data_inicio", "valor", "contratos", "valor"), "fact_premio": ("data_premio", "valor_premio", "premios", "valor_premio"),
          "fact_resgate": ("data_resgate", "valor_resgate", "resgates", "valor_resgate")}


def fill_from_star(spark: SparkSession, star_database: str, database: str, as_of: str = AS_OF) -> None:
    """Replace the rows of the BI tables by those of the star tables and extend the day dimension.

    Columns that the star model lacks are NULL. Everything is written beside the old
    rows first, which stay readable if the run fails.
    """
    stored = {e: spark.table(star.name(star_database, t)) for e, t in star.TARGET.items()}
    days = tables.qualified(database, "dim_calendario")
    span = calendar.bounds(stored["contratos"], stored["premios"], stored["resgates"], as_of)
    changes = [publish.stage_replacement(stored[source].withColumnsRenamed(renames), tables.qualified(database, t))
               for t, (source, renames) in bi.SOURCES.items()]
    publish.publish(spark, database, [*changes, publish.stage_append(calendar.missing_days(spark.table(days), span), days)])


def monthly_overview(spark: SparkSession, views_database: str) -> DataFrame:
    """Contracts begun, prizes and redemptions per calendar month, read through the published views.

    Each event counts by its own date. Events are summed per day before they meet the
    calendar, so the joins carry one row per day.
    """
    days = spark.table(tables.qualified(views_database, "dim_calendario")).select("ano_mes", F.col("dt"))
    sums = []
    for view, (date, amount, count, total) in EVENTS.items():
        per_day = (spark.table(tables.qualified(views_database, view)).where(F.col(date).isNotNull()).groupBy(F.col(date).alias("dt"))
                   .agg(F.count(F.lit(1)).alias(count), F.sum(amount).alias(f"sum_{total}")))
        days = days.join(per_day, "dt", "left")
        sums += [F.coalesce(F.sum(count), F.lit(0)).alias(count), F.sum(f"sum_{total}").cast("decimal(22,2)").alias(total)]
    return days.groupBy("ano_mes").agg(*sums)


def dashboard_refresh(spark: SparkSession, folder: str, star_database: str | None = None, database: str | None = None) -> DataFrame:
    """Load the warehouse, fill the BI model from it, publish the views and return the monthly overview.

    Namespaces are new when not named. Rejected rows stay in the star's reject table
    and count nowhere; a rerun over the same files gives the same rows.
    """
    star_database, database = star_database or fresh_database(spark, "star"), database or fresh_database(spark, "bi")
    warehouse.load_with_quarantine(spark, folder, star_database)
    bi.setup(spark, database, read_table(spark, folder, "calendario"))
    fill_from_star(spark, star_database, database)
    views = bi.views_database_of(spark, database)
    bi.publish_views(spark, database, views)
    return monthly_overview(spark, views)


DASHBOARD_REFRESH_SQL = f"""WITH stored AS ({warehouse.STORED_ROWS_SQL}),
facts AS (SELECT * FROM stored WHERE target_table <> 'dim_cliente'),
span AS (SELECT CAST(unnest(generate_series(coalesce((SELECT min(data) FROM facts), DATE '2018-01-01'), DATE '{AS_OF}' + INTERVAL 365 DAY, INTERVAL 1 DAY)) AS DATE) AS dt),
days AS (SELECT dt, ano_mes FROM calendario UNION ALL SELECT dt, strftime(dt, '%Y-%m') FROM span WHERE dt NOT IN (SELECT dt FROM calendario))
SELECT ano_mes, """ + ", ".join(
    f"count(*) FILTER (WHERE target_table = '{t}') AS {count}, CAST(sum(valor) FILTER (WHERE target_table = '{t}') AS DECIMAL(22,2)) AS {total}"
    for t, (_, _, count, total) in EVENTS.items()) + """
FROM days LEFT JOIN facts ON data = dt GROUP BY 1"""
