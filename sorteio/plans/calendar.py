"""Calendar jobs: the range to cover, the refresh of the stored day dimension, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio import AS_OF
from sorteio.operators import calendar, entities
from sorteio.operators.clean import FIRST_CLEAN_CTES_SQL
from sorteio.schemas import CALENDAR
from sorteio.sources import tables
from sorteio.sources.landing import read_table
from sorteio.session import fresh_database


def _bounds(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return calendar.bounds(entities.contracts(spark, folder, "data_inicio"), entities.prizes(spark, folder, "data_premio"),
                           entities.redemptions(spark, folder, "data_resgate"), as_of)


def calendar_bounds(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return _bounds(spark, folder, as_of)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.gaps(read_table(spark, folder, "calendario"))


def extend_calendar(spark: SparkSession, folder: str, table: str, as_of: str = AS_OF) -> int:
    """Append to ``table`` the days of the range it lacks; stored days are never touched.

    Returns the number of days added. Rerunning adds nothing.
    """
    new_days = calendar.missing_days(spark.table(table), _bounds(spark, folder, as_of))
    before = spark.table(table).count()
    new_days.write.insertInto(table, overwrite=False)
    return spark.table(table).count() - before


def calendar_refresh(spark: SparkSession, folder: str, as_of: str = AS_OF, database: str | None = None) -> DataFrame:
    """Refresh a day dimension stored from ``calendario`` and return its rows.

    The dimension lives in ``database`` (a new namespace when not given);
    when absent there it is created from the stored ``calendario`` table.
    """
    database = database or fresh_database(spark, "calendar")
    tables.create_database(spark, database)
    name = tables.qualified(database, "dim_calendario")
    if not tables.exists(spark, name):
        tables.create_table(spark, name, CALENDAR, ["dt"])
        read_table(spark, folder, "calendario").select(*[c for c, _ in CALENDAR]).write.insertInto(name)
    extend_calendar(spark, folder, name, as_of)
    return spark.table(name)


CALENDAR_BOUNDS_SQL = FIRST_CLEAN_CTES_SQL + """
SELECT coalesce(least((SELECT min(data_inicio) FROM first_contratos), (SELECT min(data_premio) FROM first_premios),
                      (SELECT min(data_resgate) FROM first_resgates)), DATE '2018-01-01') AS start_date,
       CAST(DATE '2024-12-31' + INTERVAL 365 DAY AS DATE) AS end_date"""

CALENDAR_GAPS_SQL = """
SELECT gap_start, gap_end, CAST(datediff('day', gap_start, gap_end) + 1 AS INT) AS days FROM (
  SELECT CAST(dt + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end
  FROM (SELECT dt, lead(dt) OVER (ORDER BY dt) AS nxt FROM (SELECT DISTINCT dt FROM calendario))
  WHERE datediff('day', dt, nxt) > 1)"""

CALENDAR_REFRESH_SQL = FIRST_CLEAN_CTES_SQL + """,
b AS (SELECT coalesce(least((SELECT min(data_inicio) FROM first_contratos), (SELECT min(data_premio) FROM first_premios),
                            (SELECT min(data_resgate) FROM first_resgates)), DATE '2018-01-01') AS s,
             CAST(DATE '2024-12-31' + INTERVAL 365 DAY AS DATE) AS e),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS dt FROM b WHERE s <= e)
SELECT * FROM calendario
UNION ALL
SELECT dt, CAST(year(dt) AS INT), CAST(month(dt) AS INT), CAST(day(dt) AS INT), CAST(quarter(dt) AS INT),
       CAST(weekofyear(dt) AS INT), isodow(dt) >= 6, CAST(date_trunc('month', dt) AS DATE), last_day(dt),
       strftime(dt, '%Y-%m'), strftime(dt, '%b')
FROM d WHERE dt NOT IN (SELECT dt FROM calendario)"""
