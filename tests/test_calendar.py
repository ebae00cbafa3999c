"""Calendar jobs: SQL restatements, attribute edge cases and rerun behaviour."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sorteio.operators import calendar
from sorteio.plans import calendar as calendar_jobs
from sorteio.session import fresh_name
from tests.compare import assert_same_rows


def test_bounds_matches_sql(spark, sf_small):
    assert_same_rows(calendar_jobs.calendar_bounds(spark, sf_small), sf_small, calendar_jobs.CALENDAR_BOUNDS_SQL)


def test_gaps_matches_sql(spark, odd_dir):
    assert_same_rows(calendar_jobs.calendar_gaps(spark, odd_dir), odd_dir, calendar_jobs.CALENDAR_GAPS_SQL)


def test_refresh_matches_sql_and_rerun_adds_nothing(spark, sf_small):
    db = fresh_name("test_cal")
    out = calendar_jobs.calendar_refresh(spark, sf_small, database=db)
    assert_same_rows(out, sf_small, calendar_jobs.CALENDAR_REFRESH_SQL)
    n = out.count()
    again = calendar_jobs.calendar_refresh(spark, sf_small, database=db)
    assert again.count() == n
    assert calendar.gaps(again).count() == 0


def test_attributes_edge_days(spark):
    days = spark.createDataFrame([(datetime.date(2024, 12, 30),), (datetime.date(2024, 2, 1),),
                                  (datetime.date(2023, 12, 31),)], "dt date")
    rows = {r.dt: r for r in calendar.with_attributes(days).collect()}
    r = rows[datetime.date(2024, 12, 30)]
    assert (r.semana_ano, r.ano, r.eh_fim_de_semana) == (1, 2024, False)
    assert rows[datetime.date(2024, 2, 1)].ultimo_dia_mes == datetime.date(2024, 2, 29)
    assert rows[datetime.date(2024, 2, 1)].mes_abrev == "Feb"
    assert rows[datetime.date(2023, 12, 31)].eh_fim_de_semana is True


def test_empty_facts_and_inverted_range(spark):
    empty = spark.createDataFrame([], "data_inicio date, data_premio date, data_resgate date")
    b = calendar.bounds(empty.select("data_inicio"), empty.select("data_premio"), empty.select("data_resgate"),
                        "2024-06-30").collect()[0]
    assert b.start_date == datetime.date(2018, 1, 1)
    assert b.end_date == datetime.date(2025, 6, 30)
    inverted = spark.createDataFrame([(datetime.date(2025, 1, 2), datetime.date(2025, 1, 1))],
                                     "start_date date, end_date date")
    assert calendar.days(inverted).count() == 0
    span = spark.createDataFrame([(datetime.date(2023, 12, 31), datetime.date(2025, 6, 30))],
                                 "start_date date, end_date date")
    assert calendar.days(span).count() == 548
