"""Day-by-day application: equality with one-day-at-a-time runs and with restarts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sorteio.functions import landing_day
from sorteio.plans import daily, reporting
from sorteio.session import fresh_location, fresh_name
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def few_days(spark, sf_small, tmp_path_factory):
    """The first six landing days of the smallest set, as their own landing folder."""
    folder = str(tmp_path_factory.mktemp("few-days"))
    days = sorted({r[0] for r in spark.read.parquet(f"{sf_small}/contratos.parquet")
                   .select(landing_day("arquivo")).distinct().collect()})[:6]
    for t in ("clientes", "contratos", "premios", "resgates"):
        (spark.read.parquet(f"{sf_small}/{t}.parquet").where(landing_day("arquivo") <= F.lit(days[-1]))
         .write.parquet(f"{folder}/{t}.parquet"))
    return folder


def _counts(df):
    return {(r.target_table, r.outcome): r.row_count for r in df.collect()}


def test_restart_after_staged_batch(spark, few_days):
    db, state = fresh_name("test_daily"), fresh_location(spark, "test-daily")
    daily.apply_days(spark, few_days, db, state, max_days=3)
    # A stop after staging the next batch but before its commit.
    landing = {e: daily.read_landing(spark, few_days, e) for e in daily.ENTITY_ORDER}
    pending = [d for d in daily.landing_days(list(landing.values())) if d not in daily.applied_days(spark, state)][:4]
    daily._stage_batch(spark, landing, db, pending, f"{state}/batches/{pending[0]}_{pending[-1]}")
    out = daily.apply_days(spark, few_days, db, state)
    assert _counts(out) == _counts(daily.warehouse_daily_batches(spark, few_days))


def test_incremental_kpi_matches_full_rebuild(spark, few_days):
    state = fresh_location(spark, "test-kpi")
    daily.update_kpi(spark, few_days, state, max_days=2)
    daily.update_kpi(spark, few_days, state, max_days=5)
    out = daily.update_kpi(spark, few_days, state)
    assert_same_rows(out, few_days, reporting.MONTHLY_CONTRIBUTIONS_SQL)


def test_incremental_kpi_whole_set(spark, sf_small):
    out = daily.monthly_contributions_incremental(spark, sf_small)
    assert_same_rows(out, sf_small, reporting.MONTHLY_CONTRIBUTIONS_SQL)


def _landing(spark, folder, files):
    """Made-up rows: two customers on the first day, and a contract in each of ``files`` (day, number, id)."""
    spark.createDataFrame([(i, "Name", "SP", 30, "26–35", "1000.00", "2024-01-01", None, "clientes_20240101_001.csv", i) for i in (1, 2)],
                          "id long, nome string, estado string, idade int, faixa_etaria string, renda_mensal string, data_inicio string, "
                          "cpf_cnpj string, arquivo string, linha long").write.parquet(f"{folder}/clientes.parquet")
    spark.createDataFrame([(i, 1, "100.00", "2024-01-01", "ATIVO", "Mensal", f"contratos_2024010{d}_00{n}.csv", 2) for d, n, i in files],
                          "id long, cliente_id long, valor_mensal string, data_inicio string, status string, tipo_titulo string, "
                          "arquivo string, linha long").write.parquet(f"{folder}/contratos.parquet")
    for entity, date in (("premios", "data_premio"), ("resgates", "data_resgate")):
        spark.createDataFrame([], f"id long, contrato_id long, {date} string, valor string, arquivo string, linha long").write.parquet(f"{folder}/{entity}.parquet")
    return folder


def test_rejects_of_a_day_lie_in_one_file(spark, sf_small, tmp_path):
    db = fresh_name("test_daily_files")
    daily.apply_days(spark, sf_small, db, str(tmp_path))
    files = [r.f for r in spark.read.parquet(f"{tmp_path}/rejects").select(F.input_file_name().alias("f")).distinct().collect()]
    folders = [f.rsplit("/", 1)[0] for f in files]
    assert len(folders) > 1 and len(folders) == len(set(folders))


def test_only_rejected_lines_carry_their_raw_text(spark, few_days, tmp_path):
    daily.apply_days(spark, few_days, fresh_name("test_daily_raw"), str(tmp_path))
    lines = spark.read.parquet(f"{tmp_path}/batches/*/contratos")
    assert lines.where("(_raw is null) <> (outcome <> 'rejected')").isEmpty()


def test_lines_are_shuffled_and_sorted_once_for_all_days(spark):
    # Made-up row: one prize whose contract never lands.
    prizes = spark.range(1).selectExpr("id", "7L AS contrato_id", "'2024-01-02' AS data_premio", "'5' AS valor",
                                       "concat('premios_20240103_00', id, '.csv') AS arquivo", "id + 2 AS linha")
    late = spark.range(7, 8).selectExpr("id", "CAST(NULL AS DATE) AS avail")
    lines = daily.evaluate_days(prizes, "premios", spark.range(0), late)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)
    assert [(r.outcome, r.reason, str(r.day)) for r in lines.collect()] == [("rejected", "fk_missing", "2024-01-03")]
