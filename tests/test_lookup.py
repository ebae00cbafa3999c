"""Joins to holders are split across tasks when one holder owns many rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sorteio.operators import dedup, quality, report

# Thresholds lowered so far that a few thousand rows count as a heavy key.
SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def heavy(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 500 + 2).alias("cliente_id"), F.lit("10").cast("decimal(12,2)").alias("valor_mensal"),
        F.lit(None).cast("date").alias("data_inicio"), F.lit("ATIVO").alias("status"), F.lit(None).cast("string").alias("tipo_titulo"),
        F.lit("contratos_20240102_000.csv").alias("arquivo"), F.col("id").alias("linha"))
    holders = spark.range(400).select("id", F.lit("Ana").alias("nome"), F.lit("SP").alias("estado"), F.lit(30).alias("idade"), F.lit(None).cast("string").alias("faixa_etaria"),
                                      F.lit(None).cast("decimal(12,2)").alias("renda_mensal"), F.lit("clientes_20240103_000.csv").alias("arquivo"), F.col("id").alias("linha"))
    yield rows, holders
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> tuple[list, str]:
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString()


def test_wide_extract(heavy):
    contracts, holders = heavy
    rows, plan = _final_plan(report.contract_customer_wide(dedup.first_per_key(contracts), dedup.first_per_key(holders)))
    assert "skew=true" in plan
    assert len(rows) == 20_000 and all((r.nome is not None) == (r.cliente_id < 400) for r in rows)


def test_reference_checks(heavy):
    contracts, holders = heavy
    facts = contracts.limit(0).select("id", F.col("cliente_id").alias("contrato_id"), "arquivo", "linha")
    landing = {"clientes": holders, "contratos": contracts, "premios": facts, "resgates": facts}
    missing, plan = _final_plan(quality.foreign_key_violations(landing))
    assert "skew=true" in plan and len(missing) == sum(1 for i in range(20_000) if i % 3 and i % 500 + 2 >= 400)
    late, plan = _final_plan(quality.late_parent_arrivals(landing))
    assert "skew=true" in plan and len(late) == 20_000 - len(missing)
