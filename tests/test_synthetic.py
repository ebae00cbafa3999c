"""Synthetic data: invariants, reproducibility under repartitioning, empty eligibility."""

from __future__ import annotations

from pyspark.sql import functions as F

from sorteio.operators import synthetic as gen
from sorteio.plans import synthetic
from sorteio.session import fresh_location


def test_generated_files_hold_valid_rows(spark, sf_small):
    out = {r.table_name: r for r in synthetic.generate_synthetic_dataset(spark, sf_small).collect()}
    assert {t: out[t].rows for t in out} == {"clientes": 250, "contratos": 600, "premios": 249, "resgates": 199}
    assert all(r.orphans == 0 and r.out_of_domain == 0 for r in out.values())


def test_same_rows_under_any_partitioning(spark):
    a = gen.contracts(spark, 600, 250, 42, "2024-12-31")
    b = gen.contracts(spark, 600, 250, 42, "2024-12-31").repartition(7)
    assert a.exceptAll(b).count() == 0
    ra = gen.redemptions(spark, 199, a, 42, "2024-12-31")
    rb = gen.redemptions(spark, 199, b.repartition(3), 42, "2024-12-31")
    assert ra.count() == 199 and ra.exceptAll(rb).count() == 0
    shares = {r.status: r["count"] / 600 for r in a.groupBy("status").count().collect()}
    assert abs(shares["ATIVO"] - 0.65) < 0.06 and abs(shares["RESGATADO"] - 0.25) < 0.06


def test_no_redeemed_contracts_gives_no_redemptions(spark):
    none = gen.contracts(spark, 50, 10, 42, "2024-12-31").withColumn("status", F.lit("ATIVO"))
    assert gen.redemptions(spark, 199, none, 42, "2024-12-31").count() == 0


def test_files_are_replaced(spark, sf_small):
    path = fresh_location(spark, "synthetic")
    synthetic.generate(spark, sf_small, path, n_customers=20, n_contracts=30, n_prizes=5, n_redemptions=5)
    out = {r.table_name: r.rows for r in synthetic.generate(spark, sf_small, path, n_customers=10, n_contracts=12,
                                                             n_prizes=3, n_redemptions=2).collect()}
    assert out["clientes"] == 10 and out["contratos"] == 12
