"""Star-schema loads: outcomes against SQL, stored rows, reruns and truncation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sorteio.operators.dedup import rank_rows_per_key
from sorteio.sources import publish


def _landing(spark, folder, customers, contracts):
    """Made-up clean landing rows: customers by id, contracts as (id, customer)."""
    spark.createDataFrame([(i, f"Name {i}", "SP", 30, "26–35", "1000.00", "2024-01-01", None, "clientes_20240102_001.csv", i) for i in customers],
                          "id long, nome string, estado string, idade int, faixa_etaria string, renda_mensal string, data_inicio string, "
                          "cpf_cnpj string, arquivo string, linha long").write.parquet(f"{folder}/clientes.parquet")
    spark.createDataFrame([(i, c, "100.00", "2024-01-01", "ATIVO", "Mensal", "contratos_20240102_001.csv", i) for i, c in contracts],
                          "id long, cliente_id long, valor_mensal string, data_inicio string, status string, tipo_titulo string, "
                          "arquivo string, linha long").write.parquet(f"{folder}/contratos.parquet")
    for entity, date in (("premios", "data_premio"), ("resgates", "data_resgate")):
        spark.createDataFrame([(i, i, "2024-02-01", "10.00", f"{entity}_20240202_001.csv", i) for i, _ in contracts],
                              f"id long, contrato_id long, {date} string, valor string, arquivo string, linha long").write.parquet(f"{folder}/{entity}.parquet")
    return folder


def test_lines_are_shuffled_once(spark):
    # Made-up rows: a line landed twice, a later row of its id, and two lines without an id.
    rows = spark.createDataFrame([(1, "a", 2), (1, "a", 2), (1, "b", 2), (None, "a", 3), (None, "a", 4)], "id long, arquivo string, linha long")
    ranked = rank_rows_per_key(rows)
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = sorted((r.id or 0, r.arquivo, r.linha, r._copies, r._candidate) for r in ranked.collect())
    assert got == [(0, "a", 3, 1, False), (0, "a", 4, 1, False), (1, "a", 2, 2, True), (1, "b", 2, 1, False)]


def test_lines_are_sorted_once(spark):
    rows = spark.range(3).selectExpr("id", "'a' AS arquivo", "id AS linha")
    assert rank_rows_per_key(rows)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
