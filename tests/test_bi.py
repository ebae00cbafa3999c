"""BI model: setup, validation before writes, a successful refresh and the views."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from sorteio.plans import bi
from sorteio.session import fresh_name
from sorteio.sources import tables
from tests.compare import assert_same_rows


def test_setup_catalog_and_rerun(spark, sf_small):
    db = fresh_name("test_bi")
    first = bi.bi_schema_setup(spark, sf_small, db).collect()
    assert first == bi.bi_schema_setup(spark, sf_small, db).collect()
    cols = {(r.table_name, r.column_name): (r.data_type, r.nullable) for r in first}
    assert cols[("clientes", "id")] == ("bigint", False)
    assert cols[("resgates", "data_ref")] == ("date", True)
    assert cols[("dim_calendario", "dt")] == ("date", False)
    assert spark.table(tables.qualified(db, "dim_calendario")).count() == \
        spark.read.parquet(f"{sf_small}/calendario.parquet").count()


def test_failed_validation_writes_nothing(spark, sf_small):
    db = fresh_name("test_bi")
    out = bi.bi_load(spark, sf_small, db)
    assert_same_rows(out, sf_small, bi.BI_LOAD_SQL)
    assert out.count() > 0
    for t in ("clientes", "contratos", "premios", "resgates"):
        assert spark.table(tables.qualified(db, t)).count() == 0
    stored = spark.read.parquet(f"{sf_small}/calendario.parquet").count()
    assert spark.table(tables.qualified(db, "dim_calendario")).count() == stored


def test_refresh_of_clean_input_writes_tables_and_views(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    # Landing rows reduced to one row per id so that validation passes.
    for t in ("clientes", "contratos", "premios", "resgates"):
        df = spark.read.parquet(f"{sf_small}/{t}.parquet").where(F.col("id").isNotNull())
        df.dropDuplicates(["id"]).write.parquet(f"{folder}/{t}.parquet")
    spark.read.parquet(f"{sf_small}/calendario.parquet").write.parquet(f"{folder}/calendario.parquet")
    db = fresh_name("test_bi")
    out = bi.bi_load(spark, folder, db)
    assert out.count() == 0
    n = spark.read.parquet(f"{folder}/contratos.parquet").count()
    assert spark.table(tables.qualified(db, "contratos")).count() == n
    view = spark.table(tables.qualified(f"{db}_analytics", "fact_contrato"))
    assert view.columns == ["contrato_id", "cliente_id", "data_inicio", "valor", "status", "tipo_titulo"]
    assert view.count() == n
    cal = spark.table(tables.qualified(db, "dim_calendario"))
    assert cal.agg(F.max("dt")).first()[0] == datetime.date(2025, 12, 31)
    # Text stays as received in this model.
    raw_status = spark.read.parquet(f"{folder}/contratos.parquet").where(F.col("status").rlike("^ |\t$")).count()
    stored_status = spark.table(tables.qualified(db, "contratos")).where(F.col("status").rlike("^ |\t$")).count()
    assert raw_status == stored_status
    desc = bi.publish_views(spark, db, f"{db}_analytics").collect()
    assert [r.column_name for r in desc if r.view_name == "dim_calendario"][:2] == ["date", "dt"]
