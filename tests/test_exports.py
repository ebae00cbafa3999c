"""Exports: conform by name, CSV and JDBC round trips, insert-if-absent merge."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from sorteio.operators import merge
from sorteio.session import fresh_name
from sorteio.sources import tables


def _same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_insert_if_absent_never_updates(spark):
    db = fresh_name("test_merge")
    tables.create_database(spark, db)
    name = tables.qualified(db, "t")
    spark.sql(f"CREATE TABLE {name} (id bigint, status string, arquivo string, linha bigint) USING parquet")
    # Made-up stored row and batch for the test.
    spark.sql(f"INSERT INTO {name} VALUES (1, 'ATIVO', 'a_20240101_000.csv', 2)")
    batch = spark.createDataFrame(
        [(1, "RESGATADO", "b_20240801_000.csv", 2), (2, "ATIVO", "b_20240801_000.csv", 3),
         (2, "CANCELADO", "b_20240802_000.csv", 2), (None, "ATIVO", "b_20240801_000.csv", 4)],
        "id bigint, status string, arquivo string, linha bigint")
    assert merge.insert_if_absent(batch, name) == 1
    assert merge.insert_if_absent(batch, name) == 0
    assert merge.insert_if_absent(batch.where("false"), name) == 0
    got = sorted((r.id, r.status) for r in spark.table(name).collect())
    assert got == [(1, "ATIVO"), (2, "ATIVO")]
