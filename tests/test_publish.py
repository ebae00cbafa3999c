"""Table changes that become visible together, with failures before and during the switch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sorteio.session import fresh_database
from sorteio.sources import publish, tables

LAYOUT = [("id", "bigint"), ("nome", "string")]


@pytest.fixture
def database(spark):
    db = fresh_database(spark, "publish")
    for t in ("a", "b", "c"):
        tables.create_table(spark, tables.qualified(db, t), LAYOUT, ["id"])
        spark.sql(f"INSERT INTO {tables.qualified(db, t)} VALUES (1, 'old')")
    return db


def _ids(spark, db):
    return {t: sorted(r.id for r in spark.table(tables.qualified(db, t)).collect()) for t in ("a", "b", "c")}


def _changes(spark, db, ids=(2, 3)):
    new = spark.createDataFrame([(i,) for i in ids], "id long")
    return [publish.stage_append(new, tables.qualified(db, "a")), publish.stage_replacement(new, tables.qualified(db, "b")),
            publish.stage_append(new.limit(0), tables.qualified(db, "c"))]


def test_append_and_replace(spark, database):
    changes = _changes(spark, database)
    assert _ids(spark, database) == {"a": [1], "b": [1], "c": [1]}
    publish.publish(spark, database, changes)
    assert _ids(spark, database) == {"a": [1, 2, 3], "b": [2, 3], "c": [1]}
    assert publish.finish_interrupted(spark, database) == 0
    publish.publish(spark, database, _changes(spark, database, [4]))
    assert _ids(spark, database) == {"a": [1, 2, 3, 4], "b": [4], "c": [1]}
    spark.sql(f"INSERT INTO {tables.qualified(database, 'b')} VALUES (5, 'x')")
    assert _ids(spark, database)["b"] == [4, 5]


def test_failure_while_writing_the_second_table_leaves_all_rows(spark, database):
    new = spark.createDataFrame([(2,)], "id long")
    broken = new.select(F.raise_error(F.lit("made-up failure")).cast("bigint").alias("id"))
    publish.stage_replacement(new, tables.qualified(database, "a"))
    with pytest.raises(Exception, match="made-up failure"):
        publish.stage_replacement(broken, tables.qualified(database, "b"))
    assert _ids(spark, database) == {"a": [1], "b": [1], "c": [1]}
    assert publish.finish_interrupted(spark, database) == 0


def test_half_made_switch_is_completed(spark, database, monkeypatch):
    changes = _changes(spark, database)
    refresh = spark.catalog.refreshTable

    def stop_after_first(name):
        refresh(name)
        raise KeyboardInterrupt

    monkeypatch.setattr(type(spark.catalog), "refreshTable", lambda self, name: stop_after_first(name))
    with pytest.raises(KeyboardInterrupt):
        publish.publish(spark, database, changes)
    monkeypatch.undo()
    assert _ids(spark, database) == {"a": [1, 2, 3], "b": [1], "c": [1]}
    assert publish.finish_interrupted(spark, database) == 1
    assert _ids(spark, database) == {"a": [1, 2, 3], "b": [2, 3], "c": [1]}
