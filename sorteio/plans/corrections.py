"""Correct a loaded warehouse after landing files arrived late or were withdrawn.

The star tables keep a list of the files they were loaded from. A correction finds
the files whose standing has changed, and evaluates anew only the ids that occur in
them and the rows whose parent came or went. Afterwards the tables hold what a
quarantine load of all valid files into empty tables would store. New files are late
files too, so corrections take the place of further loads, which would bring the rows
of withdrawn files back.

Stored tables are Parquet, so a table that loses or changes rows is copied with
those rows exchanged; one that only gains rows is appended to. All tables, the
rejects, the KPI and the list of files become visible together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.operators.quality import REFERENCES
from sorteio.operators.report import monthly_contributions
from sorteio.plans import star
from sorteio.plans.star import ENTITY_ORDER, REJECTS, TARGET, name
from sorteio.session import fresh_location
from sorteio.sources import publish, tables

FILES = "arquivos_carregados"
FILE_LAYOUT = [("table_name", "string"), ("arquivo", "string"), ("retirado", "boolean")]
_LATER_COMPUTED = ["rentabilidade_estim"]


def _stage(df: DataFrame, where: str) -> DataFrame:
    df.write.parquet(where)
    return df.sparkSession.read.parquet(where)


def _files(landing: dict[str, DataFrame], withdrawn: Column) -> DataFrame:
    listed = star.union_all([df.select(F.lit(e).alias("table_name"), "arquivo").distinct() for e, df in landing.items()])
    return listed.withColumn("retirado", F.coalesce(withdrawn, F.lit(False)))


def record_files(spark: SparkSession, landing: dict[str, DataFrame], database: str) -> None:
    """Note the files of ``landing`` as those that the star tables were loaded from."""
    tables.create_table(spark, name(database, FILES), FILE_LAYOUT, [])
    publish.publish(spark, database, [publish.stage_replacement(_files(landing, F.lit(False)), name(database, FILES))])


def _changed_files(spark: SparkSession, landing: dict[str, DataFrame], database: str, withdrawn: Column, staging: str) -> DataFrame:
    """Every file with ``retirado`` as it is now and whether that differs from what was applied (``changed``)."""
    applied = spark.table(name(database, FILES)).withColumnRenamed("retirado", "before")
    both = _files(landing, withdrawn).join(applied, ["table_name", "arquivo"], "full")
    # A file not seen before is as if withdrawn until now.
    files = _stage(both.withColumn("changed", F.col("retirado") != F.coalesce("before", F.lit(True))), f"{staging}/files")
    gone = files.where("retirado is null and not before").first()
    if gone:
        raise ValueError(f"{gone.arquivo} was applied and is missing from the landing files; withdraw it before it is removed")
    return files


def _differences(stored: DataFrame, loaded: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``ids`` that differ between both: ``id, change, row``, the last as it is to be stored."""
    layout = [f for f in stored.schema.fields if f.name not in _LATER_COMPUTED]
    before = stored.join(ids, "id", "left_semi").select("id", F.struct(*[f.name for f in layout]).alias("before"))
    now = tables.conform(loaded, stored.schema).select("id", F.struct(*[f.name for f in layout]).alias("row"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return before.join(now, "id", "full").where(~F.col("before").eqNullSafe(F.col("row"))).select("id", change.alias("change"), "row")


def correct(spark: SparkSession, landing: dict[str, DataFrame], database: str, withdrawn: Column | None = None) -> DataFrame:
    """Bring the star tables in line with the valid landing files and return what changed.

    ``landing`` holds the rows of all files by landing table, those of withdrawn files
    included; ``withdrawn`` is a condition on ``arquivo``. One row per star table and
    id whose stored values changed: ``target_table, id, change`` (added, removed or
    changed). A repeated correction changes nothing. The estimated yield of new and
    changed contracts is empty until it is computed again.
    """
    withdrawn = F.coalesce(withdrawn, F.lit(False)) if withdrawn is not None else F.lit(False)
    star.setup(spark, database)
    tables.create_table(spark, name(database, FILES), FILE_LAYOUT, [])
    staging = fresh_location(spark, "corrections")
    files = _changed_files(spark, landing, database, withdrawn, staging)
    changed = {e: files.where((F.col("table_name") == e) & F.col("changed")).select("arquivo") for e in ENTITY_ORDER}

    differences: dict[str, DataFrame] = {}
    rejects, changes = [], []
    stored_rejects = spark.table(name(database, REJECTS))
    for entity in ENTITY_ORDER:
        stored = spark.table(name(database, TARGET[entity]))
        # The condition was settled for each file above; rows only look up their file.
        left_out = files.where((F.col("table_name") == entity) & F.col("retirado")).select("arquivo")
        valid = landing[entity].join(F.broadcast(left_out), "arquivo", "left_anti").select(*landing[entity].columns)
        ids = landing[entity].join(changed[entity], "arquivo", "left_semi").select("id")
        missing = None
        if entity in REFERENCES:
            ref, parent = REFERENCES[entity]
            moved = differences[parent].where("change != 'changed'")
            ids = ids.union(valid.join(moved.select(F.col("id").alias(ref)), ref, "left_semi").select("id"))
            parents = (star.stored_ids(spark, database, TARGET[parent]).join(moved, "id", "left_anti")
                       .union(moved.where("change = 'added'").select("id")))
        ids = _stage(ids.where("id is not null").distinct(), f"{staging}/{entity}-ids")
        without_id = valid.where("id is null").join(changed[entity], "arquivo", "left_semi").select(*valid.columns)
        again = valid.join(ids, "id", "left_semi").select(*valid.columns).union(without_id)
        if entity in REFERENCES:
            missing = _stage(star.missing_parents(again, entity, parents), f"{staging}/{entity}-missing")
        lines = _stage(star.evaluate(again, entity, ids.limit(0), missing), f"{staging}/{entity}")
        differences[entity] = _stage(_differences(stored, star.loaded_rows(lines), ids), f"{staging}/{entity}-changes")

        kept = stored_rejects.where(F.col("table_name") == entity).join(ids, "id", "left_anti").withColumn("_no_id", F.col("id").isNull())
        kept = kept.join(changed[entity].withColumn("_no_id", F.lit(True)), ["arquivo", "_no_id"], "left_anti")
        rejects += [kept.select(*stored_rejects.columns), star.reject_rows(lines, entity).select(*stored_rejects.columns)]

        kinds = {r.change for r in differences[entity].select("change").distinct().collect()}
        new = differences[entity].where("row is not null").select("row.*")
        if kinds == {"added"}:
            changes.append(publish.stage_append(new, name(database, TARGET[entity])))
        elif kinds:
            left = stored.join(differences[entity], "id", "left_anti")
            changes.append(publish.stage_replacement(left.unionByName(new, allowMissingColumns=True), name(database, TARGET[entity])))
        if kinds and entity == "contratos":
            contracts = changes[-1].rows(spark)
            if changes[-1].target:
                contracts = contracts.unionByName(stored)
            changes.append(publish.stage_replacement(monthly_contributions(contracts), name(database, "kpi_contribuicoes_mensais")))
    if not files.where("changed").isEmpty():
        changes += [publish.stage_replacement(star.union_all(rejects), name(database, REJECTS)),
                    publish.stage_replacement(files.where("retirado is not null"), name(database, FILES))]
        publish.publish(spark, database, changes)
    return star.union_all([df.select(F.lit(TARGET[e]).alias("target_table"), "id", "change") for e, df in differences.items()])
