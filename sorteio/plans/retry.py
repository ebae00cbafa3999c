"""A second chance for rows that were rejected because their parent had not landed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.operators.clean import clean
from sorteio.operators.lookup import lookup
from sorteio.operators.quality import REFERENCES
from sorteio.operators.report import monthly_contributions
from sorteio.plans import daily, star
from sorteio.plans.star import TARGET, name
from sorteio.schemas import LANDING, ddl
from sorteio.session import fresh_database, fresh_location
from sorteio.sources import publish

POSITION = ["table_name", "arquivo", "linha"]


def open_rejects(spark: SparkSession, state: str) -> DataFrame:
    """Rejected rows of the daily loads that no retry has settled."""
    rejects = spark.read.parquet(f"{state}/rejects")
    settled = daily.read_or_empty(spark, f"{state}/settled", "table_name string, arquivo string, linha bigint")
    return rejects.join(settled, POSITION, "left_anti")


def evaluate_retry(rows: DataFrame, reference: str, stored: DataFrame, parents: DataFrame) -> DataFrame:
    """Outcome of each rejected row when all are taken in input order.

    ``skipped`` if its id is stored by then, otherwise ``loaded`` if its parent is
    stored, else ``rejected``. ``stored`` and ``parents`` hold distinct ids.
    """
    rows = rows.join(stored.select("id", F.lit(True).alias("_stored")), "id", "left")
    rows = lookup(rows, parents.select(F.col("id").alias(reference), F.lit(True).alias("_parent")), reference)
    place = F.struct("arquivo", "linha")
    loads = rows.where("_stored is null and _parent").groupBy("id").agg(F.min(place).alias("_loads"))
    outcome = (F.when(F.col("_stored") | (place > F.col("_loads")), "skipped").when(place == F.col("_loads"), "loaded").otherwise("rejected"))
    return rows.join(loads, "id", "left").withColumn("outcome", outcome).drop("_stored", "_parent", "_loads")


def retry_rejected(spark: SparkSession, database: str, state: str) -> DataFrame:
    """Retry the open rows that lacked their parent: contracts first, then their prizes and redemptions.

    Recovered rows are added to the star tables and the KPI is rebuilt, all at
    once; stored rows never change. Loaded and skipped rows are settled, so a
    second retry loads nothing. Returns one row per retried row.
    """
    star.setup(spark, database)
    waiting = open_rejects(spark, state).where("reason = 'fk_missing'")
    staging, outcomes, changes = fresh_location(spark, "retry"), [], []
    recovered = None
    for entity, (reference, parent) in REFERENCES.items():
        layout = [c for c in LANDING[entity] if c[0] not in ("arquivo", "linha")]
        rows = (waiting.where(F.col("table_name") == entity).dropDuplicates(["arquivo", "linha"])
                .select(F.from_json("raw", ddl(layout)).alias("raw"), "arquivo", "linha").select("raw.*", "arquivo", "linha"))
        parents = star.stored_ids(spark, database, TARGET[parent])
        if parent == "contratos":
            parents = parents.union(recovered.select("id"))
        path = f"{staging}/{entity}"
        evaluate_retry(rows, reference, star.stored_ids(spark, database, TARGET[entity]), parents).write.parquet(path)
        done = spark.read.parquet(path)
        loaded = clean(done.where("outcome = 'loaded'"), entity)
        changes.append(publish.stage_append(loaded, name(database, TARGET[entity])))
        if entity == "contratos":
            recovered = loaded
        outcomes.append(done.select(F.lit(entity).alias("table_name"), F.lit(TARGET[entity]).alias("target_table"), "arquivo", "linha", "id",
                                    F.col(reference).alias("parent_id"), "outcome"))
    contracts = spark.table(name(database, "fact_contrato")).select("data_inicio", "valor_mensal").union(recovered.select("data_inicio", "valor_mensal"))
    changes.append(publish.stage_replacement(monthly_contributions(contracts), name(database, "kpi_contribuicoes_mensais")))
    publish.publish(spark, database, changes)
    found = star.union_all(outcomes)
    found.where("outcome <> 'rejected'").select(*POSITION).write.mode("append").parquet(f"{state}/settled")
    return found.drop("table_name")


def retry_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all landing days to a new warehouse, then retry what they rejected for a missing parent."""
    database, state = fresh_database(spark, "star_daily"), fresh_location(spark, "daily-state")
    daily.apply_days(spark, folder, database, state)
    return retry_rejected(spark, database, state)
