"""Rate-series jobs and the estimated-yield enrichment of contracts.

Payloads land in ``serie_payloads``; observations saved by earlier runs are
kept in a series cache: a Parquet folder partitioned by ``series_id``, so a
refresh replaces exactly the partitions of the series it fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.functions import annualize_rate, month_start
from sorteio.operators import entities, series
from sorteio.session import fresh_location
from sorteio.sources.landing import read_table
from sorteio.sources.series import decode_payloads

CACHE_COLUMNS = ["series_id", "data", "valor"]


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payloads; the fetch time (stored without a zone) is read as a session timestamp."""
    return read_table(spark, folder, "serie_payloads").select(
        F.col("series_id").cast("int"), F.col("fetched_at").cast("timestamp"), "payload")


def series_payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_payloads(payloads(spark, folder))


def series_clean(spark: SparkSession, folder: str) -> DataFrame:
    return series.observations(payloads(spark, folder))


def series_date_range(spark: SparkSession, folder: str, start: str | None = "2024-01-01",
                      end: str | None = "2024-06-30") -> DataFrame:
    return series.date_range(series.observations(payloads(spark, folder)), start, end)


def series_latest(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return series.latest(series.observations(payloads(spark, folder)), n)


def series_conflicting_observations(spark: SparkSession, folder: str) -> DataFrame:
    return series.conflicting_observations(series.observations(payloads(spark, folder)))


def series_payload_rejects(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Payloads that yield no observation, with the reason; written to ``quarantine``.

    The quarantine folder receives the rejected payload rows themselves
    (series, fetch time, reason, text), appended per run.
    """
    p = payloads(spark, folder)
    rejects = series.payload_rejects(p)
    target = quarantine or fresh_location(spark, "series-quarantine")
    (rejects.join(p, ["series_id", "fetched_at"], "inner")
     .select("series_id", "fetched_at", "reason", "payload_chars", "payload")
     .write.mode("append").parquet(target))
    return spark.read.parquet(target).select("series_id", "fetched_at", "reason", "payload_chars")


def seed_cache(cache: DataFrame, path: str) -> None:
    """Start a series cache folder from stored observations."""
    cache.select(*CACHE_COLUMNS).write.mode("overwrite").partitionBy("series_id").parquet(path)


def read_cache(spark: SparkSession, path: str | None) -> DataFrame:
    """The cached observations; an absent cache is an empty table."""
    empty = spark.createDataFrame([], "series_id int, data date, valor double")
    if path is None:
        return empty
    try:
        return spark.read.parquet(path).select(F.col("series_id").cast("int"), "data", "valor")
    except Exception as err:  # a cache never written reads as empty
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty
        raise


def refresh(spark: SparkSession, fresh: DataFrame, cache_path: str, staging: str) -> DataFrame:
    """Choose fresh or cached rows per series, then refresh the cache.

    The chosen rows are written to ``staging`` before the cache changes (the
    cache is among the inputs). Only series with fresh rows are written to
    the cache, each replacing its own partition, so an empty fetch never
    erases a series.
    """
    chosen = series.with_fallback(fresh.select(*CACHE_COLUMNS), read_cache(spark, cache_path))
    chosen.write.mode("overwrite").parquet(staging)
    (fresh.select("data", "valor", "series_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("series_id").parquet(cache_path))
    return spark.read.parquet(staging)


def _cache_for_run(spark: SparkSession, folder: str, cache_path: str | None) -> str:
    if cache_path is not None:
        return cache_path
    path = fresh_location(spark, "series-cache")
    seed_cache(read_table(spark, folder, "serie_cache"), path)
    return path


def series_refresh(spark: SparkSession, folder: str, cache_path: str | None = None,
                   quarantine: str | None = None) -> DataFrame:
    """One series run over every landed payload, with per-series cache fallback.

    Without ``cache_path`` the run starts a new cache seeded from the stored
    ``serie_cache`` table. Undecodable payloads go to the quarantine folder.
    """
    p = payloads(spark, folder)
    cache_path = _cache_for_run(spark, folder, cache_path)
    (series.payload_rejects(p).join(p, ["series_id", "fetched_at"], "inner")
     .write.mode("append").parquet(quarantine or fresh_location(spark, "series-quarantine")))
    out = refresh(spark, series.observations(p), cache_path, fresh_location(spark, "series-run"))
    return out.select("series_id", "data", "valor", "source")


def series_cache_fallback(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    """One scheduled run using only each series' latest fetch, else its cache."""
    cache_path = _cache_for_run(spark, folder, cache_path)
    fresh = series.latest_fetch_only(payloads(spark, folder))
    out = refresh(spark, fresh, cache_path, fresh_location(spark, "series-run"))
    return out.select("series_id", "data", "valor", "source")


def cdi_observations(refreshed: DataFrame) -> DataFrame:
    """Series 12 rows of a refresh as ``(data, cdi_aa)``, percent per year."""
    return refreshed.where(F.col("series_id") == series.CDI).select("data", F.col("valor").alias("cdi_aa"))


def ipca_observations(refreshed: DataFrame) -> DataFrame:
    """Series 433 rows of a refresh as ``(data, ipca_am)``, percent per month."""
    return refreshed.where(F.col("series_id") == series.IPCA).select("data", F.col("valor").alias("ipca_am"))


def monthly_cdi_rate(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    refreshed = series_refresh(spark, folder, cache_path)
    return series.monthly_rate(refreshed.where(F.col("series_id") == series.CDI))


def add_yield(contracts: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Add ``rentabilidade_estim`` from the CDI rate of each contract's start month.

    The month's rate (first observation of the month) is broadcast: it has
    one row per calendar month covered by the series, whatever the number of
    contracts. No month carries forward: a month without a rate, or a NULL
    start, gives 0; with no CDI rows at all the yield is NULL throughout.
    """
    cdi = refreshed.where(F.col("series_id") == series.CDI)
    monthly = series.monthly_rate(cdi).select("competencia", "cdi_am")
    present = cdi.agg((F.count(F.lit(1)) > 0).alias("has_series")).withColumn("_k", F.lit(1))
    j = (contracts.withColumn("competencia", month_start("data_inicio"))
         .join(F.broadcast(monthly), "competencia", "left")
         .withColumn("_k", F.lit(1))
         .join(F.broadcast(present), "_k", "left"))
    estim = F.when(F.col("has_series"), annualize_rate(F.col("cdi_am")))
    return j.select(*contracts.columns, estim.cast("double").alias("rentabilidade_estim"))


def enrich_yield(spark: SparkSession, folder: str, cache_path: str | None = None,
                 database: str | None = None) -> DataFrame:
    """Contracts (first cleaned row per id) with their estimated yield.

    The enriched contracts are staged once; with ``database`` (a star
    namespace) they are also inserted into its ``fact_contrato`` (new ids
    only), the yield stored as ``decimal(10,6)`` rounded half away from zero.
    """
    contracts = entities.contracts(spark, folder).select(
        "id", "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo")
    staged_path = fresh_location(spark, "enriched-contracts")
    add_yield(contracts, series_refresh(spark, folder, cache_path)).write.parquet(staged_path)
    enriched = spark.read.parquet(staged_path)
    if database is not None:
        from sorteio.plans import star
        from sorteio.sources import tables
        star.setup(spark, database)
        target = star.name(database, "fact_contrato")
        rows = (enriched.withColumn("rentabilidade_estim",
                                    F.round("rentabilidade_estim", 6).cast("decimal(10,6)"))
                .join(spark.table(target).select("id"), "id", "left_anti"))
        tables.append(rows, target)
    return enriched


def enrich_and_store_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich contracts and store them, with their yield, in a new star namespace."""
    from sorteio.session import fresh_database
    return enrich_yield(spark, folder, database=fresh_database(spark, "star"))


def rate_coverage_gaps(spark: SparkSession, folder: str, cache_path: str | None = None) -> DataFrame:
    """Start months with contracts but no CDI observation (their yield falls back to 0)."""
    c = entities.contracts(spark, folder, "data_inicio", "valor_mensal").where(F.col("data_inicio").isNotNull())
    per_month = (c.groupBy(month_start("data_inicio").alias("competencia"))
                 .agg(F.count(F.lit(1)).alias("contracts"),
                      F.sum("valor_mensal").cast("decimal(22,2)").alias("total_valor")))
    refreshed = series_refresh(spark, folder, cache_path)
    covered = (refreshed.where(F.col("series_id") == series.CDI)
               .select(month_start("data").alias("competencia")).distinct())
    return per_month.join(covered, "competencia", "left_anti")
