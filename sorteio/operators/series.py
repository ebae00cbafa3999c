"""Rate series: cleaning, windows, previews, revisions, cache fallback and monthly rates.

Series ids: 12 is the CDI interbank rate (percent per year, daily); 433 is
IPCA inflation (percent per month). Observation order is never assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import annual_to_monthly_rate, month_start, parse_day_first_date, parse_double
from sorteio.sources.series import decode_payloads, reject_reason

CDI = 12
IPCA = 433


def clean_series(decoded: DataFrame) -> DataFrame:
    """Dated numeric observations; elements whose date or value fails to parse are dropped."""
    return (decoded.select("series_id", "fetched_at", "position",
                           parse_day_first_date(F.col("data")).alias("data"),
                           parse_double(F.col("valor")).alias("valor"))
            .where(F.col("data").isNotNull() & F.col("valor").isNotNull()))


def observations(payloads: DataFrame) -> DataFrame:
    """Decoded and cleaned observations of every payload; repeated dates stay."""
    return clean_series(decode_payloads(payloads))


def date_range(obs: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Observations with ``start <= data <= end``; a bound left out is open."""
    out = obs
    if start is not None:
        out = out.where(F.col("data") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("data") <= F.to_date(F.lit(end)))
    return out


def latest(obs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest dates of each series with the value of the latest fetch.

    Observations are first reduced to one row per series and date (combined
    map-side); the ranking window then runs per series over distinct dates.
    """
    per_date = (obs.groupBy("series_id", "data")
                .agg(F.max_by("valor", F.struct("fetched_at", "position")).alias("valor")))
    w = Window.partitionBy("series_id").orderBy(F.desc("data"))
    return (per_date.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("series_id", "rank", "data", "valor"))


def conflicting_observations(obs: DataFrame) -> DataFrame:
    """Series dates carrying more than one distinct value."""
    return (obs.groupBy("series_id", "data")
            .agg(F.count_distinct("valor").alias("n_values"), F.min("valor").alias("min_valor"),
                 F.max("valor").alias("max_valor"), F.min("fetched_at").alias("first_fetched_at"))
            .where(F.col("n_values") > 1))


def with_fallback(fresh: DataFrame, cache: DataFrame) -> DataFrame:
    """Fresh rows per series; a series without fresh rows takes its cached rows.

    The decision is made per series. ``fresh`` and ``cache`` carry
    ``series_id, data, valor``; ``source`` tells where each row came from.
    """
    fresh_ids = fresh.select("series_id").distinct()
    cached = cache.join(fresh_ids, "series_id", "left_anti")
    return (fresh.select("series_id", "data", "valor", F.lit("fresh").alias("source"))
            .unionByName(cached.select("series_id", "data", "valor", F.lit("cache").alias("source"))))


def latest_fetch_only(payloads: DataFrame) -> DataFrame:
    """Clean observations of each series' latest payload (greatest ``fetched_at``).

    The latest fetch time per series is a small aggregate (one row per
    series) joined back on ``(series_id, fetched_at)``.
    """
    newest = payloads.groupBy("series_id").agg(F.max("fetched_at").alias("fetched_at"))
    return observations(payloads.join(newest, ["series_id", "fetched_at"], "left_semi"))


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that give no clean observation, with the first reason that applies."""
    reason = reject_reason(F.col("payload"))
    tagged = payloads.select("series_id", "fetched_at", "payload", reason.alias("reason"),
                             F.length("payload").cast("int").alias("payload_chars"))
    usable = observations(payloads).select("series_id", "fetched_at").distinct()
    decodable = tagged.where(F.col("reason").isNull()).join(usable, ["series_id", "fetched_at"], "left_anti")
    return (tagged.where(F.col("reason").isNotNull())
            .unionByName(decodable.withColumn("reason", F.lit("no_valid_rows")))
            .select("series_id", "fetched_at", "reason", "payload_chars"))


def monthly_rate(cdi: DataFrame) -> DataFrame:
    """One rate per calendar month: the earliest observation, the lowest value on a tie.

    ``cdi`` carries ``data`` and ``valor`` (percent per year); adds the
    monthly fraction ``cdi_am``. Months without observations are absent.
    """
    first = (cdi.groupBy(month_start("data").alias("competencia"))
             .agg(F.min(F.struct("data", "valor")).alias("f")))
    return first.select("competencia", F.col("f.data").alias("data"), F.col("f.valor").alias("cdi_aa"),
                        annual_to_monthly_rate(F.col("f.valor")).alias("cdi_am"))
