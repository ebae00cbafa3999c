"""Day dimension: range, generated days, refresh and gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import calendar_attributes
from sorteio.schemas import CALENDAR

DEFAULT_START = "2018-01-01"
HORIZON_DAYS = 365


def bounds(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame, as_of: str) -> DataFrame:
    """One row: earliest fact date (or 2018-01-01) and ``as_of`` plus 365 days.

    Three global minimums, each combined map-side.
    """
    dates = (contracts.select(F.col("data_inicio").alias("d"))
             .unionByName(prizes.select(F.col("data_premio").alias("d")))
             .unionByName(redemptions.select(F.col("data_resgate").alias("d"))))
    return dates.agg(F.coalesce(F.min("d"), F.to_date(F.lit(DEFAULT_START))).alias("start_date"),
                     F.date_add(F.to_date(F.lit(as_of)), HORIZON_DAYS).alias("end_date"))


def days(range_row: DataFrame) -> DataFrame:
    """One row per day from ``start_date`` to ``end_date`` inclusive; none if start > end.

    The range is calendar days, so the exploded sequence is bounded by the
    span of dates, not by the data volume.
    """
    seq = F.when(F.col("start_date") <= F.col("end_date"), F.sequence("start_date", "end_date"))
    return range_row.select(F.explode(seq).alias("dt"))


def with_attributes(day_rows: DataFrame) -> DataFrame:
    attrs = calendar_attributes("dt")
    return day_rows.select("dt", *[attrs[c].alias(c) for c, _ in CALENDAR if c != "dt"])


def missing_days(stored: DataFrame, range_row: DataFrame) -> DataFrame:
    """Days of the range that the stored calendar lacks, with their attributes."""
    return with_attributes(days(range_row).join(stored.select("dt"), "dt", "left_anti"))


def gaps(stored: DataFrame) -> DataFrame:
    """Maximal runs of days missing between the first and last stored day.

    The calendar holds one row per day, so the ordered window over its
    distinct days is bounded by the span of dates.
    """
    d = stored.select("dt").distinct()
    w = Window.orderBy("dt")
    nxt = d.select("dt", F.lead("dt").over(w).alias("next_dt"))
    return (nxt.where(F.datediff("next_dt", "dt") > 1)
            .select(F.date_add("dt", 1).alias("gap_start"), F.date_sub("next_dt", 1).alias("gap_end"),
                    (F.datediff("next_dt", "dt") - 1).cast("int").alias("days")))
