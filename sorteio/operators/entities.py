"""The cleaned entities most jobs start from: first cleaned row per id.

Callers name the columns they use. The first row of an id is chosen by its
landing position alone, so leaving other columns out changes no row but
keeps them out of the scan and of the shuffle (fields inside the
aggregated struct cannot be pruned after the fact).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sorteio.operators.clean import clean
from sorteio.operators.dedup import ORDER, first_per_key
from sorteio.sources.landing import read_landing


def first_clean(df: DataFrame, entity: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """First row per non-NULL id in input order, cleaned; only ``columns`` (all when empty)."""
    if columns:
        keep = ["id", *[c for c in columns if c not in ("id", *ORDER)], *ORDER]
        df = df.select(*keep)
    return clean(first_per_key(df, "id"), entity)


def customers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return first_clean(read_landing(spark, folder, "clientes"), "clientes", columns)


def contracts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return first_clean(read_landing(spark, folder, "contratos"), "contratos", columns)


def last_clean(df: DataFrame, entity: str, columns: tuple[str, ...]) -> DataFrame:
    """Last row per non-NULL id in input order, cleaned; only ``columns``."""
    last = df.where("id is not null").groupBy("id").agg(F.max(F.struct(*ORDER, *columns)).alias("last")).select("id", "last.*")
    return clean(last, entity)


def current_contracts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Last cleaned row per non-NULL contract id: its state as of the newest landing file."""
    return last_clean(read_landing(spark, folder, "contratos"), "contratos", columns)


def current_customers(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return last_clean(read_landing(spark, folder, "clientes"), "clientes", columns)


def prizes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return first_clean(read_landing(spark, folder, "premios"), "premios", columns)


def redemptions(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return first_clean(read_landing(spark, folder, "resgates"), "resgates", columns)
