"""Catalog tables: create from the layout registry, describe, replace, append, truncate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sorteio.schemas import Layout, ddl

REQUIRED_PROPERTY = "sorteio.required"


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(spark: SparkSession, name: str, layout: Layout, required: list[str],
                 only: list[str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS`` as Parquet, recording the required columns."""
    props = f" TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{','.join(required)}')"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(layout, only)}) USING parquet{props}")


def add_missing_columns(spark: SparkSession, name: str, layout: Layout) -> list[str]:
    """Append the layout's columns the table lacks; old rows read them as NULL."""
    have = {f.name for f in spark.table(name).schema.fields}
    missing = [(c, t) for c, t in layout if c not in have]
    if missing:
        cols = ", ".join(f"`{c}` {t}" for c, t in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [c for c, _ in missing]


def required_columns(spark: SparkSession, name: str) -> list[str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    props = {r["key"]: r["value"] for r in rows}
    value = props.get(REQUIRED_PROPERTY, "")
    return [c for c in value.split(",") if c]


def describe(spark: SparkSession, database: str, table_names: list[str]) -> DataFrame:
    """One row per table and column in order: type and nullability (catalog metadata)."""
    rows = []
    for t in table_names:
        name = qualified(database, t)
        required = set(required_columns(spark, name))
        for i, f in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), f.nullable and f.name not in required))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean")


def conform(df: DataFrame, target_schema) -> DataFrame:
    """Align rows to a target layout by name: known columns kept in target order,
    absent ones NULL of the target type, unknown ones dropped.

    Returns an empty frame when no column matches (the load is skipped).
    """
    have = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target_schema.fields]
    out = df.select(*cols)
    if not have & {f.name for f in target_schema.fields}:
        return out.where(F.lit(False))
    return out


def append(df: DataFrame, name: str) -> None:
    spark = df.sparkSession
    target = spark.table(name).schema
    conform(df, target).write.insertInto(name, overwrite=False)


def replace_table(df: DataFrame, name: str) -> None:
    """Drop-and-recreate semantics: the table ends up holding exactly ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def truncate(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {name}")


def drop_if_exists(spark: SparkSession, name: str) -> None:
    try:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    except AnalysisException:
        pass


def struct_for(layout: Layout):
    from sorteio.schemas import struct_type
    return struct_type(layout)
