"""Changes of several catalog tables that become visible together.

New content is written beside the tables first, where no reader looks. A failure
up to then leaves every table as it was. ``publish`` then records the whole set
and makes it visible: appended files are moved into their table's folder, and a
replaced table is pointed to its new folder. Both only touch names, not data.
A run stopped in the middle of that leaves its record behind, and
``finish_interrupted``, with which every load begins, completes it.

One writer per namespace is assumed. Folders that a replaced table no longer uses
stay on disk, as running queries may still read them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from sorteio.sources import tables

_RECORDS = "_publications"


@dataclass(frozen=True)
class Change:
    """Content staged for ``table``: added to ``target``, or in place of all rows if that is None."""

    table: str
    staged: str
    target: str | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.staged)


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    details = rows[next(i for i, r in enumerate(rows) if r.col_name.startswith("# Detailed")):]
    return next(r.data_type for r in details if r.col_name == "Location").rstrip("/")


def _records(spark: SparkSession, database: str) -> str:
    where = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first().info_value
    return f"{where.rstrip('/')}/{_RECORDS}"


def stage_append(df: DataFrame, table: str) -> Change:
    """Write rows to be added to ``table``; columns are aligned by name."""
    spark = df.sparkSession
    target = table_location(spark, table)
    staged = f"{target}/_staged-{uuid.uuid4().hex}"  # readers skip names that begin with _
    tables.conform(df, spark.table(table).schema).write.parquet(staged)
    return Change(table, staged, target)


def stage_replacement(df: DataFrame, table: str) -> Change:
    """Write what ``table`` is to hold instead of its rows; columns are aligned by name."""
    spark = df.sparkSession
    folder, name = table_location(spark, table).rsplit("/", 1)
    staged = f"{folder}/{name.split('--')[0]}--{uuid.uuid4().hex}"
    tables.conform(df, spark.table(table).schema).write.parquet(staged)
    return Change(table, staged)


def _make_visible(spark: SparkSession, record: str) -> None:
    for table, staged, target in spark.read.parquet(record).collect():
        if target is None:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{staged}'")
        else:
            fs, source = _path(spark, staged)
            # Files moved by an interrupted attempt are no longer in the staged folder.
            for file in fs.listStatus(source):
                if file.getPath().getName().startswith("part-") and not fs.rename(file.getPath(), _path(spark, f"{target}/{file.getPath().getName()}")[1]):
                    raise OSError(f"cannot move {file.getPath()} to {target}")
        spark.catalog.refreshTable(table.replace("`", ""))
    fs, done = _path(spark, f"{record}/_DONE")
    fs.create(done, True).close()


def publish(spark: SparkSession, database: str, changes: list[Change]) -> None:
    """Make all ``changes`` visible; once their record is complete, they will be."""
    record = f"{_records(spark, database)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (spark.createDataFrame([astuple(c) for c in changes], "table string, staged string, target string")
     .coalesce(1).write.parquet(record))
    _make_visible(spark, record)


def finish_interrupted(spark: SparkSession, database: str) -> int:
    """Complete what stopped runs had recorded but not made visible; returns how many there were."""
    fs, root = _path(spark, _records(spark, database))
    if not fs.exists(root):
        return 0
    records = sorted(s.getPath().toString() for s in fs.listStatus(root))
    left = [r for r in records if fs.exists(_path(spark, f"{r}/_SUCCESS")[1]) and not fs.exists(_path(spark, f"{r}/_DONE")[1])]
    for record in left:
        _make_visible(spark, record)
    return len(left)
