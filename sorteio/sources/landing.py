"""Landing tables: the raw rows of the daily landing files.

A landing set is a folder holding one Parquet table per entity
(``clientes.parquet`` ...), or a folder of headered landing CSV files per
entity (see ``read_landing_csv``). Every reader declares its columns; no
types are inferred.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.schemas import LANDING


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a landing set; a missing table raises at once."""
    return spark.read.parquet(table_path(folder, name))


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared columns, in declared order."""
    df = read_table(spark, folder, name)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in LANDING[name]])


def _bind_by_header(batches: Iterator[pa.RecordBatch], declared: list[str]) -> Iterator[pa.RecordBatch]:
    """Name the columns of CSV lines by the first line of their file and number the lines.

    A file with line breaks inside its values is read whole by one task, in order, so
    its header goes ahead of its lines and nothing needs to be shuffled.
    """
    file, places, line = None, {}, 0
    for batch in batches:
        files, begin = batch.column("arquivo"), 0
        for run in pc.run_end_encode(files).run_ends.to_pylist() if len(files) else []:
            part, begin = batch.slice(begin, run - begin), run
            if part.column("arquivo")[0].as_py() != file:
                file, line, places = part.column("arquivo")[0].as_py(), 1, {}
                for i, title in enumerate(part.slice(0, 1).to_pylist()[0].values()):
                    places.setdefault((title or "").replace("\ufeff", "").strip(" "), i)
                part = part.slice(1)
            rows = len(part)
            values = [part.column(places[c]) if c in places else pa.nulls(rows, pa.string()) for c in declared]
            yield pa.RecordBatch.from_arrays([*values, part.column("arquivo"), pa.array(range(line + 1, line + rows + 1), pa.int64())],
                                             names=[*declared, "arquivo", "linha"])
            line += rows


def read_landing_csv(spark: SparkSession, path: str | list[str], name: str, max_columns: int = 32) -> DataFrame:
    """Read headered landing CSV files of one entity; each file is bound by its own header.

    Files with and without a later column may lie in one folder. Values are read as
    text; columns the entity does not declare are dropped and declared ones a file
    lacks are NULL. Integer keys are cast through decimal, so ``25.0`` reads and
    ``abc`` is NULL. ``arquivo`` is the file name and ``linha`` the place in that
    file (the header is 1). A file may have up to ``max_columns`` columns.
    """
    columns = [f"c{i}" for i in range(max_columns)]
    raw = (spark.read.option("header", False).option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(", ".join(f"{c} string" for c in columns)).csv(path))
    declared = [c for c, _ in LANDING[name] if c not in ("arquivo", "linha")]
    lines = raw.select(*columns, F.col("_metadata.file_name").alias("arquivo")).mapInArrow(
        lambda batches: _bind_by_header(batches, declared), ", ".join([*(f"`{c}` string" for c in declared), "arquivo string", "linha bigint"]))
    return lines.select(*[F.trim(F.col(c)).try_cast("decimal(38,0)").try_cast(t).alias(c) if c in declared and t in ("bigint", "int") else F.col(c)
                          for c, t in LANDING[name]])
