"""Continuous ingestion of landing files.

Landing files of one entity arrive in a folder, in name order (their
modification times follow their names); each file's rows arrive together in
one micro-batch. Every job here is a ``foreachBatch`` over a file stream:
the stream's checkpoint records which files were processed, and every
write of a micro-batch is idempotent (insert-if-absent appends and
recomputation of touched partitions), so a replayed or restarted batch
neither loses nor doubles rows. No state is kept in the streaming engine
itself: it lives in tables, without watermarks, so late rows for long-past
months are still applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio.functions import month_start
from sorteio.operators.clean import clean
from sorteio.operators.dedup import first_per_key
from sorteio.schemas import LANDING, struct_type

CONTRACT_COLUMNS = ["id", "cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo", "arquivo", "linha"]
FACT_SCHEMA = "fact_table string, id bigint, contrato_id bigint, data date, valor decimal(12,2)"


# Bytes of landing files of one entity that a micro-batch takes at most.
BATCH_BYTES = 512 << 20


def landing_stream(spark: SparkSession, path: str, entity: str, files_per_batch: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """A stream of landing rows of one entity from the landing files under ``path``.

    Files are taken oldest first. A micro-batch is bounded by the size of its files, as
    each one also reads the ids stored so far: a backlog of many small files then costs
    few micro-batches. ``files_per_batch`` bounds it by their number instead.
    ``fmt="parquet"`` reads files that carry ``arquivo`` and ``linha``;
    ``fmt="csv"`` reads headered landing CSV files with the entity's columns
    in declared order, ``arquivo`` being the file name and ``linha`` numbered
    per file in each micro-batch (see ``as_landing_rows``).
    """
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.option(*bound)
    if fmt == "parquet":
        return reader.schema(struct_type(LANDING[entity])).parquet(path)
    cols = [c for c, _ in LANDING[entity] if c not in ("arquivo", "linha")]
    raw = (reader.schema(", ".join(f"`{c}` string" for c in cols)).option("header", True).option("multiLine", True)
           .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return raw.select(*cols, F.col("_metadata.file_name").alias("arquivo"),
                      F.col("_metadata.file_block_start").alias("_block"))


def as_landing_rows(batch: DataFrame, entity: str) -> DataFrame:
    """Give a micro-batch read from CSV files its landing layout.

    Lines are numbered per file (the header is line 1) over the batch, where
    each file arrives whole; integer keys are cast through decimal so that
    ``25.0`` reads and ``abc`` is NULL. Batches from Parquet files pass as they are.
    """
    if "_block" not in batch.columns:
        return batch
    from pyspark.sql import Window
    w = Window.partitionBy("arquivo").orderBy("_block", "_seq")
    numbered = (batch.withColumn("_seq", F.monotonically_increasing_id())
                .withColumn("linha", (F.row_number().over(w) + 1).cast("bigint")))
    out = []
    for c, t in LANDING[entity]:
        if t in ("bigint", "int") and c != "linha":
            out.append(F.trim(F.col(c)).try_cast("decimal(38,0)").try_cast(t).alias(c))
        else:
            out.append(F.col(c).cast(t).alias(c))
    return numbered.select(*out)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# Contracts into the star contract table -------------------------------------

CONTRACT_TABLE_SCHEMA = ("id bigint, cliente_id bigint, valor_mensal decimal(12,2), data_inicio date, "
                         "status string, tipo_titulo string, arquivo string, linha bigint")


def append_new_contracts(batch: DataFrame, table_path: str) -> None:
    """Append the batch's first cleaned row of each id not yet in the table."""
    spark = batch.sparkSession
    first = clean(first_per_key(batch.select(*CONTRACT_COLUMNS)), "contratos")
    stored = _read_or_empty(spark, table_path, CONTRACT_TABLE_SCHEMA).select("id")
    first.join(stored, "id", "left_anti").select(*CONTRACT_COLUMNS).write.mode("append").parquet(table_path)


def ingest_contracts(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Run the contract stream over every available file; returns the contract table."""
    table = f"{state}/fact_contrato"
    stream = landing_stream(spark, source, "contratos", files_per_batch, fmt)
    _run(stream.writeStream.foreachBatch(
        lambda df, _: append_new_contracts(as_landing_rows(df, "contratos"), table)), f"{state}/checkpoint")
    return _read_or_empty(spark, table, CONTRACT_TABLE_SCHEMA)


# Monthly KPI kept current ----------------------------------------------------

SEEN_SCHEMA = "id bigint, valor_mensal decimal(12,2), mes date"
KPI_SCHEMA = "total_mensal decimal(22,2), mes date"


def update_monthly_kpi(batch: DataFrame, state: str) -> None:
    """Record first-seen contracts and recompute the months the batch touches.

    Seen contracts are partitioned by start month; a touched month's total
    is recomputed from its partition, so a replayed batch gives the same
    table. The touched months (at most one per calendar month) reach the
    driver to prune the recomputation.
    """
    spark = batch.sparkSession
    seen_path, kpi_path = f"{state}/seen", f"{state}/kpi"
    first = clean(first_per_key(batch.select("id", "valor_mensal", "data_inicio", "arquivo", "linha")), "contratos")
    rows = first.select("id", "valor_mensal", month_start("data_inicio").alias("mes"))
    rows.write.mode("overwrite").parquet(f"{state}/batch")
    rows = spark.read.parquet(f"{state}/batch")
    seen = _read_or_empty(spark, seen_path, SEEN_SCHEMA)
    # Rows of one month meet first; otherwise every task would write a file for each month.
    (rows.join(seen.select("id"), "id", "left_anti").repartition("mes")
     .write.mode("append").partitionBy("mes").parquet(seen_path))
    months = [r[0] for r in rows.select("mes").distinct().collect()]
    seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path)
    touched = seen.where(F.col("mes").isin([m for m in months if m is not None]) |
                         (F.col("mes").isNull() if None in months else F.lit(False)))
    kpi = touched.groupBy("mes").agg(F.sum("valor_mensal").cast("decimal(22,2)").alias("total_mensal"))
    (kpi.select("total_mensal", "mes").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mes").parquet(kpi_path))


def stream_monthly_contributions(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None,
                                 fmt: str = "parquet") -> DataFrame:
    """Run the KPI stream over every available file; returns the KPI table."""
    stream = landing_stream(spark, source, "contratos", files_per_batch, fmt)
    _run(stream.writeStream.foreachBatch(
        lambda df, _: update_monthly_kpi(as_landing_rows(df, "contratos"), state)), f"{state}/checkpoint")
    return _read_or_empty(spark, f"{state}/kpi", KPI_SCHEMA).select("mes", "total_mensal")


# Prizes and redemptions held until their contract lands ----------------------

KEYS_SCHEMA = "id bigint, epoch bigint"
SEEN_FACTS_SCHEMA = "fact_table string, id bigint, epoch bigint"
FACTS_SCHEMA = FACT_SCHEMA + ", arquivo string, linha bigint"


def _facts_of(batch: DataFrame) -> DataFrame:
    parts = []
    for entity, date_col in (("premios", "data_premio"), ("resgates", "data_resgate")):
        rows = clean(batch.where(F.col("_entity") == entity).select(
            "id", "contrato_id", F.col("data").alias(date_col), "valor", "arquivo", "linha"), entity)
        parts.append(first_per_key(rows).select(F.lit(entity).alias("fact_table"), "id", "contrato_id",
                                                F.col(date_col).alias("data"), "valor", "arquivo", "linha"))
    return parts[0].unionByName(parts[1])


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Replace this epoch's partition of a log (a replayed epoch rewrites the same rows)."""
    (df.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def _open_before(spark: SparkSession, state: str, epoch: int) -> DataFrame:
    """Facts still waiting after the latest epoch before ``epoch``."""
    root = f"{state}/open"
    if _exists(spark, root):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for st in fs.listStatus(p):
            n = int(st.getPath().getName().split("=", 1)[1])
            if n < epoch and _exists(spark, f"{root}/epoch={n}/_SUCCESS"):
                done.append(n)
        if done:
            return spark.read.schema(FACTS_SCHEMA).parquet(f"{root}/epoch={max(done)}")
    return spark.createDataFrame([], FACTS_SCHEMA)


def route_facts(batch: DataFrame, state: str, epoch: int) -> None:
    """One micro-batch of the union stream of contracts, prizes and redemptions.

    Besides the batch, it reads the narrow logs of contract ids and of fact
    ids already seen, and the set of facts still waiting; never the loaded
    facts.

    * The batch's contract ids are logged.
    * The batch's first row of each fact id not seen in an earlier epoch is
      a new fact.
    * Waiting facts are checked against the batch's contract ids only (older
      ids were checked when they arrived); new facts against every logged id.
    * Facts with a known contract (or a NULL reference) go to the loaded log;
      the rest form this epoch's waiting set.

    Every log is partitioned by epoch and only this epoch's partition is
    written, so a replayed epoch leaves the same state.
    """
    spark = batch.sparkSession
    keys_path, seen_path, loaded_path = f"{state}/contract_keys", f"{state}/seen", f"{state}/loaded"
    batch.write.mode("overwrite").parquet(f"{state}/batch")
    batch = spark.read.parquet(f"{state}/batch")
    batch_keys = batch.where((F.col("_entity") == "contratos") & F.col("id").isNotNull()).select("id").distinct()
    _write_epoch(batch_keys, keys_path, epoch)
    keys = spark.read.schema(KEYS_SCHEMA).parquet(keys_path).select("id")

    seen_before = _read_or_empty(spark, seen_path, SEEN_FACTS_SCHEMA).where(F.col("epoch") < epoch)
    facts = _facts_of(batch.where(F.col("_entity") != "contratos"))
    new = facts.join(seen_before.select("fact_table", "id"), ["fact_table", "id"], "left_anti")
    new.write.mode("overwrite").parquet(f"{state}/batch_new")
    new = spark.read.parquet(f"{state}/batch_new")
    _write_epoch(new.select("fact_table", "id"), seen_path, epoch)

    waiting = _open_before(spark, state, epoch)
    old_ready = waiting.join(batch_keys.withColumnRenamed("id", "contrato_id"), "contrato_id", "left_semi")
    new_ready = (new.join(keys.withColumnRenamed("id", "contrato_id"), "contrato_id", "left_semi")
                 .unionByName(new.where(F.col("contrato_id").isNull())))
    ready = old_ready.unionByName(new_ready)
    _write_epoch(ready, loaded_path, epoch)
    ready = spark.read.schema(FACTS_SCHEMA + ", epoch bigint").parquet(loaded_path).where(F.col("epoch") == epoch)
    still = waiting.unionByName(new).join(ready.select("fact_table", "id"), ["fact_table", "id"], "left_anti")
    still.write.mode("overwrite").parquet(f"{state}/open/epoch={epoch}")


def fact_status(spark: SparkSession, state: str) -> DataFrame:
    """Each fact with status ``loaded`` or ``pending``."""
    loaded = _read_or_empty(spark, f"{state}/loaded", FACTS_SCHEMA + ", epoch bigint")
    waiting = _open_before(spark, state, 1 << 62)
    return (loaded.select("fact_table", "id", "contrato_id", "data", "valor", F.lit("loaded").alias("status"))
            .unionByName(waiting.select("fact_table", "id", "contrato_id", "data", "valor",
                                        F.lit("pending").alias("status"))))


def _number_fact_lines(batch: DataFrame) -> DataFrame:
    """Line numbers and integer keys for union-stream rows read from CSV files."""
    from pyspark.sql import Window
    w = Window.partitionBy("arquivo").orderBy("_block", "_seq")
    numbered = (batch.withColumn("_seq", F.monotonically_increasing_id())
                .withColumn("linha", (F.row_number().over(w) + 1).cast("bigint")))
    key = lambda c: F.trim(F.col(c)).try_cast("decimal(38,0)").try_cast("bigint").alias(c)
    return numbered.select(key("id"), key("contrato_id"), "data", "valor", "arquivo", "linha", "_entity")


def ingest_facts(spark: SparkSession, sources: dict[str, str], state: str, files_per_batch: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Run the union stream of contract, prize and redemption files; returns fact statuses."""
    position = ["arquivo", "linha"] if fmt == "parquet" else ["arquivo", "_block"]
    key_type = "bigint" if fmt == "parquet" else "string"
    streams = []
    for entity, path in sources.items():
        s = landing_stream(spark, path, entity, files_per_batch, fmt)
        if entity == "contratos":
            s = s.select("id", F.lit(None).cast(key_type).alias("contrato_id"), F.lit(None).cast("string").alias("data"),
                         F.lit(None).cast("string").alias("valor"), *position)
        else:
            date_col = "data_premio" if entity == "premios" else "data_resgate"
            s = s.select("id", "contrato_id", F.col(date_col).alias("data"), "valor", *position)
        streams.append(s.withColumn("_entity", F.lit(entity)))
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    prepare = _number_fact_lines if fmt == "csv" else (lambda df: df)
    _run(union.writeStream.foreachBatch(lambda df, epoch: route_facts(prepare(df), state, epoch)),
         f"{state}/checkpoint")
    return fact_status(spark, state)


def _first_sql():
    from sorteio.operators.clean import FIRST_CLEAN_CTES_SQL
    return FIRST_CLEAN_CTES_SQL


STREAMING_CONTRACT_INGEST_SQL = _first_sql() + """
SELECT id, cliente_id, valor_mensal, data_inicio, status, tipo_titulo, arquivo, linha FROM first_contratos"""

STREAMING_MONTHLY_CONTRIBUTIONS_SQL = _first_sql() + """
SELECT CAST(date_trunc('month', data_inicio) AS DATE) AS mes,
       CAST(sum(valor_mensal) AS DECIMAL(22,2)) AS total_mensal
FROM first_contratos GROUP BY 1"""

STREAMING_FACT_INGEST_SQL = _first_sql() + """,
f AS (SELECT 'premios' AS fact_table, id, contrato_id, data_premio AS data, valor FROM first_premios
      UNION ALL SELECT 'resgates', id, contrato_id, data_resgate, valor FROM first_resgates)
SELECT fact_table, id, contrato_id, data, valor,
       CASE WHEN contrato_id IS NULL OR contrato_id IN (SELECT id FROM contratos WHERE id IS NOT NULL)
            THEN 'loaded' ELSE 'pending' END AS status
FROM f"""
