"""Day-by-day application of landing files, with restart.

Landing days are applied in ascending order. One run applies every pending
day (or the first ``max_days``) and gives exactly the result of applying
them one at a time: the whole window is evaluated in one job, with each id's
*load day* worked out declaratively.

* On each day, the first row of an id that day is its candidate; later rows
  of the id that day are skipped.
* A candidate loads on the first day it passes its checks; a reference
  passes on day ``d`` when the parent was stored before the run or loads on
  a day ``<= d``. Candidates of earlier days are rejected; every row after
  the load day is skipped.

State kept for restarts, all under ``state`` (a shared folder):

* ``ledger``: outcome counts per applied landing day (partitioned by day);
* ``files``: the files applied. A file that arrives for a day applied before is
  loaded after the pending days, against what is stored by then;
* ``batches/<first>_<last>``: the staged result of a run, written before any
  table changes. A batch staged but missing from the ledger is committed
  again on the next run, so a stop at any point neither loses nor doubles
  a day. Every commit step is idempotent (insert-if-absent appends and
  per-day partition overwrites).
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sorteio.functions import landing_day, month_start
from sorteio.operators.clean import clean
from sorteio.operators.dedup import rank_rows_per_key
from sorteio.operators.lookup import lookup
from sorteio.operators.quality import REFERENCES
from sorteio.plans import star, warehouse
from sorteio.plans.star import ENTITY_ORDER, OUTCOMES, TARGET, name
from sorteio.session import fresh_database, fresh_location
from sorteio.sources import tables
from sorteio.sources.landing import read_landing

EARLIEST = datetime.date(1, 1, 1)
LEDGER_SCHEMA = "target_table string, outcome string, row_count bigint, landing_day date"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/ledger"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def applied_days(spark: SparkSession, state: str) -> set[datetime.date]:
    return {r[0] for r in read_ledger(spark, state).select("landing_day").distinct().collect()}


FILES_SCHEMA = "table_name string, arquivo string, landing_day date"


def applied_files(spark: SparkSession, state: str) -> DataFrame:
    return read_or_empty(spark, f"{state}/files", FILES_SCHEMA)


def landing_files(df: DataFrame) -> DataFrame:
    """The files that rows of ``df`` came in, each once with its landing day: ``arquivo, landing_day``.

    Days are read from these few names instead of from every row.
    """
    return df.select("arquivo").distinct().withColumn("landing_day", landing_day("arquivo"))


def _record_files(spark: SparkSession, state: str, lines: dict[str, DataFrame]) -> None:
    files = star.union_all([landing_files(df).withColumn("table_name", F.lit(e)) for e, df in lines.items()])
    (files.join(applied_files(spark, state), ["table_name", "arquivo"], "left_anti").select("table_name", "arquivo", "landing_day")
     .coalesce(1).write.mode("append").parquet(f"{state}/files"))


def late_files(spark: SparkSession, landing: dict[str, DataFrame], state: str) -> DataFrame:
    """Files that arrived for an applied day after that day was applied."""
    files = applied_files(spark, state)
    listed = star.union_all([landing_files(df).withColumn("table_name", F.lit(e)) for e, df in landing.items()])
    return (listed.join(files.select("landing_day").distinct(), "landing_day", "left_semi")
            .join(files, ["table_name", "arquivo"], "left_anti").select("table_name", "arquivo"))


def late_rows(spark: SparkSession, landing: dict[str, DataFrame], state: str) -> dict[str, DataFrame]:
    """Rows of files that arrived for an applied day after that day was applied."""
    late = late_files(spark, landing, state)
    return {e: df.join(F.broadcast(late.where(F.col("table_name") == e)), "arquivo", "left_semi").select(*df.columns) for e, df in landing.items()}


def _apply_late_files(spark: SparkSession, landing: dict[str, DataFrame], database: str, state: str) -> None:
    """Load late rows as one more batch; their counts and rejects join those of their days.

    A run stopped after the rows were stored counts them again, as skipped.
    """
    if late_files(spark, landing, state).isEmpty():
        return
    late = late_rows(spark, landing, state)
    evaluated = warehouse.evaluate_all(spark, late, database, fresh_location(spark, "late-files"), "loaded")
    warehouse.store(spark, database, evaluated)
    by_day = {"mode": "append", "partitionBy": "landing_day"}
    star.union_all([star.reject_rows(df, e) for e, df in evaluated.items()]).repartition("landing_day").write.parquet(f"{state}/rejects", **by_day)
    counts = [_counts_per_day(df.withColumn("day", landing_day("arquivo")), e) for e, df in evaluated.items()]
    star.union_all(counts).coalesce(1).write.parquet(f"{state}/ledger", **by_day)
    _record_files(spark, state, evaluated)


def landing_days(frames: list[DataFrame]) -> list[datetime.date]:
    """Distinct landing days, ascending (one row per calendar day reaches the driver)."""
    days = None
    for f in frames:
        d = landing_files(f).select(F.col("landing_day").alias("d"))
        days = d if days is None else days.unionByName(d)
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def with_day(df: DataFrame) -> DataFrame:
    """Add the landing day as ``day``, where the rows do not carry it yet."""
    return df if "day" in df.columns else df.withColumn("day", landing_day("arquivo"))


def late_parents(df: DataFrame, entity: str, parent_avail: DataFrame) -> DataFrame:
    """Parents that are missing on the first day a row refers to them: ``id, avail`` (NULL if never there).

    ``parent_avail`` maps parent ids to the first day they are available (stored
    parents: year 1). References to any other parent pass on every day, so whole rows
    need to meet only these few.
    """
    ref, _ = REFERENCES[entity]
    first = with_day(df).where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("id")).agg(F.min("day").alias("_from"))
    return first.join(parent_avail, "id", "left").where("avail is null or avail > _from").select("id", "avail")


def evaluate_days(df: DataFrame, entity: str, stored: DataFrame, late: DataFrame | None) -> DataFrame:
    """Outcome of each landing line under day-by-day application.

    ``stored`` holds ids stored before the run; ``late`` the parents that are not there
    for every reference (see ``late_parents``).
    Adds ``load_day`` (per id), ``reason``, ``outcome`` and the cleaned values.
    """
    raw_cols = [c for c in df.columns if c not in ("arquivo", "linha", "day")]
    df = with_day(df)
    checks = star.value_checks(entity)
    if entity in REFERENCES:
        # Looked up before the rows are dealt out by id, as all that follows goes by id.
        ref, _ = REFERENCES[entity]
        df = lookup(df, late.select(F.col("id").alias(ref), F.lit(True).alias("_late"), F.col("avail").alias("_avail")), ref)
        checks.append(F.when(F.col("_late") & (F.col("_avail").isNull() | (F.col("_avail") > F.col("day"))), F.lit("fk_missing")))
    lines = rank_rows_per_key(df, "id", per=("day",))
    lines = lines.join(stored.select(F.col("id").alias("_spot"), F.lit(True).alias("_stored")), "_spot", "left")
    tried = F.col("_candidate") & F.col("_stored").isNull()
    lines = star.clean_received(lines, entity, raw_cols).withColumn("_fail", F.when(tried, F.coalesce(*checks)))
    raw = F.when(F.col("id").isNull() | F.col("_fail").isNotNull(), F.to_json("_received"))
    lines = lines.withColumn("_raw", raw).drop("_received", "_late", "_avail")
    passes = tried & F.col("_fail").isNull()
    j = lines.withColumn("load_day", F.min(F.when(passes, F.col("day"))).over(Window.partitionBy("_spot", "id")))
    reason = (F.when(F.col("id").isNull(), F.lit("null_key"))
              .when(F.col("_stored").isNotNull(), F.lit(None).cast("string"))
              .when(F.col("_candidate") & (F.col("load_day").isNull() | (F.col("day") < F.col("load_day"))),
                    F.col("_fail")))
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("_stored").isNotNull(), F.lit("skipped"))
               .when(F.col("_candidate") & (F.col("day") == F.col("load_day")), F.lit("loaded"))
               .otherwise(F.lit("skipped")))
    return (j.withColumn("reason", reason).withColumn("_raw", F.when(F.col("reason").isNotNull(), F.col("_raw")))
            .withColumn("outcome", outcome).drop("_spot", "_stored", "_fail"))


def _counts_per_day(lines: DataFrame, entity: str) -> DataFrame:
    per = lines.select(
        "day",
        F.when(F.col("outcome") == "loaded", 1).otherwise(0).alias("loaded"),
        F.when(F.col("outcome") == "loaded", F.col("_copies") - 1)
        .when(F.col("outcome") == "skipped", F.col("_copies")).otherwise(0).alias("skipped"),
        F.when(F.col("outcome") == "rejected", F.col("_copies")).otherwise(0).alias("rejected"))
    totals = per.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c) for c in OUTCOMES])
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return totals.selectExpr(f"'{TARGET[entity]}' AS target_table", f"stack(3, {pairs}) AS (outcome, row_count)",
                             "day AS landing_day")


def _stage_batch(spark: SparkSession, landing: dict[str, DataFrame], database: str, days: list, batch: str) -> None:
    avail: dict[str, DataFrame] = {}
    counts = []
    for entity in ENTITY_ORDER:
        # File names begin with table and day, so the range skips other days' row groups.
        names = F.col("arquivo").between(f"{entity}_{days[0]:%Y%m%d}", f"{entity}_{days[-1]:%Y%m%d}~")
        files = landing_files(landing[entity].where(names)).where(F.col("landing_day").isin(days)).withColumnRenamed("landing_day", "day")
        window = landing[entity].where(names).join(F.broadcast(files), "arquivo").select(*landing[entity].columns, "day")
        stored = star.stored_ids(spark, database, TARGET[entity])
        late = None
        if entity in REFERENCES:
            _, parent = REFERENCES[entity]
            late_parents(window, entity, avail[parent]).write.mode("overwrite").parquet(f"{batch}/{entity}-late-parents")
            late = spark.read.parquet(f"{batch}/{entity}-late-parents")
        lines = evaluate_days(window, entity, stored, late)
        lines.write.mode("overwrite").parquet(f"{batch}/{entity}")
        lines = spark.read.parquet(f"{batch}/{entity}")
        if entity in ("clientes", "contratos"):
            loaded = star.loaded_rows(lines).select("id", F.col("load_day").alias("avail"))
            before = stored.select("id", F.to_date(F.lit(EARLIEST.isoformat().rjust(10, "0"))).alias("avail"))
            avail[entity] = loaded.unionByName(before)
        counts.append(_counts_per_day(lines, entity))
    # The counts are staged last: their presence marks the batch as complete.
    star.union_all(counts).write.mode("overwrite").parquet(f"{batch}/counts")


def _commit_batch(spark: SparkSession, database: str, state: str, batch: str) -> None:
    for entity in ENTITY_ORDER:
        lines = spark.read.parquet(f"{batch}/{entity}")
        rows = star.loaded_rows(lines).join(star.stored_ids(spark, database, TARGET[entity]), "id", "left_anti")
        tables.append(rows, name(database, TARGET[entity]))
    rejects = star.union_all([
        star.reject_rows(spark.read.parquet(f"{batch}/{e}"), e) for e in ENTITY_ORDER])
    # Rows of one day meet first; otherwise every task would write a file for each day.
    (rejects.repartition("landing_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing_day").parquet(f"{state}/rejects"))
    star.rebuild_kpi(spark, database)
    _record_files(spark, state, {e: spark.read.parquet(f"{batch}/{e}") for e in ENTITY_ORDER})
    counts = spark.read.parquet(f"{batch}/counts")
    (counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing_day").parquet(f"{state}/ledger"))


def _pending_batches(spark: SparkSession, state: str, done: set) -> list[str]:
    root = f"{state}/batches"
    if not _exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        path = st.getPath().toString()
        first = datetime.date.fromisoformat(st.getPath().getName().split("_")[0])
        if first not in done and _exists(spark, f"{path}/counts/_SUCCESS"):
            out.append(path)
    return sorted(out)


def apply_days(spark: SparkSession, folder: str, database: str, state: str, max_days: int | None = None) -> DataFrame:
    """Apply pending landing days (all, or the first ``max_days``) and return totals.

    Output: raw row counts per target table and outcome, summed over every
    day applied so far (all twelve pairs present).
    """
    star.setup(spark, database)
    landing = {e: read_landing(spark, folder, e) for e in ENTITY_ORDER}
    done = applied_days(spark, state)
    for batch in _pending_batches(spark, state, done):
        _commit_batch(spark, database, state, batch)
    done = applied_days(spark, state)
    pending = [d for d in landing_days(list(landing.values())) if d not in done]
    if max_days is not None:
        pending = pending[:max_days]
    if pending:
        batch = f"{state}/batches/{pending[0].isoformat()}_{pending[-1].isoformat()}"
        _stage_batch(spark, landing, database, pending, batch)
        _commit_batch(spark, database, state, batch)
    _apply_late_files(spark, landing, database, state)
    return totals(spark, state)


def totals(spark: SparkSession, state: str) -> DataFrame:
    ledger = read_ledger(spark, state)
    grid = spark.createDataFrame([(TARGET[e], o) for e in ENTITY_ORDER for o in OUTCOMES],
                                 "target_table string, outcome string")
    sums = ledger.groupBy("target_table", "outcome").agg(F.sum("row_count").cast("bigint").alias("row_count"))
    return (grid.join(sums, ["target_table", "outcome"], "left")
            .select("target_table", "outcome", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def warehouse_daily_batches(spark: SparkSession, folder: str, database: str | None = None,
                            state: str | None = None, max_days: int | None = None) -> DataFrame:
    """Daily application from empty star tables (new namespace and state when not named)."""
    return apply_days(spark, folder, database or fresh_database(spark, "star_daily"),
                      state or fresh_location(spark, "daily-state"), max_days)


# Incremental monthly KPI ------------------------------------------------------

KPI_SCHEMA = "total_mensal decimal(22,2), mes date"
SEEN_SCHEMA = "id bigint, mes date, valor_mensal decimal(12,2)"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _kpi_files(spark: SparkSession, state: str) -> DataFrame:
    return read_or_empty(spark, f"{state}/kpi_files", "arquivo string, landing_day date")


def _stage_kpi(spark: SparkSession, window: DataFrame, state: str, batch: str) -> None:
    from sorteio.operators.dedup import first_per_key
    seen = read_or_empty(spark, f"{state}/seen", SEEN_SCHEMA)
    first = clean(first_per_key(window.select("id", "valor_mensal", "data_inicio", "arquivo", "linha")), "contratos")
    new = first.join(seen.select("id"), "id", "left_anti").select(
        "id", month_start("data_inicio").alias("mes"), "valor_mensal")
    new.write.mode("overwrite").parquet(f"{batch}/new")
    new = spark.read.parquet(f"{batch}/new")
    delta = new.groupBy("mes").agg(F.sum("valor_mensal").alias("d"))
    old = read_or_empty(spark, f"{state}/kpi", KPI_SCHEMA)
    merged = delta.join(old, old["mes"].eqNullSafe(delta["mes"]), "left").select(
        delta["mes"],
        F.when(F.col("total_mensal").isNull(), F.col("d")).when(F.col("d").isNull(), F.col("total_mensal"))
        .otherwise(F.col("total_mensal") + F.col("d")).cast("decimal(22,2)").alias("total_mensal"))
    merged.write.mode("overwrite").parquet(f"{batch}/kpi")
    # The files are staged last: their presence marks the batch as complete.
    files = window.select("arquivo", landing_day("arquivo").alias("landing_day")).distinct()
    files.coalesce(1).write.mode("overwrite").parquet(f"{batch}/files")


def _commit_kpi(spark: SparkSession, state: str, batch: str) -> None:
    new = spark.read.parquet(f"{batch}/new")
    seen = read_or_empty(spark, f"{state}/seen", SEEN_SCHEMA)
    new.join(seen.select("id"), "id", "left_anti").write.mode("append").parquet(f"{state}/seen")
    (spark.read.parquet(f"{batch}/kpi").select("total_mensal", "mes").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(f"{state}/kpi"))
    files = spark.read.parquet(f"{batch}/files").join(_kpi_files(spark, state).select("arquivo"), "arquivo", "left_anti")
    files.write.mode("append").parquet(f"{state}/kpi_files")


def update_kpi(spark: SparkSession, folder: str, state: str, max_days: int | None = None) -> DataFrame:
    """Apply pending landing files of contracts to the KPI, rewriting only touched months.

    A contract counts once, in its start month, the first time its id is
    seen; late rows update their past month, also from files that arrive for a
    day applied before. Returns the KPI after the run.
    """
    contracts = read_landing(spark, folder, "contratos")
    root = f"{state}/kpi_batches"
    if _exists(spark, root):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(root)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Only the newest batch can be staged and not yet committed.
        newest = max(fs.listStatus(p), key=lambda s: s.getPath().getName()).getPath().toString()
        if _exists(spark, f"{newest}/files/_SUCCESS"):
            left = spark.read.parquet(f"{newest}/files").join(_kpi_files(spark, state), "arquivo", "left_anti")
            if not left.isEmpty():
                _commit_kpi(spark, state, newest)
    fresh = contracts.join(_kpi_files(spark, state).select("arquivo"), "arquivo", "left_anti")
    pending = landing_days([fresh.select("arquivo")])
    if max_days is not None:
        pending = pending[:max_days]
    if pending:
        batch = f"{root}/{time.time_ns():020d}"
        _stage_kpi(spark, fresh.where(landing_day("arquivo").isin(pending)), state, batch)
        _commit_kpi(spark, state, batch)
    return read_or_empty(spark, f"{state}/kpi", KPI_SCHEMA).select("mes", "total_mensal")


def monthly_contributions_incremental(spark: SparkSession, folder: str, state: str | None = None,
                                      max_days: int | None = None) -> DataFrame:
    """Incremental KPI from an empty state (a new one when not named)."""
    return update_kpi(spark, folder, state or fresh_location(spark, "kpi-state"), max_days)
