"""Data-quality checks over landing rows: types, keys, references, versions, dates.

Every check is a set of joins and aggregations keyed on the entity ids; none
brings a table or a key group to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorteio.functions import age_band, clean_text, landing_day
from sorteio.functions.parse import number_of, number_to_decimal
from sorteio.operators.clean import clean
from sorteio.operators.dedup import ORDER, first_per_key
from sorteio.operators.lookup import lookup

# Amount columns checked against decimal(12,2), per landing table.
AMOUNT_COLUMNS = {"clientes": "renda_mensal", "contratos": "valor_mensal", "premios": "valor", "resgates": "valor"}

# Child landing table -> (reference column, parent landing table).
REFERENCES = {"contratos": ("cliente_id", "clientes"), "premios": ("contrato_id", "contratos"),
              "resgates": ("contrato_id", "contratos")}

# Business date column of each fact landing table.
EVENT_DATE = {"contratos": "data_inicio", "premios": "data_premio", "resgates": "data_resgate"}

MAX_STATE_LENGTH = 2


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def amount_failure(raw: Column, parsed: Column | None = None) -> Column:
    """``not_a_number``, ``overflow`` or NULL for a raw amount text (NULL passes).

    ``parsed`` is its ``parse_amount``, where that is at hand.
    """
    number = number_of(raw)
    parsed = number_to_decimal(number) if parsed is None else parsed
    # Good amounts, nearly all, are settled by the first condition.
    return (F.when(parsed.isNotNull() | clean_text(raw).isNull(), F.lit(None).cast("string"))
            .when(number == "", F.lit("not_a_number")).otherwise(F.lit("overflow")))


def state_failure(raw: Column) -> Column:
    t = clean_text(raw)
    return F.when(F.length(t) > MAX_STATE_LENGTH, F.lit("too_long"))


def type_violations(landing: dict[str, DataFrame]) -> DataFrame:
    """One row per raw row and column whose value does not fit the star types."""
    parts = []
    for table, col in AMOUNT_COLUMNS.items():
        df = landing[table]
        parts.append(df.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                               "arquivo", "linha", "id", F.col(col).alias("raw_value"),
                               amount_failure(F.col(col)).alias("reason")))
    c = landing["clientes"]
    parts.append(c.select(F.lit("clientes").alias("table_name"), F.lit("estado").alias("column_name"),
                          "arquivo", "linha", "id", F.col("estado").alias("raw_value"),
                          state_failure(F.col("estado")).alias("reason")))
    return union_all(parts).where(F.col("reason").isNotNull())


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ORDER and c != "id"]


def primary_key_violations(landing: dict[str, DataFrame]) -> DataFrame:
    """Ids that are NULL or on several raw rows, with row and distinct-version counts."""
    parts = []
    for table in ("clientes", "contratos", "premios", "resgates"):
        df = landing[table]
        vals = _value_columns(df)
        per_version = df.groupBy("id", *vals).agg(F.count(F.lit(1)).alias("n"))
        per_id = per_version.groupBy("id").agg(F.sum("n").cast("bigint").alias("rows"),
                                               F.count(F.lit(1)).cast("bigint").alias("versions"))
        parts.append(per_id.where(F.col("id").isNull() | (F.col("rows") > 1))
                     .select(F.lit(table).alias("table_name"), "id", "rows", "versions"))
    return union_all(parts)


def foreign_key_violations(landing: dict[str, DataFrame]) -> DataFrame:
    """First rows of children whose non-NULL reference matches no raw parent id."""
    parts = []
    for child, (ref, parent) in REFERENCES.items():
        kids = first_per_key(landing[child].select("id", ref, *ORDER)).where(F.col(ref).isNotNull())
        parents = landing[parent].where(F.col("id").isNotNull()).select(F.col("id").alias(ref)).distinct()
        parts.append(lookup(kids, parents, ref, "left_anti").select(
            F.lit(child).alias("child_table"), F.col("id").alias("child_id"),
            F.lit(parent).alias("parent_table"), F.col(ref).alias("missing_id")))
    return union_all(parts)


def age_band_mismatches(customers: DataFrame) -> DataFrame:
    """Customers whose stored band differs (NULL-safe, exactly) from the band of their age."""
    expected = age_band(F.col("idade"))
    return (customers.select("id", "idade", "faixa_etaria", expected.alias("expected_band"))
            .where(~F.col("faixa_etaria").eqNullSafe(F.col("expected_band"))))


def conflicting_key_versions(landing: dict[str, DataFrame]) -> DataFrame:
    """Later versions of re-sent ids, each with the position of its first row.

    A version is the cleaned value set of a row (all columns but the landing
    position). Rows are reduced per id and value set first (combined
    map-side, so repeated copies collapse before the shuffle), then compared
    with the id's first version.
    """
    parts = []
    for table in ("clientes", "contratos", "premios", "resgates"):
        cleaned = clean(landing[table].where(F.col("id").isNotNull()), table)
        vals = _value_columns(cleaned)
        versions = (cleaned.groupBy("id", *vals)
                    .agg(F.min(F.struct(*ORDER)).alias("pos")))
        kept = versions.groupBy("id").agg(F.min("pos").alias("kept"))
        others = versions.join(kept, "id").where(F.col("pos") != F.col("kept"))
        parts.append(others.select(F.lit(table).alias("table_name"), "id",
                                   F.col("kept.arquivo").alias("kept_arquivo"),
                                   F.col("kept.linha").alias("kept_linha"),
                                   F.col("pos.arquivo").alias("arquivo"), F.col("pos.linha").alias("linha")))
    return union_all(parts)


def fact_date_anomalies(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Prizes and redemptions dated before their contract, and redemptions of contracts not redeemed."""
    c = contracts.select(F.col("id").alias("contrato_id"), F.col("data_inicio").alias("contract_start"),
                         F.col("status").alias("contract_status"))
    facts = union_all([
        prizes.select(F.lit("premios").alias("fact_table"), F.col("id").alias("fact_id"), "contrato_id",
                      F.col("data_premio").alias("fact_date")),
        redemptions.select(F.lit("resgates").alias("fact_table"), F.col("id").alias("fact_id"), "contrato_id",
                           F.col("data_resgate").alias("fact_date")),
    ])
    j = facts.join(c, "contrato_id", "inner")
    before = F.when(F.col("fact_date") < F.col("contract_start"), F.lit("before_start"))
    not_redeemed = F.when((F.col("fact_table") == "resgates")
                          & ~F.col("contract_status").eqNullSafe(F.lit("RESGATADO")), F.lit("not_redeemed"))
    flagged = j.select("*", F.explode(F.array(before, not_redeemed)).alias("anomaly"))
    return (flagged.where(F.col("anomaly").isNotNull())
            .select("fact_table", "fact_id", "anomaly", "contrato_id", "fact_date", "contract_start",
                    "contract_status"))


def late_arrivals_by_file(landing: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and landing day: rows, rows over 30 days late, worst delay."""
    parts = []
    for table, col in EVENT_DATE.items():
        df = clean(landing[table].select(col, "arquivo", "linha"), table)
        parts.append(df.select(F.lit(table).alias("table_name"), landing_day("arquivo").alias("landing_day"),
                               F.datediff(landing_day("arquivo"), F.col(col)).alias("delay")))
    return (union_all(parts).groupBy("table_name", "landing_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > 30, 1)).alias("late_rows"),
                 F.max("delay").cast("int").alias("max_delay")))


def late_parent_arrivals(landing: dict[str, DataFrame]) -> DataFrame:
    """Children whose first row lands before any row of their parent."""
    parts = []
    first_day = {
        name: (landing[name].where(F.col("id").isNotNull())
               .groupBy("id").agg(F.min(landing_day("arquivo")).alias("parent_day")))
        for name in ("clientes", "contratos")
    }
    for child, (ref, parent) in REFERENCES.items():
        kids = (first_per_key(landing[child].select("id", ref, *ORDER)).where(F.col(ref).isNotNull())
                .select("id", ref, landing_day("arquivo").alias("child_day")))
        par = first_day[parent].withColumnRenamed("id", ref)
        j = lookup(kids, par, ref, "inner").where(F.col("parent_day") > F.col("child_day"))
        parts.append(j.select(F.lit(child).alias("child_table"), F.col("id").alias("child_id"),
                              F.col(ref).alias("parent_id"), "child_day", "parent_day",
                              F.datediff("parent_day", "child_day").alias("days_early")))
    return union_all(parts)


def repeated_redemptions(contracts: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Contracts with two or more redemptions, with totals, dates and status."""
    per = (redemptions.where(F.col("contrato_id").isNotNull()).groupBy("contrato_id")
           .agg(F.count(F.lit(1)).alias("resgates"),
                F.sum("valor").cast("decimal(22,2)").alias("valor_total"),
                F.min("data_resgate").alias("first_date"), F.max("data_resgate").alias("last_date"))
           .where(F.col("resgates") >= 2))
    status = contracts.select(F.col("id").alias("contrato_id"), "status")
    return per.join(status, "contrato_id", "left").select(
        "contrato_id", "resgates", "valor_total", "first_date", "last_date", "status")


def redemption_value_by_status(contracts: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Redemptions per current status of their contract: rows, amount and contracts.

    Redemptions are reduced per contract first, so the join to contracts has
    one row per redeemed contract; redemptions whose contract is missing (or
    NULL) form the NULL status group with those on contracts of NULL status.
    """
    per = (redemptions.groupBy("contrato_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").alias("v")))
    status = contracts.select(F.col("id").alias("contrato_id"), "status")
    j = per.join(status, "contrato_id", "left")
    return (j.groupBy("status")
            .agg(F.sum("n").cast("bigint").alias("resgates"),
                 F.sum("v").cast("decimal(22,2)").alias("valor_resgates"),
                 F.count("contrato_id").cast("bigint").alias("contratos")))
