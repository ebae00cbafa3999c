"""Reproducible synthetic customers, contracts, prizes and redemptions.

Every random draw is a hash of ``(seed, column tag, row id)``, so equal
parameters give equal rows under any partitioning. Rows come from
``spark.range`` and are generated in parallel; nothing is built on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sorteio.functions import age_band

# Two-letter state codes drawn for customers.
STATES = ["RJ", "SP", "MG", "RS", "BA", "PR", "PE", "SC", "DF", "GO"]
# Base monthly incomes; each customer adds an integer in -500..500.
INCOMES = [2000, 3000, 4000, 5000, 7000, 10000, 15000, 20000]
# Monthly payment values of contracts.
PAYMENTS = [50, 90, 120, 150, 200, 300, 400, 500, 800, 1000]
BOND_TYPES = ["Mensal", "Trimestral", "Anual"]
# Status and cumulative weight: ATIVO 65%, RESGATADO 25%, CANCELADO 10%.
STATUS_WEIGHTS = [("ATIVO", 0.65), ("RESGATADO", 0.90), ("CANCELADO", 1.0)]
# Common Brazilian given names and surnames for generated customer names.
GIVEN_NAMES = ["Ana", "Bruno", "Carla", "Daniel", "Eduarda", "Felipe", "Gabriela", "Heitor", "Isabela", "João",
               "Larissa", "Lucas", "Mariana", "Mateus", "Natália", "Pedro", "Rafaela", "Rodrigo", "Sofia", "Thiago"]
SURNAMES = ["Silva", "Santos", "Oliveira", "Souza", "Lima", "Pereira", "Costa", "Rodrigues", "Almeida",
            "Nascimento", "Carvalho", "Ferreira", "Gomes", "Ribeiro", "Martins", "Rocha", "Barbosa", "Araújo"]

BUCKET = 4096


def _hash(seed: int, tag: str, key: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), key)


def draw_int(seed: int, tag: str, key: Column, n: int | Column) -> Column:
    """Uniform integer in ``0 .. n-1``."""
    return F.pmod(_hash(seed, tag, key), n if isinstance(n, Column) else F.lit(n))


def draw_unit(seed: int, tag: str, key: Column) -> Column:
    """Uniform double in ``[0, 1)``."""
    return F.pmod(_hash(seed, tag, key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def pick(values: list, seed: int, tag: str, key: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw_int(seed, tag, key, len(values)) + 1).cast("int"))


def customers(spark: SparkSession, n: int, seed: int, as_of: str) -> DataFrame:
    ids = spark.range(1, n + 1)
    k = F.col("id")
    age = (F.lit(18) + draw_int(seed, "idade", k, 58)).cast("int")
    income = pick(INCOMES, seed, "renda", k) + draw_int(seed, "renda_delta", k, 1001) - 500
    return ids.select(
        k.cast("bigint").alias("id"),
        F.concat_ws(" ", pick(GIVEN_NAMES, seed, "nome", k), pick(SURNAMES, seed, "sobrenome", k)).alias("nome"),
        pick(STATES, seed, "estado", k).alias("estado"),
        age.alias("idade"),
        age_band(age).alias("faixa_etaria"),
        income.cast("decimal(12,2)").alias("renda_mensal"),
        F.date_sub(F.to_date(F.lit(as_of)), draw_int(seed, "cliente_inicio", k, 731).cast("int")).alias("data_inicio"),
    )


def contracts(spark: SparkSession, n: int, n_customers: int, seed: int, as_of: str, first_id: int = 1001) -> DataFrame:
    k = F.col("id")
    end = F.to_date(F.lit(as_of))
    span = F.datediff(end, F.add_months(end, -18)) + 1
    u = draw_unit(seed, "status", k)
    status = F.when(u < STATUS_WEIGHTS[0][1], STATUS_WEIGHTS[0][0]).when(
        u < STATUS_WEIGHTS[1][1], STATUS_WEIGHTS[1][0]).otherwise(STATUS_WEIGHTS[2][0])
    return spark.range(first_id, first_id + n).select(
        k.cast("bigint").alias("id"),
        (draw_int(seed, "cliente", k, n_customers) + 1).cast("bigint").alias("cliente_id"),
        pick(PAYMENTS, seed, "valor", k).cast("decimal(12,2)").alias("valor_mensal"),
        F.date_sub(end, draw_int(seed, "contrato_inicio", k, span).cast("int")).alias("data_inicio"),
        status.alias("status"),
        pick(BOND_TYPES, seed, "tipo", k).alias("tipo_titulo"),
    )


def prizes(spark: SparkSession, n: int, n_contracts: int, seed: int, as_of: str, first_contract: int = 1001) -> DataFrame:
    k = F.col("id")
    return spark.range(1, n + 1).select(
        k.cast("bigint").alias("id"),
        (draw_int(seed, "premio_contrato", k, n_contracts) + first_contract).cast("bigint").alias("contrato_id"),
        F.date_sub(F.to_date(F.lit(as_of)), draw_int(seed, "premio_data", k, 366).cast("int")).alias("data_premio"),
        ((draw_int(seed, "premio_valor", k, 14_900_001) + 100_000) / 100).cast("decimal(12,2)").alias("valor"),
    )


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """Number rows 0..m-1 in ``key`` order without a single global window.

    Rows are bucketed by key range; bucket sizes (one row per bucket) give
    each bucket's offset, and rows are numbered inside their bucket.
    """
    b = df.withColumn("_bucket", F.floor(F.col(key) / BUCKET))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(key)
    return (b.join(F.broadcast(offsets), "_bucket")
            .select("*", (F.row_number().over(w) - 1 + F.col("_offset")).alias("_idx"))
            .drop("_bucket", "_offset"))


def redemptions(spark: SparkSession, n: int, contracts_df: DataFrame, seed: int, as_of: str) -> DataFrame:
    """Redemptions drawn over ``RESGATADO`` contracts only (with replacement); none if there are none."""
    eligible = dense_index(contracts_df.where(F.col("status") == "RESGATADO").select("id"), "id")
    m = eligible.agg(F.count(F.lit(1)).alias("m"))
    k = F.col("rid")
    draws = (spark.range(1, n + 1).withColumnRenamed("id", "rid").withColumn("_k", F.lit(1))
             .join(F.broadcast(m.withColumn("_k", F.lit(1))), "_k").where(F.col("m") > 0)
             .withColumn("_idx", draw_int(seed, "resgate_contrato", k, F.col("m"))))
    j = draws.join(eligible.withColumnRenamed("id", "contrato_id"), "_idx")
    end = F.to_date(F.lit(as_of))
    span = F.datediff(end, F.add_months(end, -8)) + 1
    return j.select(
        k.cast("bigint").alias("id"), F.col("contrato_id").cast("bigint"),
        F.date_sub(end, draw_int(seed, "resgate_data", k, span).cast("int")).alias("data_resgate"),
        ((draw_int(seed, "resgate_valor", k, 780_001) + 20_000) / 100).cast("decimal(12,2)").alias("valor"),
    )
