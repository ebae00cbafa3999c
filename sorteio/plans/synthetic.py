"""Synthetic landing data with the distributions of the original generator.

Writes ``clientes.csv``, ``contratos.csv``, ``premios.csv`` and
``resgates.csv`` (headered CSV folders, replacing earlier output), with the
columns of the landing tables in the given folder, then reads the files back
and reports rows, orphans and out-of-domain rows per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorteio import AS_OF
from sorteio.functions import age_band
from sorteio.operators import synthetic as gen
from sorteio.session import fresh_location
from sorteio.sources import csv_io
from sorteio.sources.landing import read_table
from sorteio.schemas import data_type

TYPES = {
    "clientes": {"id": "bigint", "nome": "string", "estado": "string", "idade": "int", "faixa_etaria": "string",
                 "renda_mensal": "decimal(12,2)", "data_inicio": "date", "cpf_cnpj": "string"},
    "contratos": {"id": "bigint", "cliente_id": "bigint", "valor_mensal": "decimal(12,2)", "data_inicio": "date",
                  "status": "string", "tipo_titulo": "string"},
    "premios": {"id": "bigint", "contrato_id": "bigint", "data_premio": "date", "valor": "decimal(12,2)"},
    "resgates": {"id": "bigint", "contrato_id": "bigint", "data_resgate": "date", "valor": "decimal(12,2)"},
}


def _columns(spark: SparkSession, folder: str, table: str) -> list[str]:
    names = read_table(spark, folder, table).columns
    return [c for c in names if c not in ("arquivo", "linha")]


def _shape(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast(TYPES[table].get(c, "string"))).alias(c)
                       for c in columns])


def _schema(columns: list[str], table: str):
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, data_type(TYPES[table].get(c, "string"))) for c in columns])


def _between(c: Column, lo: Column, hi: Column) -> Column:
    return c.isNotNull() & (c >= lo) & (c <= hi)


def summary(spark: SparkSession, frames: dict[str, DataFrame], n: dict[str, int], as_of: str) -> DataFrame:
    """Rows, orphans and out-of-domain rows per generated table."""
    end = F.to_date(F.lit(as_of))
    c, k, p, r = frames["clientes"], frames["contratos"], frames["premios"], frames["resgates"]
    base = F.array(*[F.lit(v) for v in gen.INCOMES])
    income_ok = F.exists(base, lambda b: (F.col("renda_mensal") >= b - 500) & (F.col("renda_mensal") <= b + 500)) & \
        (F.col("renda_mensal") == F.floor("renda_mensal"))
    c_ok = (_between(F.col("id"), F.lit(1), F.lit(n["clientes"])) & F.col("nome").isNotNull()
            & F.col("estado").isin(*gen.STATES) & _between(F.col("idade"), F.lit(18), F.lit(75))
            & F.col("faixa_etaria").eqNullSafe(age_band(F.col("idade"))) & F.coalesce(income_ok, F.lit(False))
            & _between(F.col("data_inicio"), F.add_months(end, -24), end))
    k_ok = (_between(F.col("id"), F.lit(1001), F.lit(1000 + n["contratos"]))
            & F.col("valor_mensal").isin(*gen.PAYMENTS) & _between(F.col("data_inicio"), F.add_months(end, -18), end)
            & F.col("status").isin(*[s for s, _ in gen.STATUS_WEIGHTS]) & F.col("tipo_titulo").isin(*gen.BOND_TYPES))
    p_ok = (_between(F.col("id"), F.lit(1), F.lit(n["premios"])) & _between(F.col("valor"), F.lit(1000), F.lit(150000))
            & _between(F.col("data_premio"), F.add_months(end, -12), end))
    status = k.select(F.col("id").alias("contrato_id"), F.col("status").alias("_status"))
    r2 = r.join(status, "contrato_id", "left")
    r_ok = (_between(F.col("id"), F.lit(1), F.lit(n["resgates"])) & _between(F.col("valor"), F.lit(200), F.lit(8000))
            & _between(F.col("data_resgate"), F.add_months(end, -8), end) & (F.col("_status") == "RESGATADO"))

    def stats(name, df, ok, ref=None, parent=None):
        orphan = F.lit(0)
        if ref is not None:
            df = df.join(parent.select(F.col("id").alias(ref), F.lit(True).alias("_p")), ref, "left")
            orphan = F.when(F.col(ref).isNull() | F.col("_p").isNull(), 1).otherwise(0)
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.sum(orphan).cast("bigint").alias("orphans"),
                      F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("out_of_domain"))

    parts = [stats("clientes", c, c_ok), stats("contratos", k, k_ok, "cliente_id", c),
             stats("premios", p, p_ok, "contrato_id", k), stats("resgates", r2, r_ok, "contrato_id", k)]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select("table_name", "rows", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
                      "out_of_domain")


def generate(spark: SparkSession, folder: str, output: str, n_customers: int = 250, n_contracts: int = 600,
             n_prizes: int = 249, n_redemptions: int = 199, seed: int = 42, as_of: str = AS_OF) -> DataFrame:
    """Generate, write as headered CSV and summarise what the files hold."""
    frames = {"clientes": gen.customers(spark, n_customers, seed, as_of),
              "contratos": gen.contracts(spark, n_contracts, n_customers, seed, as_of)}
    frames["premios"] = gen.prizes(spark, n_prizes, n_contracts, seed, as_of)
    frames["resgates"] = gen.redemptions(spark, n_redemptions, frames["contratos"], seed, as_of)
    back = {}
    for table, df in frames.items():
        cols = _columns(spark, folder, table)
        path = f"{output.rstrip('/')}/{table}.csv"
        csv_io.write_csv(_shape(df, cols, table), path)
        back[table] = csv_io.read_csv(spark, path, _schema(cols, table))
    n = {"clientes": n_customers, "contratos": n_contracts, "premios": n_prizes, "resgates": n_redemptions}
    return summary(spark, back, n, as_of)


def generate_synthetic_dataset(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The original generator's sizes: 250 customers, 600 contracts, 249 prizes, 199 redemptions."""
    return generate(spark, folder, output or fresh_location(spark, "synthetic"))
