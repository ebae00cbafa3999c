"""Yearly statements: what each holder paid in, won and redeemed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorteio.functions import month_number
from sorteio.operators.report import ACTIVE


def payments_in_year(versions: DataFrame, year: int) -> DataFrame:
    """Per contract: its present holder and what it paid in ``year`` (``id, cliente_id, pagou, valor``).

    ``versions`` is the history of contracts. A month is paid by the version that
    holds on its last day, or by the first one if that begins later. The number of
    months a version pays is the length of a span, so payments are never expanded.
    """
    january = year * 12
    held_from = F.when(F.col("versao") > 1, month_number("valido_de"))
    held_to = month_number(F.date_add("valido_ate", 1)) - 1
    # greatest and least skip NULLs: the first version has no beginning, the last no end.
    months = F.least(F.lit(january + 11), held_to) - F.greatest(F.lit(january), held_from, month_number("data_inicio")) + 1
    pays = (F.col("status") == ACTIVE) & F.col("valor_mensal").isNotNull() & F.col("data_inicio").isNotNull() & (months > 0)
    return versions.groupBy("id").agg(
        F.max(F.when(F.col("atual"), F.col("cliente_id"))).alias("cliente_id"),
        F.coalesce(F.max(F.when(pays, 1)), F.lit(0)).alias("pagou"),
        F.sum(F.when(pays, F.col("valor_mensal") * months)).alias("valor"))


def annual_statements(versions: DataFrame, prizes: DataFrame, redemptions: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """One row per holder with a payment, prize or redemption in ``year``.

    Prizes and redemptions count by their own date and go to the present holder of
    their contract; those without a contract are left out. Each input is summed per
    contract before it is joined, and contracts per holder before names are added,
    so a holder of very many contracts costs no more than one row per task.
    """
    def in_year(events: DataFrame, date: str, name: str) -> DataFrame:
        return (events.where((F.year(date) == year) & F.col("contrato_id").isNotNull()).groupBy(F.col("contrato_id").alias("id"))
                .agg(F.coalesce(F.sum("valor"), F.lit(0)).alias(name)))

    per_contract = (payments_in_year(versions, year).where(F.col("cliente_id").isNotNull())
                    .join(in_year(prizes, "data_premio", "premios"), "id", "left")
                    .join(in_year(redemptions, "data_resgate", "resgates"), "id", "left")
                    .where((F.col("pagou") == 1) | F.col("premios").isNotNull() | F.col("resgates").isNotNull()))
    per_holder = per_contract.groupBy("cliente_id").agg(
        F.sum("pagou").alias("contratos"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(n) for c, n in
          (("valor", "contribuicoes"), ("premios", "premios"), ("resgates", "resgates"))])
    digits = F.regexp_replace("cpf_cnpj", "[^0-9]", "")
    names = customers.select(F.col("id").alias("cliente_id"), "nome", F.when(digits != "", digits).alias("documento"))
    return (per_holder.join(names, "cliente_id", "left")
            .select("cliente_id", "nome", "documento", "contratos", "contribuicoes", "premios", "resgates"))
