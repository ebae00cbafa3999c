"""A portfolio without personal data: secret keys in place of ids, and no rare attributes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorteio.functions import month_start
from sorteio.operators.lookup import lookup

ATTRIBUTES = ["estado", "faixa_etaria"]


def secret_key(value: Column, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of an id as lowercase hex; NULL stays NULL.

    The same id gets unlike keys under another ``purpose`` or secret. The two padded
    forms of the secret are part of the query plan, so plans and event logs of the
    job need the same protection as the secret.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{purpose}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def protected_attributes(contracts: DataFrame, customers: DataFrame, smallest: int) -> DataFrame:
    """State and age band of each customer who holds contracts, hidden where too few share them.

    Columns ``cliente_id, estado, faixa_etaria, _released``. Both attributes are NULL
    where fewer than ``smallest`` customers have the pair. If those who then show
    no attribute are fewer than ``smallest`` themselves, they are not released.
    """
    holders = contracts.where(F.col("cliente_id").isNotNull()).select(F.col("cliente_id").alias("id")).distinct()
    holding = customers.select("id", *ATTRIBUTES).join(holders, "id", "left_semi")
    pairs = holding.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    shown = (F.col("n") >= smallest) & F.coalesce(*ATTRIBUTES).isNotNull()
    hidden = pairs.where(~shown).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    common = pairs.where(shown).select(*[F.col(c).alias(f"_{c}") for c in ATTRIBUTES], F.lit(True).alias("_shown"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTRIBUTES]
    return holding.join(common, same, "left").select(
        F.col("id").alias("cliente_id"), *[F.col(f"_{c}").alias(c) for c in ATTRIBUTES],
        (F.col("_shown").isNotNull() | F.lit(hidden >= smallest)).alias("_released"))


def anonymised_contracts(contracts: DataFrame, customers: DataFrame, prizes: DataFrame, redemptions: DataFrame,
                         secret: bytes, smallest: int = 10) -> DataFrame:
    """One row per contract under secret keys, with its number of prizes and redemptions.

    Names, documents, incomes, exact ages and exact dates are left out; see
    ``protected_attributes`` for what remains of the customer. Contracts without a
    customer row stay, without attributes.
    """
    def counted(events: DataFrame, name: str) -> DataFrame:
        return events.where(F.col("contrato_id").isNotNull()).groupBy(F.col("contrato_id").alias("id")).agg(F.count(F.lit(1)).alias(name))

    rows = contracts.join(counted(prizes, "premios"), "id", "left").join(counted(redemptions, "resgates"), "id", "left")
    rows = lookup(rows, protected_attributes(contracts, customers, smallest), "cliente_id")
    return rows.where(F.coalesce("_released", F.lit(True))).select(
        secret_key(F.col("id"), secret, "contrato").alias("chave_contrato"), secret_key(F.col("cliente_id"), secret, "cliente").alias("chave_cliente"),
        *ATTRIBUTES, month_start("data_inicio").alias("mes_inicio"), "valor_mensal", "status", "tipo_titulo",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("premios", "resgates")])
