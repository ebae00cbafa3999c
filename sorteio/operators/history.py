"""Versions of records that are sent again when they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorteio.functions import landing_day
from sorteio.operators.clean import clean
from sorteio.operators.dedup import ORDER

CONTRACT_VALUES = ["cliente_id", "valor_mensal", "data_inicio", "status", "tipo_titulo"]


def versions(rows: DataFrame, entity: str, values: list[str]) -> DataFrame:
    """One row per version of each id: ``id, versao``, the values, ``valido_de, valido_ate, atual``.

    Of an id's rows on one landing day the last one counts. A version begins with
    the first of them and whenever a cleaned value differs from the day before it
    in line (NULL equals NULL); it lasts until the day before the next version.
    Rows without an id or a landing day are left out.

    Rows are reduced per id and day before they are compared, so the comparison
    sees at most one row per landing day however often an id is sent.
    """
    day = landing_day("arquivo")
    last = (rows.where(F.col("id").isNotNull() & day.isNotNull()).groupBy("id", day.alias("valido_de"))
            .agg(F.max(F.struct(*ORDER, *values)).alias("last")))
    daily = clean(last.select("id", "valido_de", *[F.col(f"last.{c}").alias(c) for c in values]), entity)
    days = Window.partitionBy("id").orderBy("valido_de")
    begins = (F.row_number().over(days) == 1)
    for c in values:
        begins = begins | ~F.col(c).eqNullSafe(F.lag(c).over(days))
    begun = daily.withColumn("_begins", begins).where("_begins")
    until = F.date_sub(F.lead("valido_de").over(days), 1)
    return begun.select("id", F.row_number().over(days).cast("int").alias("versao"), *values, "valido_de",
                        until.alias("valido_ate"), until.isNull().alias("atual"))
