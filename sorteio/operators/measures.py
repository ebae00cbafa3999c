"""The eight dashboard measures, overall and under any slicing.

Measures, over contracts (first cleaned row per id) and their prizes and
redemptions:

* ``contratos``   number of contracts
* ``ativos``      contracts with status exactly ``ATIVO``
* ``encerrados``  contracts with status ``CANCELADO`` or ``RESGATADO``
* ``valor_total`` sum of ``valor_mensal``
* ``valor_ativo`` that sum over ``ATIVO`` contracts
* ``valor_medio`` ``valor_total / contratos`` (NULL amounts count in the divisor)
* ``premios_pagos`` sum of prize amounts
* ``taxa_resgate``  distinct redeemed contract ids (a NULL id is one value) / contratos

Slicing follows the dashboard's relationships: customer -> contract -> prize
and redemption. Facts whose contract is missing fall in the NULL group.

Plan: prizes and redemptions are reduced to one row per ``contrato_id``
first, then joined to contracts on the contract id (unique, so no skew), then
reduced again to additive components per holder and contract attributes
before any customer attribute is joined. The customer join therefore carries
a few rows per customer, whatever share of all contracts one customer holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorteio.operators.report import ACTIVE, CLOSED

MEASURES = ["contratos", "ativos", "encerrados", "valor_total", "valor_ativo", "valor_medio",
            "premios_pagos", "taxa_resgate"]

# Additive parts the measures are assembled from.
_PARTS = ["n_contracts", "n_active", "n_closed", "sum_value", "sum_active", "sum_prizes", "n_redeemed"]

CUSTOMER_DIMS = {"estado", "faixa_etaria", "nome", "idade", "renda_mensal"}


def facts_per_contract(prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """One row per ``contrato_id`` (NULL included): prize total and redeemed flag."""
    p = prizes.select("contrato_id", F.col("valor").alias("premio"), F.lit(0).alias("resg"))
    r = redemptions.select("contrato_id", F.lit(None).cast("decimal(12,2)").alias("premio"),
                           F.lit(1).alias("resg"))
    return (p.unionByName(r).groupBy("contrato_id")
            .agg(F.sum("premio").alias("premio_total"), F.max("resg").alias("redeemed")))


def contract_facts(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame,
                   contract_cols: list[str]) -> DataFrame:
    """Contracts with their fact totals, plus one row per orphan fact key.

    Orphan rows (fact keys matching no contract) have NULL contract columns.
    """
    facts = facts_per_contract(prizes, redemptions)
    cols = sorted(set(contract_cols) | {"id", "status", "valor_mensal"})
    c = contracts.select(*cols).withColumn("_is_contract", F.lit(True))
    j = c.join(facts, c["id"] == facts["contrato_id"], "full_outer")
    return j.select(*[c[x] for x in cols], F.coalesce(F.col("_is_contract"), F.lit(False)).alias("_is_contract"),
                    "premio_total", F.coalesce(F.col("redeemed"), F.lit(0)).alias("redeemed"))


def _parts() -> list[Column]:
    is_c = F.col("_is_contract")
    return [
        F.count(F.when(is_c, 1)).alias("n_contracts"),
        F.count(F.when(is_c & (F.col("status") == ACTIVE), 1)).alias("n_active"),
        F.count(F.when(is_c & F.col("status").isin(*CLOSED), 1)).alias("n_closed"),
        F.sum("valor_mensal").alias("sum_value"),
        F.sum(F.when(F.col("status") == ACTIVE, F.col("valor_mensal"))).alias("sum_active"),
        F.sum("premio_total").alias("sum_prizes"),
        F.count(F.when(F.col("redeemed") == 1, 1)).alias("n_redeemed"),
    ]


def _merge_parts() -> list[Column]:
    return [F.sum(p).alias(p) for p in _PARTS]


def _finish(parts: DataFrame, dims: list[str]) -> DataFrame:
    n = F.col("n_contracts")
    total = F.col("sum_value").cast("decimal(22,2)")
    return parts.select(
        *dims,
        n.cast("bigint").alias("contratos"),
        F.col("n_active").cast("bigint").alias("ativos"),
        F.col("n_closed").cast("bigint").alias("encerrados"),
        total.alias("valor_total"),
        F.col("sum_active").cast("decimal(22,2)").alias("valor_ativo"),
        F.when(n > 0, (total / n).cast("double")).alias("valor_medio"),
        F.col("sum_prizes").cast("decimal(22,2)").alias("premios_pagos"),
        F.when(n > 0, (F.col("n_redeemed") / n).cast("double")).otherwise(F.lit(0.0)).alias("taxa_resgate"),
    )


def measures_by(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame,
                dims: dict[str, Column], customers: DataFrame | None = None,
                contract_cols: list[str] | None = None) -> DataFrame:
    """The eight measures per group of ``dims``.

    ``dims`` maps output names to expressions over contract columns and, when
    ``customers`` is given, over customer columns named in ``CUSTOMER_DIMS``.
    ``contract_cols`` lists the contract columns those expressions use.
    """
    contract_cols = list(contract_cols or [])
    needs_customer = customers is not None
    base_cols = contract_cols + (["cliente_id"] if needs_customer else [])
    cf = contract_facts(contracts, prizes, redemptions, base_cols)
    if not needs_customer:
        grouped = cf.groupBy(*[e.alias(n) for n, e in dims.items()]).agg(*_parts())
        return _finish(grouped, list(dims))
    # Reduce to one row per holder and contract-level key before the customer join.
    keep = sorted(set(contract_cols) - {"cliente_id"})
    per_holder = cf.groupBy("cliente_id", *keep).agg(*_parts())
    cust = customers.select(F.col("id").alias("cliente_id"),
                            *[c for c in customers.columns if c in CUSTOMER_DIMS])
    joined = per_holder.join(cust, "cliente_id", "left")
    grouped = joined.groupBy(*[e.alias(n) for n, e in dims.items()]).agg(*_merge_parts())
    return _finish(grouped, list(dims))


def overall_measures(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """The eight measures over the whole portfolio, one row.

    Three global aggregates, each combined map-side; only the distinct count
    of redeemed contract ids shuffles, and only by that id.
    """
    c = contracts.agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count(F.when(F.col("status") == ACTIVE, 1)).alias("n_active"),
        F.count(F.when(F.col("status").isin(*CLOSED), 1)).alias("n_closed"),
        F.sum("valor_mensal").alias("sum_value"),
        F.sum(F.when(F.col("status") == ACTIVE, F.col("valor_mensal"))).alias("sum_active"),
        F.lit(1).alias("_k"))
    p = prizes.agg(F.sum("valor").alias("sum_prizes"), F.lit(1).alias("_k"))
    r = (redemptions.select("contrato_id").distinct()
         .agg(F.count(F.lit(1)).alias("n_redeemed"), F.lit(1).alias("_k")))
    # Each side is a global aggregate with exactly one row.
    parts = c.join(F.broadcast(p), "_k").join(F.broadcast(r), "_k")
    return _finish(parts, [])


def measures_by_status(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Measures per status; status-filtered measures keep their overall values.

    On the dashboard, ``ativos``, ``encerrados`` and ``valor_ativo`` replace
    the status slice with their own status condition, so every group shows
    the portfolio-wide figure.
    """
    by = measures_by(contracts, prizes, redemptions, {"status": F.col("status")}, contract_cols=["status"])
    overall = (contracts.agg(
        F.count(F.when(F.col("status") == ACTIVE, 1)).alias("all_active"),
        F.count(F.when(F.col("status").isin(*CLOSED), 1)).alias("all_closed"),
        F.sum(F.when(F.col("status") == ACTIVE, F.col("valor_mensal"))).cast("decimal(22,2)").alias("all_value_active"))
        .withColumn("_k", F.lit(1)))
    # ``overall`` is a global aggregate: one row.
    j = by.withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
    return j.select("status", "contratos", F.col("all_active").alias("ativos"),
                    F.col("all_closed").alias("encerrados"), "valor_total",
                    F.col("all_value_active").alias("valor_ativo"), "valor_medio",
                    "premios_pagos", "taxa_resgate")


def measures_filtered(contracts: DataFrame, prizes: DataFrame, redemptions: DataFrame, dims: list[str],
                      contract_filter: Column | None = None, status_filter: Column | None = None,
                      holders: DataFrame | None = None) -> DataFrame:
    """The eight measures per ``dims`` (contract columns) as a dashboard shows them under slicers.

    ``contract_filter`` and ``status_filter`` are conditions on contract columns;
    ``holders`` has the ids of the customers that pass the customer slicers. A
    slicer left out lets everything pass. ``ativos``, ``encerrados`` and
    ``valor_ativo`` have a status condition of their own that takes the place of
    ``status_filter``. Prizes and redemptions count only with a contract that
    passes everything; others are left out. A group needs a contract that passes
    all slicers but that on status.

    Contracts are added up per holder before the holders are looked up, so one
    customer with very many contracts is a few rows in that join.
    """
    if contract_filter is not None:
        contracts = contracts.where(contract_filter)
    chosen = F.lit(True) if status_filter is None else F.coalesce(status_filter, F.lit(False))
    facts = facts_per_contract(prizes, redemptions)
    cols = sorted({"id", "status", "valor_mensal", *dims} | ({"cliente_id"} if holders is not None else set()))
    rows = contracts.select(*cols, chosen.alias("_chosen")).join(facts, F.col("id") == F.col("contrato_id"), "left")
    keys = [*dims, *(["cliente_id"] if holders is not None else [])]
    active = F.col("status") == ACTIVE
    parts = rows.groupBy(*keys).agg(
        F.count_if("_chosen").alias("n_contracts"), F.count_if(active).alias("n_active"),
        F.count_if(F.col("status").isin(*CLOSED)).alias("n_closed"),
        F.sum(F.when(F.col("_chosen"), F.col("valor_mensal"))).alias("sum_value"),
        F.sum(F.when(active, F.col("valor_mensal"))).alias("sum_active"),
        F.sum(F.when(F.col("_chosen"), F.col("premio_total"))).alias("sum_prizes"),
        F.count_if(F.col("_chosen") & (F.col("redeemed") == 1)).alias("n_redeemed"))
    if holders is not None:
        parts = parts.join(holders.select(F.col("id").alias("cliente_id")), "cliente_id", "left_semi").groupBy(*dims).agg(*_merge_parts())
    return _finish(parts, dims)
