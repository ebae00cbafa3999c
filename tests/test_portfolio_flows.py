"""Monthly movements, yearly statements, forecasts and the extract without personal data."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict

import pytest

from sorteio.operators import anonymise, entities
from sorteio.operators.movements import EXITS, portfolio_movements
from sorteio.plans import portfolio
from tests.compare import assert_same_rows


@pytest.mark.parametrize("rows", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (portfolio.portfolio_movements, portfolio.PORTFOLIO_MOVEMENTS_SQL),
    (portfolio.holder_annual_statements, portfolio.HOLDER_ANNUAL_STATEMENTS_SQL),
    (portfolio.redemption_forecast, portfolio.REDEMPTION_FORECAST_SQL)])
def test_jobs_equal_sql(spark, request, rows, job, sql):
    folder = request.getfixturevalue(rows)
    assert_same_rows(job(spark, folder), folder, sql)


def test_movements_balance_and_name_each_change(spark):
    # Made-up history: one contract leaves and returns at another price, one turns NULL, one is repriced.
    rows = [(1, 1, "ATIVO", 10, "2024-01-05"), (1, 2, "CANCELADO", 12, "2024-02-10"), (1, 3, "ATIVO", 15, "2024-04-01"),
            (2, 1, "ATIVO", 5, "2024-01-31"), (2, 2, None, 5, "2024-03-01"), (3, 1, "X", 7, "2024-01-01"), (3, 2, "ATIVO", None, "2024-02-01"),
            (3, 3, "ATIVO", 9, "2024-04-02"), (3, 4, "ATIVO", 8, "2024-04-30")]
    versions = spark.createDataFrame(rows, "id long, versao int, status string, v int, d string").selectExpr(
        "id", "versao", "status", "cast(v as decimal(12,2)) valor_mensal", "cast(d as date) valido_de")
    got = {(r.mes.month, r.movimento): (r.contratos, int(r.valor)) for r in portfolio_movements(versions).collect()}
    assert len(got) == 4 * 8
    assert {k: v for k, v in got.items() if v != (0, 0)} == {
        (1, "novo"): (2, 15), (1, "fechamento"): (2, 15), (2, "abertura"): (2, 15), (2, "cancelado"): (1, 10), (2, "retorno"): (1, 0), (2, "fechamento"): (2, 5),
        (3, "abertura"): (2, 5), (3, "outra_saida"): (1, 5), (3, "fechamento"): (1, 0), (4, "abertura"): (1, 0), (4, "retorno"): (1, 15),
        (4, "reajuste"): (1, 8), (4, "fechamento"): (2, 23)}
    assert all(got[m, "fechamento"][0] == got[m, "abertura"][0] + got[m, "novo"][0] + got[m, "retorno"][0] - sum(got[m, e][0] for e in EXITS) for m in range(1, 5))
    assert portfolio_movements(versions.limit(0)).count() == 0


def test_keys_are_hmacs_and_differ_by_purpose(spark):
    secret = b"made up for this test"
    row = spark.range(7, 8).select(*[anonymise.secret_key(anonymise.F.col("id"), s, "contrato") for s in (secret, secret * 9)],
                                   anonymise.secret_key(anonymise.F.lit(None).cast("long"), secret, "contrato")).first()
    assert list(row) == [hmac.new(s, b"contrato:7", hashlib.sha256).hexdigest() for s in (secret, secret * 9)] + [None]


@pytest.mark.parametrize("smallest", [3, 10, 10_000])
def test_extract_shows_no_rare_pair(spark, sf_small, smallest):
    secret = b"made up for this test"
    got = portfolio.anonymised_extract(spark, sf_small, secret, smallest).collect()
    contracts = entities.contracts(spark, sf_small, "cliente_id").collect()
    people = {r.id: (r.estado, r.faixa_etaria) for r in entities.customers(spark, sf_small, "estado", "faixa_etaria").collect()}
    sizes = Counter(people[c] for c in {r.cliente_id for r in contracts} & set(people))
    shown = {p for p, n in sizes.items() if n >= smallest and p != (None, None)}
    hidden = sum(n for p, n in sizes.items() if p not in shown)
    wanted = [r.id for r in contracts if r.cliente_id not in people or people[r.cliente_id] in shown or hidden >= smallest]
    assert sorted(r.chave_contrato for r in got) == sorted(hmac.new(secret, b"contrato:%d" % i, hashlib.sha256).hexdigest() for i in wanted)
    holders = defaultdict(set)
    for r in got:
        holders[r.estado, r.faixa_etaria].add(r.chave_cliente)
    assert set(holders) - {(None, None)} == shown and all(len(holders[p]) >= smallest for p in shown)


def test_forecast_counts_contracts_once(spark, sf_small):
    plan = portfolio.redemption_forecast(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan  # the grid is kept, so that no later step reads the tables again
