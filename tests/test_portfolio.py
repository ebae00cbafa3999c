"""Contract history, balances, constant prices and cohorts, against SQL and month-by-month sums."""

from __future__ import annotations

import datetime

import pytest

from sorteio.operators import valuation
from sorteio.operators.history import CONTRACT_VALUES, versions
from sorteio.plans import history, portfolio
from sorteio.session import fresh_database
from tests.compare import assert_same_rows

DATE = datetime.date


@pytest.mark.parametrize("rows", ["sf_small", "odd_dir"])
def test_history_and_cohorts_equal_sql(spark, request, rows):
    folder = request.getfixturevalue(rows)
    assert_same_rows(history.contract_versions(spark, folder), folder, history.CONTRACT_HISTORY_SQL)
    assert_same_rows(portfolio.redemption_cohorts(spark, folder), folder, portfolio.REDEMPTION_COHORTS_SQL)


def test_history_keeps_returning_values_apart(spark):
    # Made-up contract rows: re-sent unchanged, changed twice in a day, and changed back.
    rows = [(1, 7, "50", "2024-01-01", s, None, f"contratos_{day}_000.csv", n) for day, n, s in
            [("20240102", 2, "ATIVO"), ("20240105", 2, " ATIVO "), ("20240109", 2, "X"), ("20240109", 3, "CANCELADO"),
             ("20240109", 3, "CANCELADO"), ("20240201", 2, "ATIVO")]]
    df = spark.createDataFrame(rows, "id long, cliente_id long, valor_mensal string, data_inicio string, status string, tipo_titulo string, arquivo string, linha long")
    got = [(r.versao, r.status, r.valido_de, r.valido_ate, r.atual) for r in versions(df, "contratos", CONTRACT_VALUES).orderBy("versao").collect()]
    assert got == [(1, "ATIVO", DATE(2024, 1, 2), DATE(2024, 1, 8), False), (2, "CANCELADO", DATE(2024, 1, 9), DATE(2024, 1, 31), False),
                   (3, "ATIVO", DATE(2024, 2, 1), None, True)]


def test_stored_history_has_one_current_version_and_reruns_alike(spark, sf_small):
    db = fresh_database(spark, "history")
    first = history.contract_history(spark, sf_small, db).collect()
    again = history.contract_history(spark, sf_small, db)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    current = [r.id for r in first if r.atual]
    assert len(current) == len(set(current)) == len({r.id for r in first})
    by_id: dict = {}
    for r in sorted(first, key=lambda r: (r.id, r.versao)):
        before = by_id.get(r.id)
        assert before is None or before.valido_ate + datetime.timedelta(1) == r.valido_de
        by_id[r.id] = r


def test_balances_equal_a_sum_over_payments(spark):
    rates = {DATE(2024, 10, 1): 0.01, DATE(2024, 12, 1): 0.02}  # none in November
    starts = [DATE(2024, 9, 30), DATE(2024, 10, 1), DATE(2024, 12, 31), DATE(2025, 1, 1), None]
    rows = [(i, 1, "100.00", s, "ATIVO") for i, s in enumerate(starts)] + [(8, 1, None, starts[0], "ATIVO"), (9, 1, "5", starts[0], "ativo")]
    df = spark.createDataFrame(rows, "id long, cliente_id long, valor_mensal string, data_inicio date, status string").withColumn(
        "valor_mensal", valuation.F.col("valor_mensal").cast("decimal(12,2)"))
    monthly = spark.createDataFrame(list(rates.items()), "competencia date, cdi_am double")
    got = {r.id: r for r in valuation.active_balances(df, monthly, "2024-12-31").collect()}
    assert set(got) == {0, 1, 2}
    for i, r in got.items():
        months = [DATE(2024, m, 1) for m in range(starts[i].month, 13)]
        owed = 0.0
        for m in months:
            grown = 100.0
            for later in months:
                if later >= m:
                    grown *= 1 + rates.get(later, 0)
            owed += grown
        assert (r.parcelas, r.total_pago) == (len(months), 100 * len(months)) and r.saldo == pytest.approx(owed)
    assert {r.saldo for r in valuation.active_balances(df, monthly.limit(0), "2024-12-31").collect()} == {None}


def test_constant_prices_with_a_gap_and_a_tie(spark):
    months = [DATE(2024, m, 1) for m in range(1, 9)] + [None]
    monthly = spark.createDataFrame([(m, 100) for m in months], "mes date, total_mensal long")
    seen = [(DATE(2024, 2, 5), 1.0), (DATE(2024, 4, 2), 3.0), (DATE(2024, 5, 9), 9.0), (DATE(2024, 5, 3), 2.0), (DATE(2024, 5, 3), 1.0), (DATE(2024, 6, 1), 10.0)]
    inflation = spark.createDataFrame(seen, "data date, ipca_am double")
    got = {r.mes.month: (r.ipca_am, r.fator) for r in valuation.constant_prices(monthly, inflation).collect()}
    assert got[6] == (10.0, 1.0) and got[5] == (1.0, pytest.approx(1.1)) and got[4] == (3.0, pytest.approx(1.1 * 1.01))
    assert got[3] == (None, pytest.approx(1.1 * 1.01 * 1.03))  # every later month is known
    assert got[2] == (1.0, None) and got[1] == (None, None) and got[7] == (None, None) and got[8] == (None, None)
    assert {r.fator for r in valuation.constant_prices(monthly, inflation.limit(0)).collect()} == {None}


def test_jobs_on_the_landing_tables(spark, sf_small):
    balances = portfolio.active_contract_balances(spark, sf_small)
    assert balances.where("saldo < total_pago or saldo is null or parcelas < 1").count() == 0 and balances.count() > 0
    prices = portfolio.contributions_in_constant_prices(spark, sf_small).collect()
    assert sum(r.fator == 1.0 for r in prices) <= 1 and any(r.total_real for r in prices)
