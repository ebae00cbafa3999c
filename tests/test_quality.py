"""Quality jobs against their SQL restatements, plus approximate-aggregate error bounds."""

from __future__ import annotations

import math

import pytest

from sorteio.plans import quality
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (quality.type_violations, quality.TYPE_VIOLATIONS_SQL),
    (quality.primary_key_violations, quality.PRIMARY_KEY_VIOLATIONS_SQL),
    (quality.foreign_key_violations, quality.FOREIGN_KEY_VIOLATIONS_SQL),
    (quality.age_band_mismatches, quality.AGE_BAND_MISMATCHES_SQL),
    (quality.conflicting_key_versions, quality.CONFLICTING_KEY_VERSIONS_SQL),
    (quality.fact_date_anomalies, quality.FACT_DATE_ANOMALIES_SQL),
    (quality.late_arrivals_by_file, quality.LATE_ARRIVALS_BY_FILE_SQL),
    (quality.late_parent_arrivals, quality.LATE_PARENT_ARRIVALS_SQL),
    (quality.repeated_redemptions, quality.REPEATED_REDEMPTIONS_SQL),
    (quality.redemption_value_by_status, quality.REDEMPTION_VALUE_BY_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_prize_quantiles_within_rank_error(spark, sf_mid):
    got = {r["mes"]: r for r in quality.prize_value_quantiles(spark, sf_mid).collect()}
    from sorteio.operators.clean import FIRST_CLEAN_CTES_SQL
    _, rows = duckdb_rows(sf_mid, FIRST_CLEAN_CTES_SQL + """
        SELECT CAST(date_trunc('month', data_premio) AS DATE), list(CAST(valor AS DOUBLE) ORDER BY valor)
        FROM first_premios WHERE data_premio IS NOT NULL AND valor IS NOT NULL GROUP BY 1""")
    assert len(rows) == len(got)
    for mes, values in rows:
        n = len(values)
        r = got[mes]
        assert r["premios"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= r[name] <= values[hi - 1], (mes, name)


def test_approx_distinct_customers_within_error(spark, sf_mid):
    got = {r["mes"]: r for r in quality.approx_distinct_customers_by_month(spark, sf_mid).collect()}
    from sorteio.operators.clean import FIRST_CLEAN_CTES_SQL
    _, rows = duckdb_rows(sf_mid, FIRST_CLEAN_CTES_SQL + """
        SELECT CAST(date_trunc('month', data_inicio) AS DATE), count(*), count(DISTINCT cliente_id)
        FROM first_contratos WHERE data_inicio IS NOT NULL AND cliente_id IS NOT NULL GROUP BY 1""")
    assert len(rows) == len(got)
    for mes, n, exact in rows:
        assert got[mes]["contratos"] == n
        tol = 1 if exact < 50 else 0.02 * exact
        assert abs(got[mes]["clientes"] - exact) <= tol
