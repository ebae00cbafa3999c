"""Report and measure jobs against their SQL restatements."""

from __future__ import annotations

import pytest

from sorteio.operators import clean as clean_mod
from sorteio.plans import dashboard, reporting
from tests.compare import assert_same_rows

CASES = [
    (reporting.clean_contracts, clean_mod.CLEAN_CONTRACTS_SQL),
    (reporting.clean_customers, clean_mod.CLEAN_CUSTOMERS_SQL),
    (reporting.clean_prizes, clean_mod.CLEAN_PRIZES_SQL),
    (reporting.clean_redemptions, clean_mod.CLEAN_REDEMPTIONS_SQL),
    (reporting.monthly_contributions, reporting.MONTHLY_CONTRIBUTIONS_SQL),
    (reporting.contracts_by_age_band, reporting.CONTRACTS_BY_AGE_BAND_SQL),
    (reporting.avg_value_by_bond_type, reporting.AVG_VALUE_BY_BOND_TYPE_SQL),
    (reporting.summary_indicators, reporting.SUMMARY_INDICATORS_SQL),
    (reporting.top_customers, reporting.TOP_CUSTOMERS_SQL),
    (reporting.contract_customer_wide, reporting.CONTRACT_CUSTOMER_WIDE_SQL),
    (reporting.monthly_prizes_and_redemptions, reporting.MONTHLY_PRIZES_AND_REDEMPTIONS_SQL),
    (dashboard.bi_measures, dashboard.BI_MEASURES_SQL),
    (dashboard.measures_by_status, dashboard.MEASURES_BY_STATUS_SQL),
    (dashboard.measures_by_state, dashboard.MEASURES_BY_STATE_SQL),
    (dashboard.measures_by_customer, dashboard.MEASURES_BY_CUSTOMER_SQL),
    (dashboard.measures_by_start_month, dashboard.MEASURES_BY_START_MONTH_SQL),
    (dashboard.measures_by_bond_type_and_age_band, dashboard.MEASURES_BY_BOND_TYPE_AND_AGE_BAND_SQL),
    (dashboard.measures_by_quarter, dashboard.MEASURES_BY_QUARTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
