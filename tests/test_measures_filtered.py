"""Dashboard measures under slicers."""

from __future__ import annotations

from sorteio.plans import dashboard
from tests.compare import assert_same_rows


def test_slicers_equal_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_rows(dashboard.measures_filtered(spark, folder), folder, dashboard.MEASURES_FILTERED_SQL)


def test_without_slicers_all_contracts_count(spark, sf_small):
    by_type = dashboard.measures_filtered(spark, sf_small, None, None, None).collect()
    whole = dashboard.bi_measures(spark, sf_small).first()
    for c in ("contratos", "ativos", "encerrados", "valor_total", "valor_ativo"):
        assert sum(r[c] or 0 for r in by_type) == whole[c]
