"""The way from landing rows to the monthly overview of the dashboard."""

from __future__ import annotations

import pytest

from sorteio.plans import overview
from sorteio.sources import publish
from tests.compare import assert_same_rows


@pytest.mark.parametrize("rows", ["sf_small", "odd_dir"])
def test_overview_equals_sql(spark, request, rows):
    folder = request.getfixturevalue(rows)
    assert_same_rows(overview.dashboard_refresh(spark, folder), folder, overview.DASHBOARD_REFRESH_SQL)
