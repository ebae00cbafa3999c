"""Properties: parsing rules against plain Python, measure laws and plan shape."""

from __future__ import annotations

import datetime
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sorteio.functions import parse_amount, parse_iso_date
from sorteio.plans import dashboard, quality, reporting

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")
TOKENS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def py_amount(text):
    if text is None:
        return None
    t = text.strip(WS)
    if t in TOKENS or not NUMBER.match(t):
        return None
    if Decimal(re.split("[eE]", t)[0]) == 0:
        return Decimal("0.00")  # also with an exponent that Decimal cannot hold
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 10 else None


amount_text = st.one_of(
    st.from_regex(NUMBER, fullmatch=True),
    st.sampled_from(["n/d", "1.234,56", "R$ 200", "NaN", " 150 ", " 1e3\t", "-", "", "12000000000",
                     "9999999999.995", "9999999999.994", "1.005", "-1.005", "0.004", "1e-400", "+.5",
                     "0E1000000000000000000"]),
    st.text(alphabet="0123456789.,eE+- \t", max_size=12),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [py_amount(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
                          st.sampled_from(["", " ", "T", "x"]), st.sampled_from(["", " ", "\t"])),
                min_size=1, max_size=30))
def test_iso_dates_match_python(spark, parts):
    texts = []
    for y, m, d, sep, pad in parts:
        t = f"{pad}{y:04d}-{m:02d}-{d:02d}"
        if sep in (" ", "T"):
            t += f"{sep}12:34:56"
        elif sep == "x":
            t += "x"
        texts.append(t + pad)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("t"))).collect()]
    expect = []
    for (y, m, d, sep, _), t in zip(parts, texts):
        try:
            expect.append(datetime.date(y, m, d) if sep != "x" else None)
        except ValueError:
            expect.append(None)
    assert got == expect


def test_kpi_sums_to_total_value(spark, sf_small):
    kpi = reporting.monthly_contributions(spark, sf_small).agg(F.sum("total_mensal")).first()[0]
    total = dashboard.bi_measures(spark, sf_small).first().valor_total
    by_month = dashboard.measures_by_start_month(spark, sf_small).agg(F.sum("contratos"), F.sum("valor_total")).first()
    assert kpi == total == by_month[1]
    assert by_month[0] == dashboard.bi_measures(spark, sf_small).first().contratos


def test_no_python_evaluation_in_plans(spark, sf_small):
    jobs = [reporting.monthly_contributions, reporting.contract_customer_wide, dashboard.measures_by_state,
            dashboard.measures_by_customer, quality.conflicting_key_versions, quality.type_violations]
    for job in jobs:
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
