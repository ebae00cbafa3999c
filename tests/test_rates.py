"""Rate-series jobs against a plain-Python decoding of the same payloads."""

from __future__ import annotations

import datetime
import json
import math
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from sorteio.operators import series
from sorteio.plans import rates
from sorteio.session import fresh_location
from sorteio.sources.series import decode_payloads, reject_reason

WS = ("\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DAY_FIRST = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def _reject_constant(_):
    raise ValueError("not strict JSON")


def brute_decode(payload: str):
    """Return (reason, elements) for one payload, following the documented rules."""
    t = payload.strip(WS)
    try:
        doc = json.loads(t, parse_constant=_reject_constant)
        valid = True
    except ValueError:
        doc, valid = None, False
    if t == "" or (valid and isinstance(doc, list) and not doc):
        return "empty", []
    if not valid:
        return "invalid_json", []
    if not isinstance(doc, list):
        return "not_a_list", []
    has = lambda k: any(isinstance(e, dict) and k in e for e in doc)
    if not (has("data") and has("valor")):
        return "missing_keys", []
    out = []
    for i, e in enumerate(doc):
        def text(k):
            if not isinstance(e, dict) or e.get(k) is None:
                return None
            v = e[k]
            return v if isinstance(v, str) else json.dumps(v)
        out.append((i, text("data"), text("valor")))
    return None, out


def brute_clean(data, valor):
    if data is None or valor is None:
        return None
    d, v = data.strip(WS), valor.strip(WS)
    m = DAY_FIRST.match(d)
    if not m or not NUMBER.match(v):
        return None
    try:
        day = datetime.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    return day, float(v)


def payload_rows(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT series_id, fetched_at, payload FROM '{folder}/serie_payloads.parquet'").fetchall()


@pytest.fixture(scope="module")
def brute(odd_dir):
    decoded, cleaned, reasons = [], [], {}
    for sid, at, payload in payload_rows(odd_dir):
        reason, elems = brute_decode(payload)
        for pos, d, v in elems:
            decoded.append((sid, at, pos, d, v))
            c = brute_clean(d, v)
            if c:
                cleaned.append((sid, at, pos, *c))
        ok = any(r[0] == sid and r[1] == at for r in cleaned)
        if reason or not ok:
            reasons[(sid, at)] = (reason or "no_valid_rows", len(payload))
    return decoded, cleaned, reasons


def test_decode_matches_brute_force(spark, odd_dir, brute):
    got = sorted(tuple(r) for r in rates.series_payload_decode(spark, odd_dir).collect())
    assert got == sorted(brute[0])


def test_clean_matches_brute_force(spark, odd_dir, brute):
    got = sorted(tuple(r) for r in rates.series_clean(spark, odd_dir).collect())
    assert got == sorted(brute[1])


def test_rejects_match_brute_force(spark, odd_dir, brute):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rates.series_payload_rejects(spark, odd_dir).collect()}
    assert got == brute[2]


def test_date_range_latest_and_conflicts(spark, odd_dir, brute):
    cleaned = brute[1]
    lo, hi = datetime.date(2024, 1, 1), datetime.date(2024, 6, 30)
    got = sorted(tuple(r) for r in rates.series_date_range(spark, odd_dir).collect())
    assert got == sorted(r for r in cleaned if lo <= r[3] <= hi)
    best = {}
    for sid, at, pos, d, v in cleaned:
        k = (sid, d)
        if k not in best or (at, pos) > best[k][0]:
            best[k] = ((at, pos), v)
    expect = []
    for sid in {k[0] for k in best}:
        dates = sorted((d for s, d in best if s == sid), reverse=True)[:5]
        expect += [(sid, i + 1, d, best[(sid, d)][1]) for i, d in enumerate(dates)]
    assert sorted(tuple(r) for r in rates.series_latest(spark, odd_dir).collect()) == sorted(expect)
    values = {}
    for sid, at, pos, d, v in cleaned:
        values.setdefault((sid, d), []).append((v, at))
    conflicts = sorted((sid, d, len({v for v, _ in vs}), min(v for v, _ in vs), max(v for v, _ in vs),
                        min(a for _, a in vs)) for (sid, d), vs in values.items() if len({v for v, _ in vs}) > 1)
    got = sorted(tuple(r) for r in rates.series_conflicting_observations(spark, odd_dir).collect())
    assert got == conflicts


def _frame(spark, rows):
    return spark.createDataFrame(rows, "series_id int, fetched_at timestamp, payload string")


def test_golden_cdi_payload(spark):
    # Made-up payload for the test: two rates in January, one in February,
    # an impossible date and a value that is not a number.
    payload = ('[{"data": "03/01/2024", "valor": "13.00"}, {"data": "02/01/2024", "valor": "12.00"},'
               ' {"data": "01/02/2024", "valor": "10.50"}, {"data": "31/02/2024", "valor": "9"},'
               ' {"data": "01/03/2024", "valor": "n/d"}]')
    p = _frame(spark, [(12, datetime.datetime(2024, 3, 5), payload)])
    obs = series.observations(p)
    assert sorted((r.data, r.valor) for r in obs.collect()) == [
        (datetime.date(2024, 1, 2), 12.0), (datetime.date(2024, 1, 3), 13.0), (datetime.date(2024, 2, 1), 10.5)]
    monthly = {r.competencia.month: r.cdi_am for r in series.monthly_rate(obs).collect()}
    assert round(monthly[1], 9) == 0.009488793
    assert round(monthly[2], 9) == 0.008355156
    contracts = spark.createDataFrame(
        [(1001, datetime.date(2024, 1, 5)), (1002, datetime.date(2024, 1, 31)), (1003, datetime.date(2024, 2, 29)),
         (1004, datetime.date(2024, 3, 1)), (1005, None)], "id bigint, data_inicio date")
    refreshed = series.with_fallback(obs.select("series_id", "data", "valor"),
                                     spark.createDataFrame([], "series_id int, data date, valor double"))
    got = {r.id: round(r.rentabilidade_estim, 6) for r in rates.add_yield(contracts, refreshed).collect()}
    assert got == {1001: 0.12, 1002: 0.12, 1003: 0.105, 1004: 0.0, 1005: 0.0}
    none = spark.createDataFrame([], "series_id int, data date, valor double")
    assert all(r.rentabilidade_estim is None for r in rates.add_yield(contracts, none).collect())


def test_refresh_falls_back_per_series_and_keeps_cache(spark):
    fresh = spark.createDataFrame([(12, datetime.date(2024, 1, 2), 12.0)], "series_id int, data date, valor double")
    cache_path = fresh_location(spark, "test-cache")
    rates.seed_cache(spark.createDataFrame(
        [(12, datetime.date(2023, 1, 2), 11.0), (433, datetime.date(2023, 1, 1), 0.5)],
        "series_id int, data date, valor double"), cache_path)
    out = rates.refresh(spark, fresh, cache_path, fresh_location(spark, "test-run"))
    assert sorted((r.series_id, r.valor, r.source) for r in out.collect()) == [(12, 12.0, "fresh"), (433, 0.5, "cache")]
    after = sorted((r.series_id, r.valor) for r in rates.read_cache(spark, cache_path).collect())
    assert after == [(12, 12.0), (433, 0.5)]
    empty = spark.createDataFrame([], "series_id int, data date, valor double")
    out2 = rates.refresh(spark, empty, cache_path, fresh_location(spark, "test-run"))
    assert sorted((r.series_id, r.source) for r in out2.collect()) == [(12, "cache"), (433, "cache")]
    assert sorted((r.series_id, r.valor) for r in rates.read_cache(spark, cache_path).collect()) == after


def test_refresh_without_cache_or_series_gives_null_yield(spark):
    p = _frame(spark, [(12, datetime.datetime(2024, 3, 5), "<html>503</html>")])
    obs = series.observations(p)
    out = rates.refresh(spark, obs, fresh_location(spark, "test-cache"), fresh_location(spark, "test-run"))
    assert out.count() == 0


def test_text_after_the_array_is_rejected_and_numbers_keep_their_digits(spark):
    # Made-up payloads, some deliberately malformed.
    payloads = ['[{"data": "1", "valor": 13.60}, {"valor": -1e3, "data": 7}, {"data": "a 1.50, \\"2.0\\" \\\\", "valor": "0.10"}, 5.0, null, {"data": null}]',
                '[{"data": "1", "valor": "2"}] <html>', '[{"data": "1", "valor": 2}]]', '[{"data": "1", "valor": 2}], [3]', '[{"data": 01, "valor": 2}]',
                '[{5: 1, "data": 1, "valor": 2}]', '[{"data": "' + '\\"x' * 50_000 + '", "valor": 2}]']
    df = spark.createDataFrame(list(enumerate(payloads)), "series_id int, payload string").withColumn("fetched_at", F.current_timestamp())
    got = {(r.series_id, r.position): (r.data, r.valor) for r in decode_payloads(df).collect()}
    assert got.pop((6, 0)) == ('"x' * 50_000, "2")
    assert got == {(0, 0): ("1", "13.60"), (0, 1): ("7", "-1e3"), (0, 2): ('a 1.50, "2.0" \\', "0.10"), (0, 3): (None, None), (0, 4): (None, None), (0, 5): (None, None)}
    reasons = [r[0] for r in df.union(df.limit(1).withColumn("payload", F.lit("[] x"))).select(reject_reason(F.col("payload"))).collect()]
    assert reasons == [None] + ["invalid_json"] * 5 + [None, "invalid_json"]
