"""Quality scores, source mixing and the stages from documents to sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from sorteio.llm.mixing import budgets, mix_sources, share_out
from sorteio.llm.quality import _examples_from, _measured, co_train, fit_quality, keeps, page_features, score_quality


def test_shortages_go_to_siblings_first():
    assert share_out(10, {"a": 1, "b": 100, "c": 100}, {"a": 1, "b": 1, "c": 2}) == {"a": 1, "b": 3, "c": 6}
    supply = {("x", "en", "s"): 10, ("x", "de", "s"): 1000, ("y", "en", "s"): 1000, ("y", "en", "t"): 5}
    got = budgets(supply, {("x",): 1, ("y",): 1}, 400, max_epochs=2)
    assert got == {("x", "en", "s"): 20, ("x", "de", "s"): 180, ("y", "en", "s"): 190, ("y", "en", "t"): 10}
    assert sum(budgets(supply, {}, 10**9, 1).values()) == 2015


def test_mix_meets_its_budgets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "x" * int(n), "en", f"s{i % 3}", 5) for i, n in enumerate(rng.integers(1, 400, 3000))] + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int").repartition(4)
    weights = {("a", "en", "s0"): 6, ("a", "en", "s1"): 3, ("a", "en", "s2"): 1, ("(none)",): 0}
    domain = "CASE WHEN source IS NOT NULL THEN 'a' END"
    got = mix_sources(docs, domain, weights, total_tokens=60_000)
    assert got.columns == docs.columns
    size, copies = {}, {}
    for r in got.collect():
        size[r.source] = size.get(r.source, 0) + max(1, -(-len(r.text) // 4))
        copies.setdefault(r.source, {}).setdefault(r.doc_id, set()).add(r.epoch)
    for source, want in (("s0", 36_000), ("s1", 18_000), ("s2", 6_000)):
        assert want - 100 <= size[source] <= want
    assert max(map(len, copies["s0"].values())) == 1
    twice = mix_sources(docs, domain, weights, total_tokens=150_000).where("source = 's0'").groupBy("doc_id").count().collect()
    assert len(twice) == 1000 and {r["count"] for r in twice} == {1, 2} or {r["count"] for r in twice} == {1}
    assert mix_sources(docs.limit(0), domain, weights).count() == 0


def test_a_budget_smaller_than_any_document(spark):
    docs = spark.range(300_000).selectExpr("id doc_id", "repeat('x', 800) text", "'en' lang", "'s' source")
    assert mix_sources(docs, "'a'", {}, total_tokens=100).count() == 0
    assert mix_sources(docs, "'a'", {}, total_tokens=400).count() == 2


def test_quality_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    rows = score_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").select("quality", keeps().alias("keep")).collect()
    assert len(rows) > 100 and np.mean([r.quality == int(r.keep) for r in rows]) >= 0.97
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "s", -1)], "doc_id long, text string, lang string, source string, n_chars long")
    assert score_quality(odd, model).where("quality_score between 0 and 1").count() == 2
    assert fit_quality(docs, labels.limit(0)) is None
    assert score_quality(odd, None).where(keeps()).count() == 2
    assert score_quality(docs.limit(0), model).count() == 0


def test_sure_documents_come_from_every_language():
    """A view that knows the label teaches one that starts without a clue."""
    rng = np.random.default_rng(1)
    y = (rng.random(400) < 0.5).astype(float)
    views = (np.column_stack([y * 4 - 2 + rng.normal(size=400) * 0.1, np.ones(400)]), np.column_stack([rng.normal(size=400), np.ones(400)]))
    asked = []

    def ask(model, good, bad):
        asked.append((good, bad))
        label = np.arange(200) % 2.0
        return (np.zeros((0, 2)), np.zeros(0)), (np.column_stack([label * 6 - 3, np.ones(200)]), label)

    model = co_train(views, y, ask)
    assert len(asked) == 5 and model.page[0] > 1 and model.text[0] > 1


def test_examples_are_taken_in_turn_from_languages_and_sources(spark):
    text = {1: "A plain sentence about the town. ", 0: "|#|$$ 00 !! "}
    rows = [(i, text[i % 2] * (5 + i % 7), "en" if i % 50 > 1 else "eo", f"s{i % 3}", 100) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    pool = _measured(docs.withColumn("label", F.lit(0))).cache()
    ask = _examples_from(pool, labels)
    x, label = ask(model, 40, 40)[1]
    assert len(label) == 80 and label.sum() == 40
    rare = page_features(pa.RecordBatch.from_pydict({"lang": ["eo"], "source": [None], "n_chars": [1]}))[0, :64]
    common = page_features(pa.RecordBatch.from_pydict({"lang": ["en"], "source": [None], "n_chars": [1]}))[0, :64]
    lang = int(np.flatnonzero((rare > 0) & (common == 0))[0])
    assert (x[:, lang] > 0).sum() >= 15  # a fiftieth of the documents, but a language like the other
    again = ask(model, 40, 40)[1][0]
    assert len(again) == 80


def test_stages_keep_the_columns_and_end_in_sequences(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
