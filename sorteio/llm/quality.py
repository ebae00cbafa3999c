"""Document quality by two classifiers that teach each other.

One classifier sees the text: which kinds of characters follow each other, and
how often words repeat. The other sees only what is known about the page:
language, source and length. Both start from labelled documents. In each round
both look at all other documents, and either gives some that it is sure of to the
other as further examples, in turn from every language and source.
How sure it may be is measured on labelled documents kept apart, so a view
without anything to say passes nothing on. The final score adds up what both
calibrated views say.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import stored
from sorteio.llm.text_bytes import blocks, in_small_batches, running_hash, slices, span_hashes, text_buffer, words

# The first classifiers are fitted on at most so many labelled documents.
LABELLED = 12_000
ROUNDS, SURE, TAKEN = 5, 0.98, 1_000
KEEP_FROM = 0.5

_BLOCK_BYTES = 1 << 18
_KINDS = 16
_META = 64


def _byte_kinds() -> np.ndarray:
    """Small letter, capital, digit, space, line break, part of a wide character, and kinds of signs."""
    kind = np.full(256, 15)
    for k, signs in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                               bytes(range(128, 256)), b".", b",;:", b"!?", b"'\"()-", b"|", b"*", b"#", b"$%&", b"<>{}[]/\\=")):
        kind[list(signs)] = k
    return kind


_KIND_OF = _byte_kinds()


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: shares of pairs of neighbouring character kinds, and of repeated words."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    kinds = _KIND_OF[data]
    inside = text[1:] == text[:-1]
    pairs = (text[1:] * _KINDS + kinds[:-1]) * _KINDS + kinds[1:]
    shares = np.bincount(pairs[inside], minlength=n * _KINDS**2).reshape(n, -1) / np.maximum(size - 1, 1)[:, None]
    starts, ends, first = words(data, offsets)
    count = np.diff(first)
    again, twice = np.zeros(n), np.zeros(n)
    if len(starts):
        hashes = span_hashes(running_hash(data), starts, ends)
        of = np.repeat(np.arange(n), count)
        twice = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=n)
        keys = np.unique(of.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20))
        again = count - np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=n)
    some = np.maximum(count, 1)
    length = (ends - starts).sum() if n == 1 else np.bincount(np.repeat(np.arange(n), count), ends - starts, n)
    return np.column_stack([np.sqrt(shares), twice / some, again / some, np.log1p(length / some), np.ones(n)]).astype(np.float32)


def page_features(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each document: its language and source, hashed, and its length."""
    rows = np.zeros((batch.num_rows, _META + 3), np.float32)
    for i, (lang, source, chars) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")))):
        rows[i, zlib.crc32(f"lang {lang}".encode()) % _META] += 1
        rows[i, zlib.crc32(f"source {source}".encode()) % _META] += 1
        rows[i, _META:] = (np.log1p(max(chars or 0, 0)) / 10, chars is None, 1)
    return rows


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(batch.column("text"))
    parts = [text_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
             for a, b in blocks(offsets[:-1], offsets[1:], _BLOCK_BYTES)]
    return np.concatenate(parts), page_features(batch)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    x, w = x.astype(np.float64), np.zeros(x.shape[1])
    for _ in range(steps):
        p = _chance(x @ w)
        slope = x.T @ (p - y) + ridge * w
        w = w - np.linalg.solve((x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


@dataclass
class QualityModel:
    """Weights of both views, with the scale and shift that calibrate them, and the share of good documents."""

    text: np.ndarray
    page: np.ndarray
    scales: np.ndarray
    prior: float

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Calibrated log-odds of either view (two columns)."""
        raw = np.column_stack([np.clip(x @ w, -30, 30) for x, w in zip(views, (self.text, self.page))])
        return raw * self.scales[:, 0] + self.scales[:, 1]

    def combined(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The chance that a document is good, from both views taken as independent."""
        return _chance(self.scores(views).sum(1) - self.prior)


Examples = tuple[np.ndarray, np.ndarray]


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray,
             ask: Callable[[QualityModel, int, int], tuple[Examples, Examples]]) -> QualityModel:
    """Fit both views on labelled rows and on what they tell each other about other documents.

    ``ask(model, good, bad)`` gives for either view new examples, as rows of that
    view and their labels, of which the other view is sure.
    """
    held = np.arange(len(y)) % 4 == 0 if len(y) >= 40 else np.ones(len(y), bool)
    own = ~held if len(y) >= 40 else held
    share = np.clip(y.mean(), 0.01, 0.99)
    prior = float(np.log(share / (1 - share)))
    known = [(x[own], y[own]) for x in labelled]
    for turn in range(ROUNDS + 1):
        weights = [fit_logistic(x, t) for x, t in known]
        scales = []
        for x, w in zip(labelled, weights):
            raw = np.clip(x[held] @ w, -30, 30)
            scales.append(fit_logistic(np.column_stack([raw, np.ones(len(raw))]), y[held], ridge=0.1))
        model = QualityModel(*weights, np.array(scales), prior)
        if turn == ROUNDS:
            break
        found = ask(model, round(TAKEN * share), round(TAKEN * (1 - share)))
        if not any(len(t) for _, t in found):
            break
        for learner, (new, label) in enumerate(found):
            # Good and bad examples in the proportion of the labels.
            good, bad = np.flatnonzero(label), np.flatnonzero(label == 0)
            n = min(len(good) / share, len(bad) / (1 - share))
            picked = np.concatenate([good[:round(n * share)], bad[:round(n * (1 - share))]])
            x, t = known[learner]
            known[learner] = np.concatenate([x, new[picked]]), np.concatenate([t, label[picked]])
    return model


_WIDTHS = {"text": _KINDS**2 + 4, "page": _META + 3}


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and both views of every document; a view is a row of 32-bit floats."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if batch.num_rows:
                text, page = _views(batch)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "label": batch.column("label"), "lang": batch.column("lang"), "source": batch.column("source"),
                    "text": pa.array([r.tobytes() for r in text]), "page": pa.array([r.tobytes() for r in page])})

    return in_small_batches(docs).mapInArrow(measure, "doc_id long, label int, lang string, source string, text binary, page binary")


def _view(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), np.float32).reshape(-1, _WIDTHS[name])


def _examples_from(pool: DataFrame, labelled: DataFrame) -> Callable[[QualityModel, int, int], tuple[Examples, Examples]]:
    """What ``co_train`` asks, answered from all documents of ``pool`` but those in ``labelled``.

    Each language and source gives its surest documents in turn, so rare ones take
    part like frequent ones. No document is given to the same view twice.
    """
    given: tuple[list[int], list[int]] = ([], [])

    def ask(model: QualityModel, good: int, bad: int) -> tuple[Examples, Examples]:
        before = [np.array(ids, np.int64) for ids in given]

        def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    ids = batch["doc_id"].to_numpy()
                    chance = _chance(model.scores((_view(batch, "text"), _view(batch, "page"))))
                    for learner in (0, 1):
                        p = chance[:, 1 - learner]
                        at = np.flatnonzero((np.maximum(p, 1 - p) >= SURE) & ~np.isin(ids, before[learner]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), learner, np.int32)), pa.array((p[at] > 0.5).astype(np.int32)), pa.array(np.maximum(p, 1 - p)[at]),
                             *(batch[c].take(pa.array(at)) for c in ("doc_id", "lang", "source"))],
                            names=["learner", "good", "chance", "doc_id", "lang", "source"])

        found = pool.mapInArrow(sure, "learner int, good int, chance double, doc_id long, lang string, source string")
        found = found.join(labelled.select("doc_id"), "doc_id", "left_anti")  # after scoring, when rows are small
        most = F.when(F.col("good") == 1, good).otherwise(bad)
        turn = F.row_number().over(Window.partitionBy("learner", "good", "lang", "source").orderBy(F.desc("chance"), "doc_id"))
        place = F.row_number().over(Window.partitionBy("learner", "good").orderBy("turn", F.xxhash64("doc_id"), "doc_id"))
        picked = (found.withColumn("turn", turn).where(F.col("turn") <= max(good, bad)).withColumn("place", place)
                  .where(F.col("place") <= max(good, bad)).where(F.col("place") <= most).select("learner", "good", "place", "doc_id"))
        picks = picked.toArrow()
        # A few thousand rows at most; their views are looked up in the pool.
        rows = pool.join(F.broadcast(pool.sparkSession.createDataFrame(picks)), "doc_id").orderBy("place").toArrow()
        learner, label = (np.array(rows[c].to_pylist(), np.int64) for c in ("learner", "good"))
        for i in (0, 1):
            given[i].extend(np.array(rows["doc_id"].to_pylist(), np.int64)[learner == i].tolist())
        return tuple((_view(rows, name)[learner == i], label[learner == i].astype(np.float64)) for i, name in enumerate(_WIDTHS))

    return ask


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), F.col("n_chars").cast("long").alias("n_chars"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on up to ``LABELLED`` labelled documents, picked by a hash of their id, and on all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels do not
    count. None if there are no labels of both kinds.
    """
    docs = _columns(docs).where("doc_id is not null")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    picked = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(LABELLED)
    rows = _measured(docs.join(F.broadcast(picked), "doc_id")).toArrow()
    y = np.array(rows["label"].to_pylist(), np.float64)
    if len(set(y.tolist())) < 2:
        return None
    pool = stored(_measured(docs.withColumn("label", F.lit(None).cast("int"))), "quality-views")
    return co_train((_view(rows, "text"), _view(rows, "page")), y, _examples_from(pool, known))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All columns of ``docs`` with ``text_score``, ``page_score`` and ``quality_score`` (0 to 1).

    Columns of these names are replaced. ``docs`` needs ``text``, ``lang``,
    ``source`` and ``n_chars``, any of them null. Without a model all scores are null.
    """
    names = ("text_score", "page_score", "quality_score")
    docs = docs.drop(*names)
    if model is None:
        return docs.select("*", *(F.lit(None).cast("double").alias(n) for n in names))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            views = _views(batch)
            each = _chance(model.scores(views))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (each[:, 0], each[:, 1], model.combined(views)))],
                                             names=[*batch.schema.names, *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return in_small_batches(docs).mapInArrow(score, schema + "".join(f", {n} double" for n in names))


def keeps() -> F.Column:
    """Whether a scored document passes: the score does not speak against it, or there is none."""
    return F.coalesce(F.col("quality_score") >= KEEP_FROM, F.lit(True))
