"""Whitening of embeddings: projection on the leading components, each with unit variance.

Mean and covariance are summed in parallel over the distinct vectors. Only one
matrix of the vectors' dimension reaches the driver, which finds its leading
eigenvectors; these are broadcast to project all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sorteio.llm.components import stored
from sorteio.llm.eigen import leading_eigenvectors
from sorteio.llm.text_bytes import in_small_batches
from sorteio.llm.vectors import lists, matrix


@dataclass
class Whitening:
    """What was learnt from ``count`` distinct vectors that add up to ``sums``.

    ``components`` has unit vectors as columns, ``variances`` the variance along
    each, ``total_variance`` that of all dimensions. ``identity_error`` is the
    largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        centred = (self.count * x - self.sums) / self.count
        return centred @ self.components / np.sqrt(self.variances)


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is not null or empty and has no null or non-finite entry."""
    x = F.col("embedding")
    return (vectors.withColumn("embedding", x.cast("array<double>"))
            .where((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))))


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the matrices that ``measure`` makes of blocks of vectors; none without rows.

    Each task adds up its own blocks. The tasks' sums are then added row by row in
    parallel, so that one matrix is all that reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column("embedding")))
                total = part if total is None else total + part
        if total is not None:
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_arrays([pa.array([i]), lists(row[None])], names=["i", "row"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column("i").to_pylist(), matrix(batch.column("row")) if batch.num_rows else ()):
                total[i] = total.get(i, 0) + row
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), lists(np.stack(list(total.values())))], names=["i", "row"])

    layout = "i long, row array<double>"
    found = rows.select("embedding").mapInArrow(add, layout).repartition("i").mapInArrow(merge, layout).toArrow()
    return matrix(found["row"])[np.argsort(found["i"].to_numpy())] if found.num_rows else None


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn a whitening from the distinct vectors of ``vectors`` (column ``embedding``).

    Repeated vectors count once. Null or empty vectors and those with a null or
    non-finite entry take no part. Of vectors of several lengths, those of the
    most frequent length are used, the longer on a tie. Directions without
    variance have no whitened form, so fewer components than asked for may come
    back. Without vectors there is no whitening.
    """
    rows = stored(finite_vectors(in_small_batches(vectors)).select("embedding").distinct(), "distinct-vectors")
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    rows = rows.where(F.size("embedding") == usual["size"])
    count, sums = usual["count"], summed(rows, lambda x: x.sum(0, keepdims=True))[0]

    def spread(x: np.ndarray) -> np.ndarray:
        centred = (count * x - sums) / count
        return centred.T @ centred

    covariance = summed(rows, spread) / count
    variances, directions = leading_eigenvectors(covariance, components)
    total = float(np.trace(covariance))
    varied = variances > total * len(sums) * np.finfo(np.float64).eps
    fitted = Whitening(count, sums, directions[:, varied], variances[varied], total, 0.0)
    if varied.any():
        # Whitened vectors have mean 0, as the mean is taken off before the projection.
        whitened = summed(rows, lambda x: fitted.project(x).T @ fitted.project(x)) / count
        fitted.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``, one number per component.

    All columns are kept, an own column ``whitened`` is replaced. Every row is
    projected on its own, repeated ones too. Rows whose ``embedding`` has no
    whitened form (null, empty, non-finite or of another length) are left out.
    """
    model = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, lists(model.value.project(matrix(batch.column("embedding"))))],
                                                 names=[*batch.schema.names, "whitened"])

    rows = finite_vectors(in_small_batches(vectors)).drop("whitened").where(F.size("embedding") == len(fitted.sums))
    return rows.mapInArrow(project, rows.select("*", F.array(F.lit(0.0)).alias("whitened")).schema)
