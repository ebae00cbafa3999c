"""Exact search for the largest inner products with a pivot-distance index.

With one more coordinate that gives all vectors the same norm, the largest inner
product is the smallest distance. Every vector is filed under its nearest pivot
and, by its distance to it, in one of the annuli around that pivot. A query is
first compared with the annuli that it lies in itself. The k-th score found
there bounds what can still matter: by the triangle inequality, an annulus whose
distance range is too far from the query's own distance to the pivot holds
nothing better and is left out. All others are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sorteio.llm.components import stored
from sorteio.llm.vectors import cluster, lists, matrix, nearest, sample_rows, scan_cells, squared_distances, usable_vectors

PIVOTS, ANNULI, SAMPLE = 16, 8, 4096


def _levelled(x: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with the coordinate that brings their squared norm to ``norm``."""
    return np.hstack([x, np.sqrt(np.maximum(norm - (x * x).sum(1), 0))[:, None]])


def _inner(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    return q @ x.T


def largest_inner_products(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """Each query's ``k`` vectors with the largest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding`` with whole-number components, so
    that scores are exact; see ``usable_vectors`` for rows that take no part.
    Queries are the rows that meet ``is_query``; a query is no candidate of its
    own. Ties go to the smaller ``vec_id``. With fewer than ``k`` other vectors, all are
    returned; no rows give no result. All vectors must have one length.
    """
    index = stored(usable_vectors(vectors), "vectors")
    norm = index.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))).first()[0]
    if norm is None:
        return index.selectExpr("vec_id query_id", "0 rank", "vec_id", "0L score")
    pivots = cluster(_levelled(sample_rows(index, SAMPLE), norm), PIVOTS)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = np.sqrt(squared_distances(_levelled(matrix(batch.column("embedding")), norm), pivots))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distance.argmin(1).astype(np.int32)), pa.array(distance.min(1))],
                                                 names=[*batch.schema.names, "pivot", "distance"])

    filed = stored(index.mapInArrow(file, "vec_id long, embedding array<double>, pivot int, distance double"), "filed")
    cuts = np.full((len(pivots), ANNULI - 1), np.inf)
    for row in filed.groupBy("pivot").agg(F.percentile_approx("distance", [i / ANNULI for i in range(1, ANNULI)], 1000).alias("cuts")).collect():
        cuts[row.pivot] = row.cuts
    ring = F.aggregate(F.element_at(F.lit(cuts.tolist()), F.col("pivot") + 1), F.lit(0), lambda n, c: n + (F.col("distance") > c).cast("int"))
    cells = stored(filed.select((F.col("pivot") * ANNULI + ring).alias("cell"), "distance", "vec_id", "embedding"), "cells")
    annuli = np.array([tuple(r) for r in cells.groupBy("cell").agg(F.min("distance"), F.max("distance")).collect()]).reshape(-1, 3)
    names, inner, outer = annuli[:, 0].astype(np.int64), annuli[:, 1], annuli[:, 2]

    def route(first: bool):
        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                q = matrix(batch.column("query"))
                # A query has no levelling coordinate: its distance to a levelled vector then depends on their product alone.
                distance = np.sqrt(squared_distances(np.hstack([q, np.zeros((len(q), 1))]), pivots))[:, names // ANNULI]
                gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
                home = gap <= np.partition(gap, min(1, len(names) - 1), axis=1)[:, :2].max(1)[:, None]
                if first:
                    chosen = home & (np.cumsum(home, axis=1) <= 2)
                else:
                    most = ((q * q).sum(1)[:, None] + norm - gap * gap) / 2
                    chosen = most * (1 + 1e-9) + 1 >= batch.column("bound").to_numpy(zero_copy_only=False)[:, None]
                row, cell = np.nonzero(chosen)
                yield pa.RecordBatch.from_arrays([pa.array(names[cell].astype(np.int32)), batch.column("query_id").take(pa.array(row)), lists(q[row])],
                                                 names=["cell", "query_id", "query"])
        return spread

    shape = "cell int, query_id long, query array<double>"
    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    near = nearest(scan_cells(cells, queries.mapInArrow(route(True), shape), k, _inner), k)
    bounds = stored(near.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound")), "bounds")
    bounded = queries.join(bounds, "query_id", "left").select("query_id", "query", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    found = scan_cells(cells, bounded.mapInArrow(route(False), shape), k, _inner)
    return nearest(found, k).withColumn("score", F.col("score").cast("long"))
