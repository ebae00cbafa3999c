"""Approximate nearest neighbours by cosine with balanced posting lists.

Vectors are filed under the centres of clusters that were fitted to be of like
size; a vector near a border is filed in each cluster that is nearly as close.
A query finds its nearest centres by walking a graph that links every centre
with its neighbours, and reads the lists of those centres whose distance is not
much larger than that of the nearest one. If these hold too few vectors, it goes
on with the next nearest lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sorteio.llm.components import stored
from sorteio.llm.vectors import cluster, lists, matrix, nearest, sample_rows, scan_cells, squared_distances, usable_vectors

SAMPLE, LISTS, LIST_VECTORS = 16_384, 64, 256
COPIES, COPY_RATIO = 2, 1.02
NEIGHBOURS = 12
READ_RATIO = 1.12


class CentreGraph:
    """Centres linked with their nearest neighbours, both ways."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        order = squared_distances(centres, centres).argsort(1)[:, 1:NEIGHBOURS + 1]
        links: list[set[int]] = [set(row.tolist()) for row in order]
        for a, row in enumerate(order.tolist()):
            for b in row:
                links[b].add(a)
        # A ring through all centres keeps every one within reach.
        self.links = [np.array(sorted(near | {(a + 1) % len(centres)})) for a, near in enumerate(links)]

    def near(self, query: np.ndarray, ratio: float) -> np.ndarray:
        """Centres within ``ratio`` times the distance of the nearest one that the walk meets."""
        distance = np.full(len(self.centres), np.inf)
        distance[0] = np.linalg.norm(self.centres[0] - query)
        best, work = distance[0], [(distance[0], 0)]
        misses = 0
        while work and misses < NEIGHBOURS:
            here, at = heapq.heappop(work)
            misses = misses + 1 if here > best * ratio else 0
            new = self.links[at][np.isinf(distance[self.links[at]])]
            distance[new] = np.linalg.norm(self.centres[new] - query, axis=1)
            best = min(best, distance[new].min(initial=np.inf))
            for d, i in zip(distance[new].tolist(), new.tolist()):
                heapq.heappush(work, (d, i))
        return np.flatnonzero(distance <= best * ratio)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that tiny and huge vectors keep their direction
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cosine(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    # Rounded so that equal vectors tie wherever they stand in a block; the final score is exact.
    return np.round(_unit(q) @ _unit(x).T, 13)


def nearest_by_cosine(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors of zeros and those that
    ``usable_vectors`` names take no part. The index is fitted on up to 16,384
    vectors and holds all of them. Queries are the rows that meet ``is_query``; a
    query is no candidate of its own. Ties go to the smaller ``vec_id``. No rows
    give no result. All vectors must have one length.
    """
    index = stored(usable_vectors(vectors, allow_zero=False), "vectors")
    sample = sample_rows(index, SAMPLE)
    if not len(sample):
        return index.selectExpr("vec_id query_id", "0 rank", "vec_id", "0D score")
    centres = cluster(_unit(sample), max(1, min(LISTS, len(sample) // LIST_VECTORS)), balanced=True)
    graph = CentreGraph(centres)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = np.sqrt(squared_distances(_unit(matrix(batch.column("embedding"))), centres))
                rank = distance.argsort(1, kind="stable").argsort(1)
                row, cell = np.nonzero((distance <= COPY_RATIO * distance.min(1, keepdims=True)) & (rank < COPIES))
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *(c.take(pa.array(row)) for c in batch.columns)],
                                                 names=["cell", "vec_id", "embedding"])

    cells = stored(index.mapInArrow(file, "cell int, vec_id long, embedding array<double>"), "cells")
    filed = np.zeros(len(centres), np.int64)
    for cell, n in cells.groupBy("cell").count().collect():
        filed[cell] = n

    def enough(query: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """The chosen lists, with further ones by distance until they hold ``k`` vectors besides the query."""
        if filed[chosen].sum() >= COPIES * (k + 1):
            return chosen
        order = np.linalg.norm(centres - query, axis=1).argsort(kind="stable")
        order = np.concatenate([chosen, order[~np.isin(order, chosen)]])
        return order[:max(len(chosen), int(np.searchsorted(filed[order].cumsum(), COPIES * (k + 1))) + 1)]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen = [enough(q, graph.near(q, READ_RATIO)) for q in _unit(matrix(batch.column("query")))]
                row = pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).astype(np.int32)), *(c.take(row) for c in batch.columns)],
                                                 names=["cell", "query_id", "query"])

    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    routed = stored(queries.mapInArrow(route, "cell int, query_id long, query array<double>"), "routed")
    return nearest(scan_cells(cells, routed, k, _cosine), k)
