"""What the vector searches share: clean vectors, clustering, and scanning cells in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# A task holds at most about this many vectors and queries at a time.
CELL_VECTORS, CELL_QUERIES = 4096, 1024


def usable_vectors(vectors: DataFrame, allow_zero: bool = True) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Vectors that are null or empty or hold null or non-finite components take no
    part, nor do rows without an id and, unless allowed, vectors of zeros. Of
    several rows with one id, the smallest vector counts.
    """
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    if not allow_zero:
        fine = fine & F.exists(x, lambda v: v != 0)
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & fine)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32), rows.reshape(-1))


def sample_rows(vectors: DataFrame, size: int) -> np.ndarray:
    """``size`` vectors picked by a hash of their id, or all if fewer, to fit an index on."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("embedding").toArrow()
    return matrix(rows.column(0))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def cluster(rows: np.ndarray, clusters: int, balanced: bool = False, steps: int = 25) -> np.ndarray:
    """Centres of ``rows`` by k-means; balanced clusters pay a price that grows while they are too full."""
    clusters = min(clusters, len(rows))
    centres = rows[np.random.default_rng(0).permutation(len(rows))[:clusters]].copy()
    price = np.zeros(clusters)
    for _ in range(steps if clusters else 0):
        distance = squared_distances(rows, centres)
        nearest = (distance + price).argmin(1)
        sizes = np.bincount(nearest, minlength=clusters)
        if balanced:
            price += 0.05 * distance.min(1).mean() * np.clip(sizes * clusters / len(rows) - 1, -1, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def scan_cells(cells: DataFrame, routed: DataFrame, k: int, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The ``k`` best vectors of every query among the cells that it is routed to.

    ``cells`` has ``cell``, ``vec_id``, ``embedding`` and ``routed`` has ``cell``,
    ``query_id``, ``query``. A large cell is split by a hash of its vectors, and
    its queries likewise, and every pair of parts is one group: no task holds
    more than a part of each. ``score`` takes both matrices and gives a score for
    each pair, larger for nearer; equal scores go to the smaller id.
    """
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("v")).join(
        routed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("q")), "cell")

    def every(n: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def own(column: str, n: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.col(n)).cast("int")

    left = cells.join(parts, "cell").select("cell", own("vec_id", "v").alias("vp"), every("q").alias("qp"), "vec_id", "embedding")
    right = routed.join(parts, "cell").select("cell", every("v").alias("vp"), own("query_id", "q").alias("qp"), "query_id", "query")
    found = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def best(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return found.empty_table()
        ids, query_ids = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, x, q = ids[order], matrix(vectors["embedding"])[order], matrix(queries["query"])
        out = []
        for first in range(0, len(query_ids), 128):
            points = score(q[first:first + 128], x)
            points[query_ids[first:first + 128, None] == ids] = -np.inf
            take = min(k, len(ids))
            # The take-th best score; what ties with it is taken by id, which is the order of the columns.
            least = np.partition(points, len(ids) - take, axis=1)[:, len(ids) - take, None]
            above = points > least
            tied = (points == least) & (least > -np.inf)
            tied &= np.cumsum(tied, axis=1) <= take - above.sum(1, keepdims=True)
            row, column = np.nonzero(above | tied)
            out.append((query_ids[first + row], ids[column], points[row, column]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=found)

    keys = ("cell", "vp", "qp")
    return (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInArrow(best, "query_id long, vec_id long, score double"))


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct vectors of each query with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
