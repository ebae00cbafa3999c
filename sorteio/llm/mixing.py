"""Mixing document sources to target weights under a token budget.

Sources stand in a tree of domain, language and source. A budget runs down the
tree by the weights of siblings. What a branch cannot supply, repeats included,
goes to its siblings in proportion to their weights, and leaves the branch above
only when they are exhausted too.

Each source then gives whole epochs and, of one more, the documents that come
first in a seeded order, up to its budget. Where that order is cut is found from
sums over ranges of the order, so no source has to be sorted and no text moves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

from sorteio.llm.components import stored

Path = tuple[str, ...]
LEVELS = ("domain", "lang", "source")
MAX_LEAVES = 100_000
_FIRST = -2**63


def share_out(amount: float, rooms: Mapping[str, float], weights: Mapping[str, float]) -> dict[str, float]:
    """``amount`` split by weight over siblings with limited room; what is too much for all is left out."""
    given = dict.fromkeys(rooms, 0.0)
    open_ = {k for k in rooms if rooms[k] > 0 and weights[k] > 0}
    while open_ and amount > 1e-6:
        whole = sum(weights[k] for k in open_)
        full = {k for k in open_ if given[k] + amount * weights[k] / whole >= rooms[k]}
        if not full:
            for k in open_:
                given[k] += amount * weights[k] / whole
            break
        for k in full:
            amount -= rooms[k] - given[k]
            given[k] = rooms[k]
        open_ -= full
    return given


def budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], total: float, max_epochs: int) -> dict[Path, float]:
    """Tokens to take from each leaf.

    ``weights`` has relative weights of branches by their path, such as
    ``("books",)`` or ``("books", "en")``; a branch that it does not name weighs 1.
    """
    depth = len(LEVELS)
    rooms: dict[Path, float] = {}
    for leaf, tokens in supply.items():
        for n in range(depth + 1):
            rooms[leaf[:n]] = rooms.get(leaf[:n], 0.0) + tokens * max_epochs
    children: dict[Path, set[Path]] = {}
    for path in rooms:
        if path:
            children.setdefault(path[:-1], set()).add(path)
    given: dict[Path, float] = {(): min(total, rooms.get((), 0.0))}
    for path in sorted(rooms, key=len):
        if own := children.get(path):
            given |= share_out(given[path], {c: rooms[c] for c in sorted(own)}, {c: weights.get(c, 1.0) for c in own})
    return {leaf: given[leaf] for leaf in supply}


def mix_sources(docs: DataFrame, domain: str, weights: Mapping[Path, float], total_tokens: int | None = None,
                max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The selected rows of ``docs`` with their ``epoch``, a row for each epoch it is used in.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; all columns are
    returned, an own column ``epoch`` replaced. ``domain`` is a SQL expression over
    them. A null domain, language or source is a branch named ``(none)``. A
    document counts a token for every four bytes of text, at least one. Without
    ``total_tokens`` the budget is what one epoch of everything holds. Rows that
    are alike stand at one place of the order and are taken or left together.
    No more than ``MAX_LEAVES`` leaves are allowed, as the tree is kept in memory.
    """
    spark = docs.sparkSession
    leaf = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(f"_{n}") for n, c in zip(LEVELS, (F.expr(domain), F.col("lang"), F.col("source")))]
    names = [f"_{n}" for n in LEVELS]
    size = F.greatest(F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4), F.lit(1)).cast("long")
    text_hash = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select(*leaf, size.alias("tokens"), text_hash.alias("key")), "sizes")
    rows = sizes.groupBy(*names).agg(F.sum("tokens").alias("n")).limit(MAX_LEAVES + 1).collect()
    if len(rows) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; group the sources first")
    supply = {tuple(r[:3]): r.n for r in rows}
    total = sum(supply.values()) if total_tokens is None else total_tokens
    plan = []
    for path, tokens in budgets(supply, weights, total, max_epochs).items():
        epochs = int((tokens + 0.5) // supply[path])
        plan.append((*path, epochs, int(max(tokens + 0.5 - epochs * supply[path], 0))))
    plan = stored(spark.createDataFrame(plan, ", ".join(f"{n} string" for n in names) + ", epochs int, rest long"), "plan")

    # The place in the order of the epoch that is used in part.
    # The least number stays free, to stand before all documents.
    place = F.greatest(F.xxhash64(F.lit(seed), "epochs", "key"), F.lit(_FIRST + 1))
    placed = sizes.join(F.broadcast(plan), names).where("rest > 0").select(*names, "rest", "tokens", place.alias("place"))
    span = F.shiftright(F.col("place"), 48)
    up_to = Window.partitionBy(*names)
    sums = placed.groupBy(*names, "rest", span.alias("span")).agg(F.sum("tokens").alias("n"))
    sums = sums.withColumn("after", F.sum("n").over(up_to.orderBy("span")))
    cuts = stored(sums.where("after > rest").groupBy(*names).agg(F.min("span").alias("cut"), F.min(F.col("after") - F.col("n")).alias("before")), "cuts")
    edge = placed.join(F.broadcast(cuts), names).where(span == F.col("cut"))
    edge = edge.withColumn("after", F.col("before") + F.sum("tokens").over(up_to.orderBy("place")))
    last = edge.where("after <= rest").groupBy(*names).agg(F.max("place").alias("last"))
    # Without a document at the edge that still fits, the order ends before the edge's range.
    cuts = cuts.join(last, names, "left").select(*names, F.coalesce("last", F.greatest(F.shiftleft(F.col("cut").cast("long"), 48), F.lit(_FIRST + 1)) - 1).alias("last"))
    plan = stored(plan.join(cuts, names, "left").select(*names, "epochs", F.when(F.col("rest") > 0, F.coalesce("last", F.lit(2**63 - 1))).alias("last")), "plan")

    keyed = docs.drop("epoch").select("*", *leaf, text_hash.alias("key")).join(F.broadcast(plan), names)
    used = F.col("epochs") + F.coalesce((place <= F.col("last")).cast("int"), F.lit(0))
    return (keyed.withColumn("_used", used).where("_used > 0")
            .select(*(F.col(f"`{c}`") for c in docs.columns if c != "epoch"), F.explode(F.sequence(F.lit(0), F.col("_used") - 1)).alias("epoch")))
