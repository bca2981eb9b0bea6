"""Near-duplicate embeddings through a pivot-permutation index.

Some vectors serve as reference points (pivots).  They are less alike than
near copies are: a group of near copies holds one pivot at most, however large
it is, and its members share the pivots around it.  Every vector is described
by the pivots nearest to it: seven in small tables, more as pivots get more.
Vectors at a cosine of exactly 0.9 share at least two of them in about 96 of
100 cases among 57,000 vectors, 98 among a million and 99 among ten million
or more; closer ones do so more often.  Inverted lists are therefore kept for pairs of pivots, so that one
shared list already stands for two shared pivots, and only vectors that meet
in a list are compared, exactly and in double precision.

The number of pivots grows with the square root of the number of vectors and
that of lists in proportion to it, so lists stay short at any size, except
where many vectors are alike.
"""

from __future__ import annotations

import hashlib
import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed, connected, in_blocks, map_groups, redealt, smallest_reached
from offerloom.llm.rows import add_computed

COSINE = 0.9
NEAREST, PIVOTS_PER_ROOT = 7, 5
#: Cosine that pivots stay below among each other.
PIVOT_COSINE = 0.7
#: Rows of a list in one block, and rows multiplied at once.
BLOCK_ROWS, ROWS_AT_ONCE = 2_000, 500


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(vectors: np.ndarray) -> np.ndarray:
    """Unit ``vectors`` without those at a cosine of 0.7 or more to one taken before them."""
    taken = vectors[:0]
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        some = vectors[at : at + ROWS_AT_ONCE]
        some = some[(some @ taken.T < PIVOT_COSINE).all(axis=1)]
        apart, free = some @ some.T < PIVOT_COSINE, np.ones(len(some), bool)
        for k in range(len(some)):
            if free[k]:
                free[k + 1 :] &= apart[k, k + 1 :]
        taken = np.concatenate([taken, some[free]])
    return taken


def pivots_of(vectors: DataFrame) -> np.ndarray:
    """Unit vectors spread out from a hash sample, five times the square root of all rows.

    A billion vectors give up to 160,000 pivots, which fit in each worker.
    """
    wanted = int(np.ceil(PIVOTS_PER_ROOT * np.sqrt(vectors.count())))
    rows = vectors.select("embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(wanted).collect()
    if not rows:
        return np.empty((0, 0))
    pivots = spread_out(unit(np.array([r.embedding for r in rows], float)))
    return pivots if len(pivots) > 1 else np.concatenate([pivots, -pivots])


def nearest_kept(n_pivots: int) -> int:
    """How many pivots describe a vector: 7 of up to 1,400, 10 of 5,000, 15 of 50,000."""
    return min(n_pivots, max(NEAREST, round(2 * math.log1p(n_pivots) - 7)))


def _describer(pivots: np.ndarray):
    nearest = nearest_kept(len(pivots))
    pairs = np.array(list(combinations(range(nearest), 2)))
    if nearest == len(pivots):
        pairs = pairs[:1]  # all vectors share all pivots and meet in the first list

    def describe(embeddings: list) -> tuple[list, list, list, list]:
        vectors = np.array(embeddings, float)
        close = np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :nearest]
        close = np.sort(close, axis=1).astype(np.int64)
        lists = close[:, pairs[:, 0]] << 32 | close[:, pairs[:, 1]]
        return (
            [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in vectors],
            [v.tobytes() for v in vectors],
            [c.astype(np.int32).tobytes() for c in close],
            list(lists),
        )

    return describe


def _compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one list: ids, the smallest id each reaches here, and vectors linked.

    A pair that shares several lists is counted in the first of them only.
    """
    n, second = len(rows["vec_id"]), rows["pivots"][0] & 0xFFFFFFFF
    order = np.argsort(rows["vec_id"], kind="stable")
    ids, copies, block = (rows[c][order] for c in ("vec_id", "copies", "block"))
    vectors = unit(np.frombuffer(b"".join(rows["vector"][order]), float).reshape(n, -1))
    near = np.frombuffer(b"".join(rows["near"][order]), np.int32).reshape(n, -1)
    left, right = [], []
    for at in range(0, n, ROWS_AT_ONCE):
        a, b = np.nonzero(vectors[at : at + ROWS_AT_ONCE] @ vectors.T >= COSINE)
        a += at
        later = b > a
        left.append(a[later])
        right.append(b[later])
    left, right = np.concatenate(left), np.concatenate(right)
    here = (np.minimum(block[left], block[right]) == rows["low"][0]) & (np.maximum(block[left], block[right]) == rows["high"][0])
    left, right = left[here], right[here]
    first = np.empty(len(left), bool)
    for at in range(0, len(left), 100_000):
        a, b = near[left[at : at + 100_000]], near[right[at : at + 100_000]]
        first[at : at + 100_000] = ((a[:, :, None] == b[:, None, :]).any(axis=2) & (a <= second)).sum(axis=1) == 2
    left, right = left[first], right[first]
    linked = np.bincount(left, copies[right], n) + np.bincount(right, copies[left], n)
    some = linked > 0
    return ids[some], ids[smallest_reached(n, left, right)][some], linked[some].astype(np.int64)


def embedding_links(vectors: DataFrame) -> DataFrame:
    """One row (``vec_id``, ``n_links``, ``component_id``) for each of ``vectors``.

    ``n_links`` counts the other rows at a cosine of 0.9 or more,
    ``component_id`` is the smallest ``vec_id`` reachable over such links.
    Equal vectors are compared once and counted as often as they occur.  A
    vector that is null, zero, or holds null or non-finite components links
    with nothing, and so does one whose length differs from the most common
    length, or whose ``vec_id`` is null.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    is_sound = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    sound = rows.where(is_sound)
    length = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    is_sound = F.coalesce(is_sound & (F.size("embedding") == (length.n if length else 0)), F.lit(False))
    sound = rows.where(is_sound)
    pivots = pivots_of(sound)
    fields = "same binary, vector binary, near binary, lists array<long>"
    described = checkpointed(add_computed(sound, ["embedding"], lambda: _describer(pivots), fields, keep=["vec_id"]))

    distinct = described.groupBy("same").agg(F.min(F.struct("vec_id", "vector", "near", "lists")).alias("r"), F.count(F.lit(1)).alias("copies"))
    distinct = checkpointed(distinct.select("same", "copies", "r.*"))
    postings = in_blocks(distinct.select("vec_id", F.explode("lists").alias("pivots")), ["pivots"], "vec_id", BLOCK_ROWS)
    meeting = postings.join(distinct.select("vec_id", "copies", "vector", "near"), "vec_id")
    met = checkpointed(map_groups(meeting, ["pivots", "low", "high"], _compare, "a long, b long, linked long"))

    components = connected(met.select("a", "b")).withColumnRenamed("node", "vec_id")
    counts = met.groupBy(F.col("a").alias("vec_id")).agg(F.sum("linked").alias("linked"))
    found = (
        distinct.select("same", "copies", "vec_id")
        .join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "same",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = described.select("vec_id", "same").join(redealt(found), "same").select("vec_id", "n_links", "component_id")
    alone = rows.where(~is_sound)
    return linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
