"""Hard negatives: what an anchor is close to although it has another label.

Scores are inner products of integer vectors.  The components of several rows
are shifted to be non-negative and packed into separate fields of one wide
integer, so that a single multiplication with an anchor's component serves all
of them (Kronecker substitution); the sums never reach the next field and are
unpacked exactly.  Doubles hold integers of 53 bits exactly and multiply
fastest.  Where one field needs more, Python's unbounded integers are used.

Anchors and rows are cut into blocks, and every pair of blocks is one task's
work.  Blocks of a label find each anchor's positives, blocks of all rows the
negatives for them.  A block's best few are exact, and so are the best of those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed, map_groups, redealt
from offerloom.llm.rows import add_computed

#: Rows and anchors in a block, and scores held at once in a task.
BLOCK_ROWS, SCORES_AT_ONCE = 10_000, 2_000_000
EXACT_BITS, WIDE_FIELDS = 53, 32
LARGEST = 2**63 - 1


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors, as an array (anchors, rows)."""
    low_a, low_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    span_a, span_r = int(anchors.max(initial=0)) - low_a, int(rows.max(initial=0)) - low_r
    width = max(1, (rows.shape[1] * span_a * span_r).bit_length())
    fields, kind = (EXACT_BITS // width, float) if width <= EXACT_BITS else (WIDE_FIELDS, object)
    a, r = anchors.astype(kind) - low_a, rows.astype(kind) - low_r
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), kind)
    for k in range(fields):
        part = r[k::fields]
        packed[: len(part)] += part * 2 ** (width * k)
    product = a @ packed.T
    if kind is float:
        a, r, product = a.astype(np.int64), r.astype(np.int64), product.astype(np.int64)
    scores = np.empty((len(a), len(r)), product.dtype)
    for k in range(fields):
        part = scores[:, k::fields]
        part[:] = product[:, : part.shape[1]] >> width * k & 2**width - 1
    return scores + low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1) + rows.shape[1] * low_a * low_r


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of each anchor's ``k`` highest allowed scores; of equal ones the first rows."""
    n = scores.shape[1]
    if scores.size and scores.dtype != object and np.abs(scores).max() >= LARGEST // (2 * n):
        scores = scores.astype(object)
    order = scores * n + np.arange(n)[::-1]
    order = np.where(allowed, order, order.min(initial=0) - 1)
    k = min(k, n)
    found = np.argpartition(order, n - k, axis=1)[:, n - k :]
    anchor, place = np.nonzero(np.take_along_axis(allowed, found, axis=1))
    return anchor, found[anchor, place]


def _long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -LARGEST, LARGEST).astype(np.int64)


def _blocks(rows: dict[str, np.ndarray]):
    """Anchors and rows of a pair of blocks, rows by id, and the scores of some anchors at a time."""
    order = np.argsort(rows["vec_id"], kind="stable")
    asks = rows["asks"][order].astype(bool)
    if asks.all() or not asks.any():
        return
    anchors, others = ({c: v[order][part] for c, v in rows.items()} for part in (asks, ~asks))
    of_anchors, of_others = (np.frombuffer(b"".join(side["vector"]), np.int64).reshape(len(side["vector"]), -1) for side in (anchors, others))
    step = max(1, SCORES_AT_ONCE // len(of_others))
    for at in range(0, len(of_anchors), step):
        yield {c: v[at : at + step] for c, v in anchors.items()}, others, packed_scores(of_anchors[at : at + step], of_others)


def _joined(found: list[tuple], n: int) -> tuple:
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.empty(0, np.int64) for _ in range(n))


def _positives(k: int):
    def compare(rows: dict[str, np.ndarray]) -> tuple:
        """Each anchor's ``k`` best other rows in this pair of blocks, which hold one label."""
        found = []
        for anchors, others, scores in _blocks(rows):
            a, r = best(scores, anchors["vec_id"][:, None] != others["vec_id"], k)
            found.append((anchors["vec_id"][a], others["vec_id"][r], _long(scores[a, r])))
        return _joined(found, 3)

    return compare


def _negatives(k: int, percent: tuple[int, int]):
    def compare(rows: dict[str, np.ndarray]) -> tuple:
        """For each anchor and positive, the ``k`` best rows of other labels in the range that the positive sets."""
        found = []
        for anchors, others, scores in _blocks(rows):
            differs = anchors["label"][:, None] != others["label"]
            for place in range(max(map(len, anchors["positives"]))):
                has = np.flatnonzero([len(p) > place for p in anchors["positives"]])
                positive = [int(anchors["positive_scores"][a][place]) for a in has]
                least = np.array([-(-percent[0] * p // 100) for p in positive])[:, None]
                most = np.array([percent[1] * p // 100 for p in positive])[:, None]
                a, r = best(scores[has], differs[has] & (scores[has] >= least) & (scores[has] <= most), k)
                ids = np.array([anchors["positives"][i][place] for i in has], np.int64)
                found.append((anchors["vec_id"][has][a], ids[a], np.array(positive, np.int64)[a], others["vec_id"][r], _long(scores[has][a, r])))
        return _joined(found, 5)

    return compare


def _paired(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows and anchors, dealt to all pairs of their blocks.

    Both have ``row_blocks`` and ``anchor_blocks``.  Adds ``row_block`` and
    ``anchor_block``, and ``asks``, which tells anchors from rows.
    """
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    rows = rows.withColumn("row_block", own("row_blocks")).withColumn("anchor_block", each("anchor_blocks"))
    anchors = anchors.withColumn("anchor_block", own("anchor_blocks")).withColumn("row_block", each("row_blocks"))
    both = anchors.withColumn("asks", F.lit(True)).unionByName(rows.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    return both.drop("row_blocks", "anchor_blocks")


def _whole(scale: float):
    def vectors(embeddings: list) -> list[list[bytes]]:
        held = np.clip(np.floor(scale * np.array(embeddings, float)), -(2.0**62), 2.0**62)
        return [[v.tobytes() for v in held.astype(np.int64)]]

    return vectors


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: float = 256.0
) -> DataFrame:
    """Up to ``negatives`` rows for each anchor and each of its ``positives`` best rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them.  Components count as whole numbers, ``scale`` times
    their value rounded down.  A negative has another label and a score
    between the two ``percent`` of the positive's, both included.  Higher
    scores come first, equal ones by smaller ``vec_id``.

    Rows take no part if id, label, vector or a component is null, if a
    component isn't finite, or if their length isn't the most common one.  Of
    rows with equal ``vec_id`` one counts, the smallest by label and vector.
    Other columns are not read.  Components are held to 62 bits and scores to
    63.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = add_computed(rows.where(F.size("embedding") == (length.n if length else 0)), ["embedding"], lambda: _whole(scale), "vector binary", keep=["vec_id", "label", "is_anchor"])
    rows = checkpointed(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("vec_id", "r.*"))

    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1)).cast("long")
    counted = [blocks(F.count(F.lit(1))).alias("row_blocks"), blocks(F.count_if("is_anchor")).alias("anchor_blocks")]
    by_label = rows.join(redealt(rows.groupBy("label").agg(*counted, F.count_if("is_anchor").alias("n")).where("n > 0").drop("n")), "label")
    paired = _paired(by_label.drop("is_anchor"), by_label.where("is_anchor").drop("is_anchor"))
    found = map_groups(paired, ["label", "anchor_block", "row_block"], _positives(positives), "vec_id long, positive_id long, score long")
    order = Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    found = found.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "score"))).alias("p"))
    found = found.select("vec_id", F.col("p.positive_id").alias("positives"), F.col("p.score").alias("positive_scores"))

    sizes = rows.agg(*counted).first()
    sized = rows.drop("is_anchor").withColumns({name: F.lit(sizes[name]) for name in ("row_blocks", "anchor_blocks")})
    paired = _paired(sized, sized.join(found, "vec_id"))
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = map_groups(paired, ["anchor_block", "row_block"], _negatives(negatives, percent), fields)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
