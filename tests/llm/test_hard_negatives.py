import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerloom.llm import hard_negatives as job
from offerloom.llm.hard_negatives import best, hard_negatives, packed_scores

SCHEMA = "vec_id long, label int, embedding array<double>, rank int, block string"


def brute_force(rows, every=5, positives=5, negatives=3):
    """The same by comparing each anchor with each row, one by one."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 300, 10**6, 10**12])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (7, 9)), rng.integers(-size, size // 2 + 1, (70, 9))
    assert (packed_scores(a, b) == a.astype(object) @ b.astype(object).T).all()


def test_the_best_scores_are_exact_with_ties_and_large_numbers():
    scores = np.array([[5, 7, 7, 1, 7], [2**60, 3, 2**60, 2**61, 0]])
    allowed = np.array([[1, 1, 0, 1, 1], [1, 0, 1, 1, 0]], bool)
    got = sorted(zip(*(x.tolist() for x in best(scores, allowed, 2))))
    assert got == [(0, 1), (0, 4), (1, 0), (1, 3)]


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(job, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, int(rng.integers(4)), (centres[k % 6] + rng.normal(size=8) * 0.5).tolist()) for k in range(300)]
    rows += [(300 + k, k % 3, rows[0][2]) for k in range(60)]  # many equal vectors, all scores tied
    rows += [(400, 0, [1e9] * 8), (405, 1, [-1e9] * 8)]
    odd = [(500, None, [0.5] * 8), (505, 1, None), (510, 1, [float("nan")] + [0.5] * 7), (515, 1, [None] + [0.5] * 7), (None, 1, [0.5] * 8), (520, 1, [0.5]), (525, 1, [float("inf")] * 8)]
    made = spark.createDataFrame([(*r, 1, "x") for r in [*rows, *odd, *rows[:20]]], SCHEMA)
    got = hard_negatives(made.repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_tables_without_rows_anchors_or_positives(spark):
    make = lambda rows: spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    anchor = F.col("vec_id") % 5 == 0
    assert hard_negatives(make([]), anchor).collect() == []
    assert hard_negatives(make([(1, 1, [1.0]), (2, 1, [1.0])]), anchor).collect() == []
    assert hard_negatives(make([(5, 1, [1.0]), (2, 2, [0.9])]), anchor).collect() == []
