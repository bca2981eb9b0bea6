import numpy as np
import pytest

from offerloom.llm.embedding_duplicates import _describer, embedding_links


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 32))
    near = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 32)) * 0.2
    vectors = np.concatenate([base, near, np.repeat(base[:1], 50, axis=0), base[1:3] * 7]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    smallest = np.arange(len(vectors))
    for _ in range(len(vectors)):
        reached = np.where(links, smallest, len(vectors)).min(axis=1)
        if (reached == smallest).all():
            break
        smallest = reached
    found = embedding_links(table(spark, list(enumerate(vectors)))).toPandas().sort_values("vec_id")
    assert found.n_links.sum() == pytest.approx(links.sum() - len(vectors), rel=0.03)
    assert (found.n_links.to_numpy() <= links.sum(axis=1) - 1).all()
    assert (found.component_id.to_numpy() == smallest).mean() > 0.98


def test_large_group_of_near_copies_keeps_its_links(spark):
    rng = np.random.default_rng(2)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    others, own = unit(rng.normal(size=(4_000, 64))), unit(rng.normal(size=(2_000, 64)))
    vectors = np.concatenate([others, unit(0.95**0.5 * others[:1] + 0.05**0.5 * own)]).astype(np.float32)
    links = (unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.9).sum() - len(vectors)
    found = embedding_links(table(spark, list(enumerate(vectors)))).toPandas()
    assert 0.98 * links <= found.n_links.sum() <= links


def test_near_vectors_meet_among_many_pivots():
    rng = np.random.default_rng(3)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    pivots, one, other = (unit(rng.normal(size=(n, 64))) for n in (5_000, 2_000, 2_000))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    describe = _describer(pivots)
    lists = [describe(list(v))[3] for v in (one, 0.9 * one + 0.19**0.5 * other)]
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(*lists)]) > 0.96


def test_odd_rows(spark):
    rows = [(1, None), (2, [0, 0, 0]), (3, [1, None, 0]), (4, [1, float("nan"), 0]), (5, [1, float("inf"), 0]), (6, [1, 2]), (None, [1, 0, 0])]
    rows += [(7, [1, 0, 0]), (8, [2, 0, 0]), (9, [1, 0.1, 0]), (10, [0, 1, 0]), (10, [0, 1, 0]), (11, []), (7, None), (7, [0, 0, 0])]
    found = embedding_links(table(spark, rows)).collect()
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found)
    alone = [(k, 0, k) for k in range(7)]
    assert got == [*alone, (7, 0, 7), (7, 0, 7), (7, 2, 7), (8, 2, 7), (9, 2, 7), (10, 1, 10), (10, 1, 10), (11, 0, 11)]
    assert embedding_links(table(spark, [])).collect() == []
    assert [r.n_links for r in embedding_links(table(spark, [(1, [1, 1]), (2, [2, 2])])).collect()] == [1, 1]
