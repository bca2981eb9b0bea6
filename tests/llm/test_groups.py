import random

import numpy as np

from offerloom.llm.groups import connected, in_blocks, map_groups


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (8, None)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    smallest = {n: n for link in links for n in link if n is not None}
    for _ in smallest:
        for a, b in links:
            if b is not None:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    loops = {n for n in smallest if not any(n in link and link[0] != link[1] and None not in link for link in links)}
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in smallest.items() if n not in loops}
    assert connected(spark.createDataFrame([], "a long, b long")).collect() == []


def test_every_pair_of_a_large_group_meets(spark):
    rows = spark.createDataFrame([(1, k) for k in range(90)] + [(2, 5), (3, 6), (3, 7)], "key long, id long")
    dealt = in_blocks(rows, ["key"], "id", block_rows=20)
    assert dealt.groupBy("key", "low", "high").count().agg({"count": "max"}).first()[0] < 90

    def pairs(group):
        a, b = np.triu_indices(len(group["id"]), 1)
        return group["id"][a], group["id"][b]

    met = map_groups(dealt, ["key", "low", "high"], pairs, "a long, b long").collect()
    assert {frozenset(r) for r in met} == {frozenset((a, b)) for a in range(90) for b in range(a)} | {frozenset((6, 7))}
