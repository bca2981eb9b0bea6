import math
import re
from collections import Counter

import pytest

from offerloom.llm import ranked_search as job
from offerloom.llm.ranked_search import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top=10):
    """The same by scoring each document for each item, one by one."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) for t in set(terms(text))}
            scored.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weight.items()), i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(s for s in scored if s[0])[:top])]
    return sorted(found)


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "item_id long, text string, score string")


def test_equals_scoring_every_document(documents, items, prose, monkeypatch):
    docs = [(k, prose(k, 5 + k % 60)) for k in range(900)] + [(900 + k, prose(3, 40)) for k in range(50)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "ÉTÉ Éte " + prose(9, 20_000)), (1004, "the " * 500)]
    asked = [(k, prose(k, 12)) for k in range(12)] + [(20, "the THE the"), (21, "unheard"), (22, None), (23, "ÉTÉ the"), (24, "")]
    want = brute_force(docs, asked)
    assert rows_of(search(documents(docs).repartition(3), items(asked))) == want
    monkeypatch.setattr(job, "SHARD_ROWS", 100)
    monkeypatch.setattr(job, "ITEMS_AT_ONCE", 5)
    assert rows_of(search(documents(docs).repartition(7), items(asked), owners=5)) == want


def test_odd_rows_and_empty_tables(documents, items):
    docs = documents([(None, "a b"), (1, "a"), (1, "a"), (2, "b c")])
    got = search(docs, items([(7, "a"), (7, "b"), (None, "a")])).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(7, 1, 2), (7, 2, 1), (7, 3, 1)]
    assert search(documents([]), items([(1, "a")])).collect() == []
    assert search(docs, items([])).collect() == []
    assert search(documents([(1, None)]), items([(1, "a")])).collect() == []
