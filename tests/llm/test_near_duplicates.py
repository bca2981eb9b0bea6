import random

from offerloom.llm.near_duplicates import near_duplicate_classes, similarity, shingles, without_near_duplicates
from offerloom.llm.words import words


def edited(text, seed, changes):
    rng, found = random.Random(seed), text.split()
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"edit{rng.randrange(10**6)}"
    return " ".join(found)


def classes(df):
    return {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}


def brute_force(rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if i is not None and (w := words(t))}
    found = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if found[b] > found[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    found[b], changed = found[a], True
    return found


def test_classes_equal_a_comparison_of_all_pairs(documents, prose):
    rows = [(k, prose(k, 150)) for k in range(30)]
    rows += [(100 + k, edited(rows[k % 5][1], k, 1 + k % 6)) for k in range(60)]
    rows += [(200 + k, rows[7][1].upper()) for k in range(40)]
    assert classes(documents(rows)) == brute_force(rows)


def test_chains_of_edits_form_one_class(documents, prose):
    text, rows = prose(1, 200), []
    for k in range(12):
        rows.append((50 - k, text))
        text = edited(text, k, 3)
    assert set(classes(documents(rows)).values()) == {39}


def test_odd_rows(documents, prose):
    text = prose(3, 80)
    rows = [(1, None), (2, ""), (3, "!?"), (4, "two words"), (5, "Two, words."), (6, text), (6, text), (None, text), (7, "x " * 50_000)]
    found = near_duplicate_classes(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (6, 6), (7, 7)]
    kept = without_near_duplicates(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7]


def test_texts_that_share_an_id_are_judged_each_by_itself(documents, prose):
    one, other, third = (prose(k, 150) for k in (21, 22, 23))
    rows = [(1, one), (2, edited(one, 5, 1)), (2, other), (2, other), (3, third), (3, edited(third, 6, 1)), (3, "short")]
    kept = sorted((r.doc_id, r.text) for r in without_near_duplicates(documents(rows)).collect())
    assert [(i, t) for i, t in kept if i < 3] == [(1, one), (2, other)]
    assert len(kept) == 4 and (3, "short") in kept


def test_empty_table(documents):
    assert near_duplicate_classes(documents([])).collect() == []


def test_similarity_of_bags_counts_repeats():
    bag = lambda text: shingles([words(text)])[1:]
    one, same = bag("a b c d e f g"), bag("A b, c d e f g!")
    assert similarity(one, same) == 1
    assert similarity(one, bag("b c d e f g h")) == 0.5
    assert similarity(one, bag("p q r s t u")) == 0
