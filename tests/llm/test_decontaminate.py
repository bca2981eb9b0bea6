import re

from pyspark.sql import functions as F

from offerloom.llm.decontaminate import find_benchmark, without_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(rows, items):
    lower = lambda t: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    out = {}
    for i, text in rows:
        found, hit, held = lower(text), set(), set()
        for item, passage in items:
            wanted = lower(passage)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                n = min(10, len(wanted))
                for at in range(len(found) - n + 1):
                    if found[at : at + n] == wanted[k : k + n]:
                        hit |= set(range(at, at + n))
                        held.add(str(item))
        out[i] = (len(found), len(hit), sorted(held))
    return out


def test_result_equals_a_search_of_every_window(spark, documents, prose):
    items = [(k, prose(k, 9 + 3 * k)) for k in range(8)] + [(8, prose(3, 18)), (9, "three short words"), (10, ""), (11, None)]
    rows = [(k, prose(100 + k, 60)) for k in range(10)]
    rows += [(20 + k, f"{prose(50 + k, 30)}, {items[k][1].upper()}! {items[k][1]} {prose(90 + k, 9)}") for k in range(8)]
    rows += [(30, "Three, SHORT\nwords three short words"), (31, None), (32, ""), (33, " ".join(items[7][1].split()[3:14]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(rows).withColumn("spans", F.lit(1))
    whole = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, benchmark).collect()}
    assert whole == brute_force(rows, items)
    # a benchmark too large for one automaton gives the same result
    parts = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, benchmark, automaton_chars=300).collect()}
    assert parts == whole
    kept = without_benchmark(documents(rows), benchmark)
    assert kept.columns == documents(rows).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, found in whole.items() if not found[1]}


def test_spans_point_into_the_original_text(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    text = "Été: ONE two,three  four\nfive six seven eight nine TEN. End"
    (span,) = find_benchmark(documents([(1, text)]), benchmark).first().spans
    assert text[span.start : span.stop] == text[5:-5]


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(documents([(1, "a b")]), benchmark).first().n_hit == 0
    assert find_benchmark(documents([]), benchmark).collect() == []
