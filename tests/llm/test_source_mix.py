import pytest
from pyspark.sql import functions as F

from offerloom.llm.source_mix import copies_to_take, mixed, source_targets


def test_targets_share_out_all_words_up_to_a_limit(spark):
    sizes = spark.createDataFrame([("a", 100, 1), ("b", 1000, 1), ("c", 5000, 2), (None, 10, 3)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # null takes 30 and a 300; the rest of 6110 goes to b and c by 1 and 2
    assert got == pytest.approx({None: 30, "a": 300, "b": 5780 / 3, "c": 2 * 5780 / 3})


def test_taken_words_come_near_the_targets(documents):
    docs = documents([(k, "word " * (k % 40)) for k in range(6000)])
    taken = copies_to_take(docs).selectExpr("source", "size * copies AS taken", "target", "copies", "size").toPandas()
    by = taken.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by.taken / by.target - 1) < 0.05).all() and taken.copies.max() <= 3
    assert by.target.sum() == pytest.approx(taken["size"].sum())
    assert sorted(map(str, mixed(docs).collect())) == sorted(map(str, mixed(docs.repartition(7)).collect()))


def test_given_weights_choose_sources(spark, documents):
    docs = documents([(k, "a b c") for k in range(300)])
    weights = spark.createDataFrame([("source 1", 1.0), ("source 9", 1.0)], "source string, weight double")
    assert {r.source for r in mixed(docs, weights).collect()} == {"source 1"}


def test_odd_rows(spark, documents):
    rows = documents([(1, None), (2, ""), (None, "a b"), (3, "  x y"), (3, "  x y")]).replace("source 0", None, "source")
    got = copies_to_take(rows).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2)]
    assert copies_to_take(documents([])).collect() == [] and mixed(documents([(1, None)])).collect() == []
    assert mixed(rows).columns == rows.columns


def test_small_sources_meet_their_targets(documents):
    """Also a source of few documents ends within half of its largest one of its target."""
    docs = documents([(k, "word " * (5 + k * 7 % 300)) for k in range(400)]).withColumn("source", F.concat(F.lit("s"), F.floor(F.sqrt("doc_id")).cast("string")))
    got = copies_to_take(docs).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("largest"), F.count("*").alias("n"))
    rows = got.collect()
    assert len(rows) == 20 and all(abs(r.taken - r.target) <= r.largest / 2 + 1e-6 for r in rows)


def test_texts_are_not_shuffled(documents, capsys):
    copies_to_take(documents([(1, "a b"), (2, "c")])).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
