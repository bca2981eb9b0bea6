"""Delimited text deliveries: which one is read, and what survives."""

import pytest
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize
from offerloom.plans.loads import load_delimited_feed
from offerloom.sources import feeds
from offerloom.sources.schemas import schema

COLUMNS = "code string, day date, text string, note string, amount double"
TEXTS = [None, "", " ", "  padded ", 'say "hi"', '"', '""', "a|b", "back\\slash\\", "two\nlines", "\n", "four\n\nlines|\"quoted\"", "été", "#not a comment", "NULL", "n/a", "'"]


def write(spark, path, rows):
    text = spark.createDataFrame(rows, "CODE string, DAY string, TEXT string, NOTE string, AMOUNT string")
    text.repartition(2).write.options(**feeds.DELIMITED, sep="|", header="true").csv(path)


def test_all_texts_survive_and_broken_records_keep_theirs(spark, tmp_path):
    rows = [(f"{i}-{k}", "2019-01-31", t, u, "1.5") for i, t in enumerate(TEXTS) for k, u in enumerate(TEXTS)]
    write(spark, f"{tmp_path}/feed_20190629", [*rows, ("bad day", "n/a", "two\nlines", None, "2"), ("bad number", "2019-01-31", "x", "y", "two")])
    write(spark, f"{tmp_path}/feed_20190622", [("old", "2019-01-31", "x", "y", "1")])
    write(spark, f"{tmp_path}/feed_20190706", [("new", "2019-01-31", "x", "y", "1")])
    got = load_delimited_feed(spark, f"{tmp_path}/feed_*/*.csv", schema(COLUMNS), "code", "2019-07-01", out=f"{tmp_path}/out").collect()
    assert {r.code: (r.text, r.note) for r in got if not r.broken} == {code: (t, u) for code, _, t, u, _ in rows}
    assert {(r.raw, r.day is None, r.amount) for r in got if not r.broken} == {(None, False, 1.5)}
    broken = {r.code: r for r in got if r.broken}
    assert set(broken) == {"bad day", "bad number"} and len(got) == len(rows) + 2
    assert broken["bad day"].raw == 'bad day|n/a|"two\nlines"||2' and broken["bad day"].amount is None and broken["bad number"].text is None
    assert spark.read.parquet(f"{tmp_path}/out/loaded").count() == len(rows)
    assert {r.code for r in spark.read.parquet(f"{tmp_path}/out/broken").collect()} == set(broken)


def test_missing_and_stale_deliveries_stop_the_load(spark, tmp_path):
    write(spark, f"{tmp_path}/feed-20190601", [("x", "2019-01-31", "x", "y", "1")])
    pattern = f"{tmp_path}/feed-*/*.csv"
    with pytest.raises(feeds.StaleFeedError, match="30 days old"):
        feeds.latest_dated_files(spark, pattern, "2019-07-01")
    with pytest.raises(feeds.StaleFeedError, match="no delivery"):
        feeds.latest_dated_files(spark, pattern, "2019-05-01")
    assert len(feeds.latest_dated_files(spark, pattern, "2019-06-08")) >= 1


def test_baskets_written_as_text_are_read_back_equal(spark, sf001, tmp_path):
    baskets = spark.read.parquet(f"{sf001}/baskets.parquet")
    baskets.write.options(**feeds.DELIMITED, sep="\t", header="true").csv(f"{tmp_path}/b.20190629")
    newest = feeds.latest_dated_files(spark, f"{tmp_path}/*/*.csv", "2019-06-30")
    back = materialize(feeds.read_delimited(spark, newest, baskets.schema, "purch_hdr_id", sep="\t"))
    assert back.filter("broken = 1").count() == 0
    back = back.drop("broken", "raw")
    assert back.count() == baskets.count() and back.exceptAll(baskets).count() == 0
    lenient = feeds.read_feed(spark, f"{tmp_path}/b.20190629", baskets.schema, sep="\t", header=True)
    assert lenient.exceptAll(baskets.dropDuplicates()).count() == 0 == baskets.dropDuplicates().exceptAll(lenient).count()
