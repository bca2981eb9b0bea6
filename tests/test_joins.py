import hashlib

import datetime

import pytest
from pyspark.sql import functions as F

from offerloom.functions.joins import attach_source, spread_by
from offerloom.operators.offers import member_product_trips
from offerloom.operators.recommend import eligibility_rules, member_category_slate


@pytest.fixture
def tables(spark):
    base = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")], "member long, slot string")
    rows = [(1, "x", 5), (1, "y", None), (1, "x", 5), (1, None, 7), (2, None, None), (None, "z", 1)]
    return base, spark.createDataFrame(rows, "id long, code string, cluster int"), rows


def test_one_whole_source_row_is_chosen_by_content(tables):
    base, source, rows = tables
    text = lambda r: "||".join("__null__" if v is None else str(v) for v in r)
    first = min((r for r in rows if r[0] == 1), key=lambda r: hashlib.sha256(text(r).encode()).hexdigest())
    want = sorted([(1, "a", *first[1:]), (1, "b", *first[1:]), (2, "a", None, 0), (3, "a", None, 0), (None, "a", None, 0)], key=str)
    want = [(m, s, c, k or 0) for m, s, c, k in want]
    for parts in (1, 7):
        got = attach_source(base, source.repartition(parts), {"member": "id"}, ["code", "cluster"], {"cluster": 0})
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_rows_dealt_by_key_use_all_tasks_also_after_a_grouping(spark):
    per_key = spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count()
    dealt = spread_by(per_key, "k")
    rows = dealt.select("k", "count", F.spark_partition_id().alias("part")).collect()
    assert sorted((r.k, r["count"]) for r in rows) == [(k, 10) for k in range(100)]
    assert len({r.part for r in rows}) >= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.fixture
def lines(spark):
    """One basket of two articles for each of 100 members."""
    columns = "id AS mbrshp_sid, id AS purch_hdr_id, date'2019-06-01' AS purch_dt, '03' AS sales_ctgry_cd, 1D AS sales_qty, 1 AS qty_in_units"
    return spark.range(100).selectExpr(*columns.split(", "), "explode(array('1', '2')) AS ah5_cd").selectExpr("*", "ah5_cd AS article_nbr", "'0' AS ah4_cd")


def tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_pairs_of_members_and_categories_use_all_tasks(lines):
    slate = member_category_slate(lines, lines.select("ah5_cd").distinct())
    assert slate.filter("cat_trips = 1 AND all_trips = 1 AND pen = 1").count() == slate.count() == 200
    assert tasks(slate) > 4


def test_trips_per_product_use_all_tasks(lines):
    trips = member_product_trips(lines, "2019-06-29")
    assert trips.filter("trips = 1 AND days_since_last = 28").count() == trips.count() == 500
    assert tasks(trips) > 4


def test_pairs_stay_dealt_by_member_under_the_rules(spark, lines):
    slate = member_category_slate(lines, lines.select("ah5_cd").distinct()).withColumn("score", F.lit(1.0))
    exclusions = spark.createDataFrame([], "ah5_cd string, excluded int, exclusion_type string, season_months array<int>")
    stores = spark.createDataFrame([(1, "1", 1), (1, "2", 0)], "site_nbr int, ah5_cd string, carried int")
    members = spark.range(100).selectExpr("id AS mbrshp_sid", "1 AS club_of_frequency")
    ruled = eligibility_rules(slate, exclusions, stores, members, 6)
    assert {(r.ah5_cd, r.score, r.rule, r["count"]) for r in ruled.groupBy("ah5_cd", "score", "rule").count().collect()} == {("1", 1.0, None, 100), ("2", -1.0, "assortment", 100)}
    plan = ruled._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline" in plan and "Exchange hash" not in plan.split("Generate inline")[0]


def test_pairs_count_baskets_once(spark):
    columns = "mbrshp_sid long, purch_hdr_id long, purch_dt date, sales_ctgry_cd string, ah5_cd string"
    day = datetime.date(2019, 6, 1)
    rows = [(1, 1, day, "03", "a"), (1, 1, day, "03", "a"), (1, 1, day, "03", "b"), (1, 2, day, "03", "a"), (2, 3, day, "03", "x")]
    items = spark.createDataFrame([("a",), ("b",), ("c",), (None,), ("a",)], "ah5_cd string")
    lines = spark.createDataFrame(rows, columns).selectExpr("*", "1D AS sales_qty", "1 AS qty_in_units")
    slate = member_category_slate(lines, items)
    assert sorted(map(tuple, slate.collect())) == [
        (1, "a", 2, 2, 0.5), (1, "b", 1, 2, 0.5), (1, "c", 0, 2, 0.0), (2, "a", 0, 1, 0.5), (2, "b", 0, 1, 0.5), (2, "c", 0, 1, 0.0)
    ]
