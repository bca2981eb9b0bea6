"""Operators on small hand-built tables, against brute force."""

import datetime as dt

from pyspark.sql import functions as F

from offerloom.operators import conform as C
from offerloom.operators import features as MF
from offerloom.operators import strategies as S
from offerloom.sources.upsert import upsert_with_audit


def test_latest_item_version_never_multiplies_lines(spark):
    items = spark.createDataFrame(
        [
            ("g1", "A", "c1", "f1", dt.date(2017, 1, 1), dt.date(2018, 1, 1)),
            ("g2", "A", "c2", "f2", dt.date(2018, 1, 1), dt.date(9999, 12, 31)),
            ("g3", "B", "c3", "f3", dt.date(2018, 1, 1), dt.date(9999, 12, 31)),
        ],
        "gtin_cd string, article_nbr string, ah4_cd string, ah5_cd string, eff_dt date, exp_dt date",
    )
    lines = spark.createDataFrame(
        [(1, 1, "A", "g1"), (1, 1, "A", "g1"), (1, 2, None, "g3"), (2, 1, "Z", "gx")],
        "purch_hdr_id bigint, purch_dtl_id int, article_nbr string, gtin_cd string",
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in C.latest_item_category(lines, items).collect()}
    assert got == {(1, 1): ("A", "c2", "f2"), (1, 2): ("B", "c3", "f3"), (2, 1): ("Z", None, None)}


def test_spine_gives_every_member_every_week(spark):
    baskets = spark.createDataFrame([(1, dt.date(2019, 6, 10)), (None, dt.date(2019, 6, 10)), (4, dt.date(2019, 1, 5))], "mbrshp_sid bigint, purch_dt date")
    members = spark.createDataFrame([(2, dt.date(2019, 5, 1)), (3, dt.date(2018, 1, 1))], "mbrshp_sid bigint, mbrshp_exp_dt date")
    spine = C.member_week_spine(baskets, members, "2019-06-15", "2019-06-29", "2019-06-29", warmup_days=14)
    counts = {r[0]: r[1] for r in spine.groupBy("mbrshp_sid").count().collect()}
    assert counts == {1: 5, 2: 5}


def test_trip_intervals_use_only_days_inside_the_window(spark):
    spine = spark.createDataFrame([(1, dt.date(2019, 6, 29))], "mbrshp_sid bigint, week_end date")
    days = [dt.date(2018, 6, 1), dt.date(2018, 7, 10), dt.date(2018, 7, 12), dt.date(2019, 6, 20)]
    facts = spark.createDataFrame([(1, d, 1) for d in days], "mbrshp_sid bigint, purch_dt date, instore int")
    facts = facts.withColumn("week_end", C.week_end("purch_dt"))
    spine_all = spark.createDataFrame(
        [(1, dt.date(2019, 6, 29) - dt.timedelta(days=7 * k)) for k in range(60)], "mbrshp_sid bigint, week_end date"
    )
    got = MF.trip_intervals(spine_all, facts).join(spine, ["mbrshp_sid", "week_end"]).first()
    assert (got["min_gap"], got["max_gap"]) == (2, (dt.date(2019, 6, 20) - dt.date(2018, 7, 12)).days)


def test_waterfall_keeps_first_place_of_repeated_offers(spark):
    a = spark.createDataFrame([(1, 1, "x"), (1, 2, "y")], "mbrshp_sid bigint, rank int, cpn_nbr string")
    b = spark.createDataFrame([(1, 1, "y"), (1, 2, "z"), (1, 3, "w")], "mbrshp_sid bigint, rank int, cpn_nbr string")
    got = [(r["slot"], r["cpn_nbr"], r["source"]) for r in S.waterfall([("a", a), ("b", b)], 3).orderBy("slot").collect()]
    assert got == [(1, "x", "a"), (2, "y", "a"), (3, "z", "b")]


def test_rank_by_score_caps_offers_per_category(spark):
    rows = [(1, f"o{i}", 1.0 - i / 10, 0, "c1" if i < 3 else "c2") for i in range(5)]
    c = spark.createDataFrame(rows, "mbrshp_sid bigint, cpn_nbr string, score double, trips bigint, category string")
    got = [r["cpn_nbr"] for r in S.rank_by_score(c, k=5, within=None).orderBy("rank").collect()]
    assert got == ["o0", "o1", "o3", "o4"]


def test_upsert_replaces_only_incoming_keys(spark):
    old = spark.createDataFrame([(1, 9, 1), (2, 9, 1), (1, 8, 1)], "member bigint, experiment_id bigint, cell_id bigint")
    new = spark.createDataFrame([(1, 9, 2)], "member bigint, experiment_id bigint, cell_id bigint")
    merged, removed = upsert_with_audit(old, new, ["member", "experiment_id"], "run1")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 8, 1), (1, 9, 2), (2, 9, 1)]
    assert [tuple(r) for r in removed.collect()] == [(1, 9, 1, "run1")]


def test_member_weeks_are_never_gathered_on_the_driver(spark):
    spine = spark.createDataFrame([(1, dt.date(2019, 6, 22)), (1, dt.date(2019, 6, 29))], "mbrshp_sid long, week_end date")
    weekly = spine.limit(1).withColumn("trips", F.lit(2))
    joined = MF.on_spine(spine, weekly, ["trips"])
    assert sorted(r["trips"] for r in joined.collect()) == [0, 2]
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
