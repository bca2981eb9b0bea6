"""Layouts, quotas, strategies and measurement on small tables with known answers."""

import pytest
from pyspark.sql import functions as F

from offerloom.operators import audit as A
from offerloom.operators import offers as O
from offerloom.operators import quality as Q
from offerloom.operators import recommend as R
from offerloom.operators import strategies as S


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def assigned(spark):
    """Twenty members with one primary and one fallback article; the last two are not mailed."""
    slots = [(m, s, "article", "frontfill" if s == 1 else "backfill", int(m <= 18)) for m in range(1, 21) for s in (1, 2)]
    return spark.createDataFrame(slots, "member long, slot_nbr long, cpn_nbr string, pool_type string, mail_flag int")


def quotas(spark, *offers):
    return spark.createDataFrame(offers, "cpn_nbr string, equivalent_cpn_nbr string, closure_priority long, min_distribution long, max_distribution long")


def eligible(spark, *offers):
    return spark.createDataFrame([(o, m) for o in offers for m in range(1, 21)], "cpn_nbr string, mbrshp_sid long")


def test_lift_compares_like_with_like(spark):
    assigned = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, 11)], "member long, cell_id long").withColumn("experiment_id", F.lit(7))
    top = spark.createDataFrame([(1, "food"), (2, "toys"), (3, "food"), (4, "toys")], "mbrshp_sid long, ah5_cd string")
    outcome = spark.createDataFrame([(1, 10.0), (2, 5.0), (3, 14.0), (4, 5.0)], "mbrshp_sid long, outcome double")
    promoted = spark.createDataFrame([(11, "food")], "cell_id long, ah5_cd string")
    lift = R.backtest_lift(top, assigned, outcome, promoted, 7)
    assert rows(lift, "promoted", "lift", "treated_members", "control_members") == [(0, 0.0, 1, 1), (1, 4.0, 1, 1)]


def test_scores_on_a_bin_edge_belong_to_the_bin_they_start(spark):
    pairs = spark.createDataFrame([(k / 10, 0) for k in range(11)], "score double, later int")
    assert rows(R.hit_rate_by_score(pairs), "bin", "pairs") == [(k, 1) for k in range(9)] + [(9, 2)]


def test_funnel_keeps_assigned_members_whose_membership_ended(spark):
    members = spark.createDataFrame([(m, "2018-01-01" if m == 1 else "2020-01-01") for m in range(1, 6)], "mbrshp_sid long, end string").selectExpr(
        "mbrshp_sid", "DATE(end) AS mbrshp_exp_dt", "40 AS member_age", "1 AS household_income", "'Y' AS rwds_mbr_ind"
    )
    base = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "a", 0)], "member long, cpn_nbr string, mail_flag int")
    funnel = A.population_funnel(members, base, "2019-01-01")
    assert rows(funnel, "stage", "members") == [("assigned", 3), ("considered", 5), ("control", 1), ("excluded", 2), ("holdout", 1), ("mailed", 1)]


def test_without_an_offer_to_throttle_all_candidates_stay(spark):
    cand = spark.createDataFrame([(1, "a"), (2, "b")], "mbrshp_sid long, cpn_nbr string")
    assert O.throttle_offer(cand, None).count() == 2


def test_a_changed_value_fails_the_feature_check(spark):
    table = spark.createDataFrame([(m, w, float(m)) for m in range(4) for w in range(3)], "mbrshp_sid long, w int, spend double")
    table = table.selectExpr("mbrshp_sid", "DATE_ADD(DATE'2019-01-05', 7 * w) AS week_end", "spend")
    changed = table.withColumn("spend", F.when(F.col("week_end") == "2019-01-12", F.col("spend") * 2).otherwise(F.col("spend")))
    assert Q.check_feature_table(table, table, ["spend"]).filter("passed = 0").count() == 0
    assert rows(Q.check_feature_table(table, changed, ["spend"]).filter("passed = 0"), "subject") == [("2019-01-12|spend|mean",)]


@pytest.fixture(scope="module")
def candidates(spark):
    offers = [("a1", "article", 2.0, 0.1, 1, "hook"), ("a2", "article", 0.0, 0.9, 1, "hook"), ("a3", "article", 3.0, None, 0, "hook")]
    offers += [("c1", "category", 0.0, 0.8, 1, "hook"), ("c2", "category", 0.0, 0.5, 1, "stretch"), ("c3", "category", 0.0, 0.4, 0, "stretch")]
    made = [(m, *offer) for m in (1, 2) for offer in offers]
    return spark.createDataFrame(made, "mbrshp_sid long, cpn_nbr string, cpn_type string, adjusted_trips double, score double, backfill_eligible int, label string")


def test_standard_mix_restricts_category_offers_of_tenured_members(spark, candidates):
    tenure = spark.createDataFrame([(1, 10), (2, 900)], "mbrshp_sid long, tenure int")
    got = rows(S.rank_standard_mix(candidates, tenure), "mbrshp_sid", "rank", "cpn_nbr", "tier")
    assert got == [
        (1, 1, "a3", 1), (1, 2, "a1", 1), (1, 3, "c1", 2), (1, 4, "c2", 2), (1, 5, "a2", 4),
        (2, 1, "a3", 1), (2, 2, "a1", 1), (2, 3, "c2", 2), (2, 4, "c3", 2), (2, 5, "a2", 4),
    ]


def test_fixed_offer_comes_first(spark, candidates):
    members = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "mbrshp_sid long, trial int")
    got = rows(S.rank_fixed_then_personal(candidates, members, [(F.col("trial") == 1, "b")], k=4), "mbrshp_sid", "rank", "cpn_nbr", "source")
    assert got == [
        (1, 1, "b", "fixed"), (1, 2, "a3", "bought"), (1, 3, "a1", "bought"), (1, 4, "a2", "fallback"),
        (2, 1, "a3", "bought"), (2, 2, "a1", "bought"), (2, 3, "a2", "fallback"),
    ]
