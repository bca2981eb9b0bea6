"""Invariants of the campaign jobs that have no fixed expected output."""

from pyspark.sql import functions as F
from offerloom.plans import campaign, member


def test_fitted_layout_numbers_slots_and_never_repeats_outside_universal(spark, sf01):
    fitted = campaign.fit_layout(spark, sf01)
    per = fitted.groupBy("mbrshp_sid").agg(F.count(F.lit(1)).alias("n"), F.max("slot").alias("mx"), F.min("slot").alias("mn"))
    assert per.filter((F.col("n") != F.col("mx")) | (F.col("mn") != 1)).count() == 0
    rep = fitted.filter(F.col("group") != "universal").groupBy("mbrshp_sid", "cpn_nbr").count().filter("count > 1")
    assert rep.count() == 0
    assert fitted.filter((F.col("group") == "article")).groupBy("mbrshp_sid").count().filter("count > 2").count() == 0


def test_every_member_gets_exactly_one_cell(spark, sf01):
    cells = campaign.assign_cells(spark, sf01)
    assert cells.groupBy("mbrshp_sid").count().filter("count > 1").count() == 0
    keys = campaign.member_keys(campaign.Context(spark, sf01))
    assert cells.count() == keys.count()


def test_circulation_respects_budget_and_holdouts(spark, sf01):
    sel = campaign.circulation_selection(spark, sf01, budget_share=0.6)
    total = sel.agg(F.sum("pieces")).first()[0]
    mailed = sel.filter("mail_flag = 1")
    budget_used = mailed.filter("tier = 'budget'").agg(F.sum("pieces")).first()[0] or 0
    fixed = mailed.filter("tier != 'budget'").agg(F.sum("pieces")).first()[0] or 0
    assert budget_used + fixed <= max(0.6 * total, fixed)
    assert sel.filter("holdout = 1 AND mail_flag = 1").count() == 0
    assert sel.filter("tier = 'forced_out' AND mail_flag = 1").count() == 0


def test_quota_fill_records_every_replacement(spark, sf01):
    out = campaign.lapsed_quota_fill(spark, sf01)
    changed = out.filter(F.col("cpn_nbr") != F.col("original_cpn_nbr"))
    assert changed.filter(F.col("method").isNull()).count() == 0
    assert out.filter(F.col("method").isNotNull() & (F.col("cpn_nbr") == F.col("original_cpn_nbr"))).count() == 0


def test_geo_distances_are_non_negative_and_rival_is_another_store(spark, sf01):
    g = member.geo_attributes(spark, sf01)
    assert g.filter((F.col("own_store_km") < 0) | (F.col("rival_store_km") < 0)).count() == 0
    assert g.filter(F.col("rival_store") == F.col("club_of_frequency")).count() == 0
    assert g.groupBy("mbrshp_sid").count().filter("count > 1").count() == 0
