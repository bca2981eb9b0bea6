"""Category profiles of several levels at once."""

import pytest
from pyspark.sql import functions as F

from offerloom.operators import profiles as P
from offerloom.plans import category
from offerloom.plans.context import Context


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return category.profiles(Context(spark, sf001)).toPandas().set_index(["level", "code"]).sort_index()


@pytest.mark.parametrize("level", ["ah5_cd", "ah4_cd", "article_nbr"])
def test_each_level_equals_a_run_of_its_own(spark, sf001, profiles, level):
    """Counted apart with distinct counts over the lines."""
    c = Context(spark, sf001)
    pop = category.population(c)
    lines = pop if level == "article_nbr" else P.C.attach_item(pop, c.t.item_master, (level,)).filter(F.col(level).isNotNull())
    year = lines.filter(P.in_period(c.as_of))
    want = year.groupBy(level).agg(
        F.count_distinct("mbrshp_sid").alias("members"), F.count_distinct("mbrshp_sid", "purch_dt").alias("trips"), F.sum("qty_in_units").alias("units"),
        F.count_distinct(F.when(F.month("purch_dt") == 12, F.col("mbrshp_sid"))).alias("m12"),
    ).toPandas().set_index(level)
    want = want[want.index.str.len() > 0]
    got = profiles.loc[level].reindex(want.index)
    assert len(want) > 5 and (got[["members", "trips", "units", "m12"]].astype(int) == want.astype(int)).all(axis=None)
    cycle = P.purchase_cycle(pop, c.t.item_master, level).toPandas().set_index(level).cycle_days.reindex(want.index)
    assert got.cycle_days.to_numpy() == pytest.approx(cycle.to_numpy(), nan_ok=True)


def test_seasons_of_each_level_have_mean_one(profiles):
    seasons = profiles[[f"season_{m}" for m in range(1, 13)]]
    for level in P.LEVELS:
        assert seasons.loc[level].stack().mean() == pytest.approx(1)


def test_the_lines_are_read_once_for_all_levels(spark, sf001, capsys):
    c = Context(spark, sf001)
    P.category_days(c.t.basket_lines.withColumn("mbrshp_sid", F.lit(1)), c.t.item_master, tuple(P.LEVELS)).explain()
    assert capsys.readouterr().out.count("basket_lines.parquet") == 1
