"""Chained and caller-written rankings, layout conditions, holidays and folds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from offerloom.operators import experiments as E
from offerloom.operators import propensity as PM
from offerloom.operators import strategies as S


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def candidates(spark):
    made = [(1, "a", 0.9, "hook"), (1, "b", 0.8, "stretch"), (1, "c", 0.8, "stretch"), (2, "b", 0.7, "stretch"), (2, "a", 0.6, "hook"), (2, "c", 0.5, "stretch")]
    return spark.createDataFrame(made, "mbrshp_sid long, cpn_nbr string, score double, label string")


def test_picks_stay_where_they_keep_their_rank(candidates):
    by_score = lambda df: S.rank_in_order(df, 12, F.col("score").desc())
    full = by_score(candidates)
    chained = S.compose(candidates, [lambda df: df.filter("label = 'stretch'"), by_score, lambda df: S.rank_matching_score(df, full)])
    # member 1 has the hook offer first, so no stretch offer keeps its rank; member 2 keeps the first only
    assert rows(chained) == [(2, 1, "b")]


def test_a_callers_query_ranks_candidates(candidates):
    best = "WITH w AS (SELECT *, '{x}' AS brace FROM candidates) SELECT mbrshp_sid, cpn_nbr, brace, row_number() OVER (PARTITION BY mbrshp_sid ORDER BY score DESC, cpn_nbr) AS rank FROM w"
    assert rows(S.rank_by_sql(candidates, best)) == rows(S.rank_in_order(candidates, 12, F.col("score").desc()))


@pytest.mark.parametrize(
    "query",
    [
        "SELECT mbrshp_sid, cpn_nbr FROM candidates",
        "SELECT mbrshp_sid, cpn_nbr, 1 AS rank FROM candidates",
        "SELECT mbrshp_sid, 'a' AS cpn_nbr, row_number() OVER (ORDER BY score) AS rank FROM candidates",
        "SELECT mbrshp_sid, cpn_nbr, CAST(NULL AS INT) AS rank FROM candidates WHERE cpn_nbr = 'a'",
    ],
)
def test_rankings_that_break_the_rules_are_refused(candidates, query):
    with pytest.raises(S.InvalidRanking):
        S.rank_by_sql(candidates, query)


def test_members_without_primary_picks_count_as_unsatisfied(spark):
    fitted = spark.createDataFrame([(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 1), (3, 1, 1)], "mbrshp_sid long, slot int, is_fallback int")
    members = spark.createDataFrame([(1,), (4,), (4,)], "mbrshp_sid long")
    assert rows(E.layout_satisfied(fitted, [1, 2], members)) == [(1, 2, 1), (2, 1, 0), (3, 0, 0), (4, 0, 0)]


def test_holidays_of_known_years(spark):
    got = {r.holiday for r in PM.public_holidays(spark.createDataFrame([(2021,), (2022,), (2023,)], "year int")).collect()}
    known = """2021-01-01 2021-01-18 2021-02-15 2021-05-31 2021-07-05 2021-09-06 2021-10-11 2021-11-11 2021-11-25 2021-12-24
    2021-12-31 2022-01-17 2022-02-21 2022-05-30 2022-07-04 2022-09-05 2022-10-10 2022-11-11 2022-11-24 2022-12-26
    2023-01-02 2023-01-16 2023-02-20 2023-05-29 2023-07-04 2023-09-04 2023-10-09 2023-11-10 2023-11-23 2023-12-25"""
    assert got == {dt.date.fromisoformat(d) for d in known.split()}


def test_windows_see_the_holidays_in_them(spark):
    """Thanksgiving moves by a week between years; New Year's Day 2022 is observed in 2021."""
    weeks = [dt.date(2018, 9, 15), dt.date(2019, 10, 19), dt.date(2021, 10, 30), dt.date(2019, 5, 25)]
    found = {r.week_end: r for r in PM.holiday_weeks(spark.createDataFrame([(w,) for w in weeks + weeks], "week_end date")).collect()}
    assert [found[w].first_holiday for w in weeks] == [dt.date(2018, 11, 12), dt.date(2019, 11, 28), dt.date(2021, 12, 24), dt.date(2019, 7, 4)]
    assert [found[w].holidays for w in weeks] == [1, 1, 2, 1]


def test_a_member_is_never_on_both_sides_of_a_fold(spark):
    df = spark.range(3000).select((F.col("id") % 600).alias("mbrshp_sid"))
    per = PM.member_folds(df, 3).groupBy("mbrshp_sid").agg(F.count_distinct("fold").alias("n"), F.first("fold").alias("fold"))
    assert per.filter("n > 1").count() == 0
    sizes = [r["count"] for r in per.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 150
