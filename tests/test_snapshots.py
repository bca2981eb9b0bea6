import datetime as dt

from offerloom.operators.propensity import totals_around


def test_totals_include_both_ends_and_repeat_for_each_anchor(spark):
    day = lambda n: dt.date(2020, 3, 1) + dt.timedelta(n)
    anchors = spark.createDataFrame([(1, "a", day(10)), (1, "b", day(10)), (1, "c", day(14)), (2, "a", day(10)), (3, "a", day(10))], "mbrshp_sid long, campaign string, at date")
    events = spark.createDataFrame([(1, day(3), 1), (1, day(4), 2), (1, day(10), 4), (1, day(11), 8), (1, day(14), 16), (2, day(17), 32), (4, day(10), 64)], "mbrshp_sid long, on date, n long")
    found = totals_around(anchors, "at", events, "on", {"before": ("n", -6, 0), "after": ("n", 0, 6)})
    assert found.columns == ["mbrshp_sid", "campaign", "at", "before", "after"]
    got = sorted((r.mbrshp_sid, r.campaign, r.before, r.after) for r in found.collect())
    assert got == [(1, "a", 6, 28), (1, "b", 6, 28), (1, "c", 28, 16), (2, "a", 0, 0), (3, "a", 0, 0)]
