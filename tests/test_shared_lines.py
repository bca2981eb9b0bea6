"""Lines that a job writes once for several of its steps."""

import pytest
from pyspark.sql import functions as F

from offerloom.operators import conform as C
from offerloom.operators.features import email_open_rate
from offerloom.operators.offers import lapsed_eligibility
from offerloom.plans import category
from offerloom.plans.offers import OfferInputs

HEADER = "purch_hdr_id long, mbrshp_sid long, site_nbr int, purch_dt date"
LINE = """purch_hdr_id long, purch_dtl_id int, purch_dt date, article_nbr string, mc_cd string, sales_ctgry_cd string,
sales_qty double, qty_in_units int, extended_prc_amt double, discount_type_cd string"""
ITEM = "article_nbr string, gtin_cd string, eff_dt date, exp_dt date, ah4_cd string, ah5_cd string"


@pytest.fixture
def inputs(spark):
    """Made-up sales to a member, to one who spends too much, to a house account and to nobody, with a gift card and a repeated line."""
    day = spark.sql("SELECT date'2019-06-01' AS d").first().d
    line = lambda basket, n, article, mc="1", price=2.0: (basket, n, day, article, mc, "03", 1.0, 1, price, None)
    lines = [line(1, 1, "a"), line(1, 1, "a"), line(1, 2, "b"), line(1, 3, "a", "990000101"), line(1, 4, None), line(2, 1, "a", price=6e5), line(3, 1, "b"), line(4, 1, "b")]
    tables = {
        "basket_lines": spark.createDataFrame(lines, LINE),
        "baskets": spark.createDataFrame([(1, 1, 7, day), (1, 1, 7, day), (2, 2, 7, day), (3, 3, 8, day), (4, None, 9, day)], HEADER),
        "members": spark.createDataFrame([(1, "01"), (2, "02"), (3, "99")], "mbrshp_sid long, mbrshp_nbr string"),
        "item_master": spark.createDataFrame([("a", "1", day, day, "A", "A1"), ("b", "2", day, day, "B", "B1")], ITEM),
    }
    inputs = OfferInputs(spark, "unused")
    inputs.t._cache.update(tables)
    return inputs


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_profiles_read_the_written_lines(inputs):
    columns = ("purch_hdr_id", "mbrshp_sid", "purch_dt", "article_nbr", "qty_in_units", "extended_prc_amt")
    before = rows(category.population(inputs), *columns)
    assert [r[3] for r in before] == ["a", "b", None]
    written = category.population(inputs.with_shared_lines())
    assert rows(written, *columns) == before
    assert written.inputFiles() and all("offerloom-tables" in f for f in written.inputFiles())


def test_assortments_read_the_written_lines_of_all_customers(inputs):
    t, columns = inputs.t, ("site_nbr", "ah5_cd", "sales", "carried")
    want = rows(C.store_assortment(t.basket_lines, t.baskets, t.item_master), *columns)
    assert len(want) == 6 and (9, "B1", 2.0, 1) in want
    assert rows(inputs.with_shared_lines().assortment, *columns) == want


def test_repeated_lines_with_texts_are_found_without_sorting(inputs, capsys):
    found = C.distinct_lines(inputs.t.basket_lines, ["article_nbr", "mc_cd"])
    found.explain()
    assert "Sort" not in capsys.readouterr().out
    assert found.count() == 7 and found.columns == ["purch_hdr_id", "purch_dtl_id", "article_nbr", "mc_cd"]


def test_purchases_of_some_categories_read_no_others(inputs):
    listed = inputs.spark.createDataFrame([("A1",), ("A1",), (None,)], "ah5_cd string")
    found = inputs.purchases_of(listed)
    # repeats stay: basket 1 is there twice, as is its first line
    assert rows(found.distinct(), "mbrshp_sid", "ah5_cd", "qty_in_units") == [(1, "A1", 1), (2, "A1", 1)]


def test_lapsed_offers_go_to_members_without_purchases(inputs):
    spark, t = inputs.spark, inputs.t
    offers = spark.createDataFrame([("x", 10), ("y", 10), ("z", 1), ("n", None)], "cpn_nbr string, closure_window long")
    catalog = spark.createDataFrame([("x", "A1"), ("y", "B1"), ("z", "A1"), ("n", "A1")], "cpn_nbr string, ah5_cd string")
    members = t.members.selectExpr("mbrshp_sid", "if(mbrshp_sid = 2, date'2019-01-01', date'2020-01-01') AS mbrshp_exp_dt")
    found = lapsed_eligibility(offers, catalog, members, inputs.purchases_of(catalog))
    assert rows(found, "cpn_nbr", "mbrshp_sid") == [("x", 3), ("z", 1), ("z", 3)]


def test_open_rates_are_summed_up_in_all_tasks(spark):
    """A mail of May 2019, opened in its second week, to each of 100 made-up members."""
    members = spark.range(100).selectExpr("id AS mbrshp_sid", "lpad(id, 11, '0') AS mbrshp_nbr")
    weeks = members.selectExpr("mbrshp_sid", "explode(sequence(date'2019-05-04', date'2019-05-25', interval 7 days)) AS week_end")
    mails = members.selectExpr("mbrshp_nbr", "'m' AS mail_id", "date'2019-05-06' AS first_send_dt", "date'2019-05-13' AS first_open_dt", "1 AS total_open", "'text' AS subject")
    found = email_open_rate(weeks, mails.unionByName(mails), members, "2019-05-04")
    assert sorted({(str(r.week_end), r.sent, r.opened, r.open_rate) for r in found.collect()}) == [
        ("2019-05-04", 0, 0, 0.0), ("2019-05-11", 1, 0, 0.0), ("2019-05-18", 1, 1, 1.0), ("2019-05-25", 1, 1, 1.0)
    ]
    assert found.select(F.spark_partition_id()).distinct().count() > 4
