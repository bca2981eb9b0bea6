"""Loads that write tables: reruns, replacement in place, and stops before any harm."""

import pytest
from pyspark.sql import functions as F

from offerloom.plans.conformed import upsert_assignment_history
from offerloom.plans.loads import FEEDS, SchemaError, require_schema, weekly_feed_load
from offerloom.plans.quality import control_totals_by_key
from offerloom.sources.feeds import StaleFeedError
from offerloom.streaming.deliveries import merge_batch, read_merged


def test_history_replaced_in_place_keeps_the_removed_rows(spark, tmp_path):
    path = str(tmp_path / "history")
    spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (1, 8, "c")], "member long, experiment_id long, cpn_nbr string").write.parquet(path)
    rerun = spark.createDataFrame([(1, 7, "z")], "member long, experiment_id long, cpn_nbr string")
    got = upsert_assignment_history(spark, spark.read.parquet(path), rerun, "rerun", path, force=True)
    assert sorted(map(tuple, got.collect())) == [(1, 7, "z"), (1, 8, "c"), (2, 7, "b")]
    assert [r.cpn_nbr for r in spark.read.parquet(f"{path}_removed").collect()] == ["a"]
    with pytest.raises(FileExistsError):
        upsert_assignment_history(spark, got, rerun, "again", path)
    assert spark.read.parquet(f"{path}_removed").count() == 1


def test_second_delivery_keeps_earlier_baskets(spark, tmp_path):
    table = f"file://{tmp_path}/baskets"

    def delivery(*ids, date="2019-01-01"):
        rows = spark.createDataFrame([(i,) for i in ids], "purch_hdr_id long")
        return rows.selectExpr("purch_hdr_id", "1L AS mbrshp_sid", "1 AS site_nbr", f"DATE'{date}' AS purch_dt", "1D AS tot_sales_amt", "DATE'2019-01-02' AS feed_dt")

    merge_batch(spark, delivery(1, 2), table)
    merge_batch(spark, delivery(2, 3).unionByName(delivery(4, date="2016-12-31")), table)
    assert sorted(r.purch_hdr_id for r in read_merged(spark, table).collect()) == [1, 2, 3]


def test_weekly_load_counts_every_row_and_can_be_repeated(spark, sf01, tmp_path):
    first = weekly_feed_load(spark, sf01, str(tmp_path / "load")).collect()
    assert len(first) == 6 and all(r.rows_read == r.repeats + r.rejected + r.rows_written for r in first)
    for r in first:
        assert spark.read.parquet(str(tmp_path / "load" / r.feed)).count() == r.rows_written
    with pytest.raises(StaleFeedError):
        weekly_feed_load(spark, sf01, str(tmp_path / "late"), run_date="2021-01-01")
    assert not (tmp_path / "late").exists()
    with pytest.raises(SchemaError):
        require_schema(spark.range(1), "id long, name string", "feed")


@pytest.fixture(scope="module")
def feeds_folder(spark, sf001, tmp_path_factory):
    """Writes all feeds to a new folder, some of them changed."""

    def make(**changed):
        folder = str(tmp_path_factory.mktemp("feeds"))
        for name in [*FEEDS, "members"]:
            df = spark.read.parquet(f"{sf001}/{name}.parquet")
            changed.get(name, lambda df: df)(df).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return make


@pytest.mark.parametrize("name", FEEDS)
def test_each_feed_must_be_new_enough(spark, feeds_folder, tmp_path, name):
    date = {"baskets": "feed_dt", "basket_lines": "feed_dt", "payments": None}.get(name, FEEDS[name][1])
    old = (lambda df: df.filter(F.col(date) < "2018-06-01")) if date else (lambda df: df.limit(0))
    with pytest.raises(StaleFeedError, match=name):
        weekly_feed_load(spark, feeds_folder(**{name: old}), str(tmp_path / "load"))
    assert not (tmp_path / "load").exists()


def test_a_rerun_drops_weeks_that_became_empty(spark, feeds_folder, tmp_path):
    out = str(tmp_path / "load")
    weekly_feed_load(spark, feeds_folder(), out)
    before = spark.read.parquet(f"{out}/awards").filter("week_end < '2018-09-01'").count()
    moved = lambda df: df.withColumn("awrd_cert_issue_dt", F.greatest("awrd_cert_issue_dt", F.to_date(F.lit("2018-09-02"))))
    counts = {r.feed: r for r in weekly_feed_load(spark, feeds_folder(awards=moved), out).collect()}
    after = spark.read.parquet(f"{out}/awards")
    assert before > 0 == after.filter("week_end < '2018-09-01'").count() and after.count() == counts["awards"].rows_written


def test_store_totals_add_up(spark, sf01):
    totals = control_totals_by_key(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/basket_lines.parquet").distinct().agg(F.sum("extended_prc_amt")).first()[0]
    by_day = totals.filter("source = 'lines' AND grain = 'store_day'").agg(F.sum("amount"), F.sum("baskets")).first()
    assert by_day[0] == pytest.approx(lines)
    assert totals.groupBy("source", "grain", "site_nbr", "purch_dt", "mbrshp_sid").count().filter("count > 1").count() == 0
