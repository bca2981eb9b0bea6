"""Data-quality suites and control files over the feed tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date
from offerloom.functions.ranking import materialize
from offerloom.operators import conform as C
from offerloom.operators import quality as Q
from offerloom.plans.context import Context, scratch_path
from offerloom.sources import feeds

RUN_DATE = "2019-07-01"


def cast_check(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric text columns that cast to all nulls."""
    t = Context(spark, folder).t
    return Q.union_results(
        [
            Q.cast_check(t.basket_lines, "basket_lines", ["offer_id", "voided_purch_dtl_id", "article_nbr"]),
            Q.cast_check(t.members, "members", ["mbrshp_nbr"]),
            Q.cast_check(t.email_events, "email_events", ["mbrshp_nbr"]),
        ]
    )


def duplicate_key_rate(spark: SparkSession, folder: str, tol: float = 0.05) -> DataFrame:
    """Share of repeated key values per table and key set."""
    t = Context(spark, folder).t
    sets = [
        ("baskets", ["purch_hdr_id"]),
        ("basket_lines", ["purch_hdr_id", "purch_dtl_id"]),
        ("payments", ["purch_hdr_id", "purch_pymt_seq_id"]),
        ("members", ["mbrshp_sid"]),
        ("member_history", ["mbrshp_sid", "eff_dt"]),
    ]
    return Q.union_results([Q.check_duplicates(t.table(name), name, keys, tol) for name, keys in sets])


def offer_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns, start not after end and no constant column in the offers."""
    o = Context(spark, folder).t.offers.dropDuplicates()
    return Q.check_values(o, required=["cpn_nbr", "cpn_type", "cpn_start", "cpn_end"], start_end=("cpn_start", "cpn_end"))


def key_coverage(spark: SparkSession, folder: str, min_overlap: float = 0.75) -> DataFrame:
    """Basket keys of lines and payments against the basket headers."""
    t = Context(spark, folder).t
    return Q.union_results(
        [
            Q.check_key_coverage(t.basket_lines, t.baskets, "purch_hdr_id", "basket_lines>baskets", min_overlap),
            Q.check_key_coverage(t.payments, t.baskets, "purch_hdr_id", "payments>baskets", min_overlap),
        ]
    )


def daily_line_sales(lines: DataFrame) -> DataFrame:
    return C.distinct_lines(lines).groupBy("purch_dt").agg(F.sum("extended_prc_amt").alias("sales"))


def outlier_days(spark: SparkSession, folder: str, tol: float = 0.05) -> DataFrame:
    """The last seven sales days against the same weekday over the prior year."""
    t = Context(spark, folder).t
    return Q.check_outlier_days(daily_line_sales(t.basket_lines), "purch_dt", "sales", tol)


def outlier_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly basket counts and sales by z-score."""
    t = Context(spark, folder).t
    return Q.check_outlier_weeks(Q.week_counts(t.baskets), "week_end", ["trips", "sales"])


def rows_per_week_check(spark: SparkSession, folder: str, tol: float = 0.05) -> DataFrame:
    """Weekly basket counts against the mean weekly count."""
    t = Context(spark, folder).t
    b = C.distinct_baskets(t.baskets).withColumn("week_end", C.week_end("purch_dt"))
    return Q.check_rows_per_key(b, "week_end", tol)


def reconcile_daily_sales(spark: SparkSession, folder: str, tol: float = 0.001) -> DataFrame:
    """Daily line sales against the header feed's daily totals."""
    t = Context(spark, folder).t
    ours = daily_line_sales(t.basket_lines)
    theirs = C.distinct_baskets(t.baskets).groupBy("purch_dt").agg(F.sum("tot_sales_amt").alias("sales"))
    return Q.reconcile(ours, theirs, "purch_dt", "sales", tol)


def latest_delivery_check(spark: SparkSession, folder: str, run_date: str = RUN_DATE, max_age_days: int = 7) -> DataFrame:
    """Newest delivery on or before the run date per feed, and its freshness."""
    t = Context(spark, folder).t
    parts = []
    for name in ("baskets", "basket_lines"):
        status = feeds.latest_delivery(t.table(name).select("feed_dt"), run_date, max_age_days)
        parts.append(status.select(F.lit(name).alias("table_name"), "latest", "age_days", "fresh"))
    return parts[0].unionByName(parts[1])


def delivery_statistics(spark: SparkSession, folder: str, run_date: str = "2019-06-29", weeks: int = 4, tol: float = 0.15, out: str | None = None) -> DataFrame:
    """Check each week's delivery of baskets and lines against the last one that passed.

    One run for each of the last ``weeks`` deliveries, as a weekly load does
    it; returns the log of all runs.  Shares may change by twice as much as
    totals.
    """
    t = Context(spark, folder).t
    out = out or scratch_path(spark, "delivery_statistics")
    amount, returned = F.col("extended_prc_amt"), F.col("return_ind") == "Y"
    shares = {"baskets.without_member": 2 * tol, "basket_lines.returned": 2 * tol}
    for age in range(weeks - 1, -1, -1):
        last = as_date(run_date) - _dt.timedelta(days=7 * age)
        delivered = F.col("feed_dt").between(last - _dt.timedelta(days=6), last)
        baskets = Q.statistics_of(
            t.baskets.filter(delivered),
            "baskets",
            {"rows": F.count(F.lit(1)), "sales": F.sum("tot_sales_amt"), "stores": F.count_distinct("site_nbr"), "without_member": F.avg(F.col("mbrshp_sid").isNull().cast("int"))},
        )
        lines = Q.statistics_of(
            t.basket_lines.filter(delivered), "basket_lines", {"rows": F.count(F.lit(1)), "sales": F.sum(amount), "returned": F.avg(F.coalesce(returned, F.lit(False)).cast("int"))}
        )
        names = [f"baskets.{n}" for n in ("rows", "sales", "stores")] + [f"basket_lines.{n}" for n in ("rows", "sales")]
        Q.run_checks(log_path=out, run=last.isoformat(), statistics=baskets.unionByName(lines), tol=dict.fromkeys(names, tol) | shares)
    return spark.read.parquet(out).select("run", "check", "subject", "observed", "expected", "passed", "run_passed")


def load_if_fresh(spark: SparkSession, folder: str, name: str, run_date: str = RUN_DATE, max_age_days: int = 7) -> DataFrame:
    """Read a feed only when its newest delivery is fresh; otherwise stop."""
    df = Context(spark, folder).t.table(name)
    feeds.require_fresh(feeds.latest_delivery(df.select("feed_dt"), run_date, max_age_days), name)
    return df


def source_control_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily control totals of basket lines, written one folder per day."""
    totals = Q.source_control_totals(Context(spark, folder).t.basket_lines)
    out = out or scratch_path(spark, "line_controls")
    totals = materialize(totals)
    feeds.write_table(totals, out, formats=("csv",), partition_by="purch_dt", mode="overwrite")
    return totals


def payment_control_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily payment control totals per tender type, written one folder per day."""
    t = Context(spark, folder).t
    totals = Q.payment_control_totals(t.payments, t.baskets)
    out = out or scratch_path(spark, "payment_controls")
    totals = materialize(totals)
    feeds.write_table(totals, out, formats=("csv",), partition_by="purch_dt", mode="overwrite")
    return totals


def control_totals_by_key(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Control totals per store and day and per member, one file for each source and grain."""
    t = Context(spark, folder).t
    totals = materialize(Q.control_totals_by_key(t.basket_lines, t.payments, t.baskets))
    out = out or scratch_path(spark, "key_controls")
    feeds.write_table(totals.repartition("source", "grain"), out, formats=("csv",), partition_by=["source", "grain"], mode="overwrite")
    return totals
