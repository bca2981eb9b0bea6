"""Jobs that conform raw feeds: calendars, line views, identities, history,
conformed fact tables and the member-week spine.

Each job takes a Spark session and the folder holding the feed tables and
returns a DataFrame.  Jobs that persist a table take an output folder; by
default they write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize
from offerloom.operators import conform as C
from offerloom.operators import quality as Q
from offerloom.plans.context import AS_OF, END, START, Context, scratch_path
from offerloom.sources import feeds
from offerloom.sources import schemas as S
from offerloom.sources.upsert import upsert_with_audit


def fiscal_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fiscal calendar spanning the basket dates."""
    return C.fiscal_calendar(Context(spark, folder).t.baskets)


def qualifying_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The three qualifying views of each distinct basket line."""
    return C.qualifying_flags(Context(spark, folder).t.basket_lines)


def brand_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical surrogate codes for cleaned brand names."""
    return C.brand_codes(Context(spark, folder).t.item_master)


def latest_item_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's article and categories from the current item version."""
    t = Context(spark, folder).t
    return C.latest_item_category(t.basket_lines, t.item_master)


def member_week_spine(spark: SparkSession, folder: str, start=START, end=END, as_of=AS_OF) -> DataFrame:
    """Dense member x week spine with a year of warm-up."""
    t = Context(spark, folder).t
    return C.member_week_spine(t.baskets, t.members, start, end, as_of)


def fuel_service_start(spark: SparkSession, folder: str, threshold: float = 10000.0) -> DataFrame:
    """First week each store's trailing fuel sales reach the threshold."""
    t = Context(spark, folder).t
    return C.fuel_service_start(t.basket_lines, t.baskets, threshold)


def store_assortment(spark: SparkSession, folder: str, as_of=AS_OF, threshold: float = 0.0) -> DataFrame:
    """Store x fine-category grid of the last year with a carried flag."""
    t = Context(spark, folder).t
    return C.store_assortment(t.basket_lines, t.baskets, t.item_master, as_of, threshold).select(
        "site_nbr", "ah5_cd", "sales", "carried"
    )


def consistent_member_sample(spark: SparkSession, folder: str, fraction: float = 0.05, out: str | None = None) -> DataFrame:
    """Write a 5% member sample of members, baskets, lines and payments and
    return the rows per table and sampled member."""
    t = Context(spark, folder).t
    parts = C.consistent_sample(t.members, t.baskets, t.basket_lines, t.payments, fraction)
    out = out or scratch_path(spark, "member_sample")
    counts = []
    for name in ("baskets", "basket_lines", "payments"):
        path = f"{out}/{name}"
        feeds.write_table(parts[name], path, mode="overwrite")
        written = spark.read.parquet(path)
        counts.append(
            written.groupBy("mbrshp_sid").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "mbrshp_sid", "row_count"
            )
        )
    feeds.write_table(parts["members"], f"{out}/members", mode="overwrite")
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def card_number_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned card numbers of the email feed and whether they match a member."""
    t = Context(spark, folder).t
    return C.card_number_cleanup(t.email_events, t.members)


def snapshot_as_of(spark: SparkSession, folder: str, as_of="2019-07-20") -> DataFrame:
    """Baskets of the weekly snapshot in force at ``as_of``."""
    b = C.distinct_baskets(Context(spark, folder).t.baskets)
    snap = feeds.read_snapshot(b, as_of)
    return snap.select("purch_hdr_id", "mbrshp_sid", "site_nbr", "purch_dt", "tot_sales_amt", "week_end").dropDuplicates()


def conform_baskets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the basket feed with its declared schema, de-duplicate, stamp weeks,
    validate and write partitioned by week; returns the written table."""
    raw = feeds.read_feed(spark, f"{folder}/baskets.parquet", S.schema(S.BASKETS), fmt="parquet", dedupe=False)
    conformed = C.conform_baskets(raw)
    checks = Q.check_schema(conformed, S.schema(S.CONFORMED_BASKETS), "conformed_baskets").unionByName(
        conformed.agg(F.count(F.lit(1)).alias("_n")).select(*Q.result("row_count", "conformed_baskets", F.col("_n"), 1.0, F.col("_n") > 0))
    )
    Q.run_checks(checks, raise_on_fail=True)
    out = out or scratch_path(spark, "baskets")
    feeds.write_table(conformed, out, partition_by="week_end", mode="overwrite")
    return spark.read.schema(S.schema(S.CONFORMED_BASKETS)).parquet(out).select(*S.schema(S.CONFORMED_BASKETS).names)


def conform_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Conformed basket lines written by week; lines without a basket are reported."""
    t = Context(spark, folder).t
    lines = C.conform_lines(t.basket_lines, t.baskets, t.item_master)
    out = out or scratch_path(spark, "basket_lines")
    orphans = C.orphan_lines(t.basket_lines, t.baskets).agg(F.count(F.lit(1)).alias("_n"))
    feeds.write_table(orphans.select(*Q.result("orphan_lines", "basket_lines", F.col("_n"), 0.0, F.col("_n") == 0)), f"{out}_report", mode="overwrite")
    feeds.write_table(lines, out, partition_by="week_end", mode="overwrite")
    return spark.read.parquet(out).select(*lines.columns)


def conform_payments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Conformed payments written by week."""
    t = Context(spark, folder).t
    pays = C.conform_payments(t.payments, t.baskets)
    out = out or scratch_path(spark, "payments")
    feeds.write_table(pays, out, partition_by="week_end", mode="overwrite")
    return spark.read.parquet(out).select(*pays.columns)


def clean_member_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One history version per member and effective date, positive intervals only."""
    h = C.clean_history(Context(spark, folder).t.member_history)
    out = out or scratch_path(spark, "member_history")
    feeds.write_table(h, out, mode="overwrite")
    return spark.read.parquet(out)


def email_member_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Email events resolved to members; counts malformed and unmatched ids."""
    t = Context(spark, folder).t
    events = C.email_member_events(t.email_events, t.members)
    out = out or scratch_path(spark, "member_email")
    feeds.write_table(C.identity_report(t.email_events.dropDuplicates(), t.members, "mbrshp_nbr"), f"{out}_report", mode="overwrite")
    feeds.write_table(events, out, mode="overwrite")
    return spark.read.parquet(out)


def clip_member_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clip events resolved to members; writes the digital-account member list."""
    t = Context(spark, folder).t
    clips = C.clip_member_events(t.coupon_clips, t.members)
    out = out or scratch_path(spark, "member_clips")
    feeds.write_table(C.identity_report(t.coupon_clips.dropDuplicates(), t.members, "loyalty_nbr", exact=True), f"{out}_report", mode="overwrite")
    feeds.write_table(C.digital_members(t.coupon_clips, t.members), f"{out}_digital_members", mode="overwrite")
    feeds.write_table(clips, out, mode="overwrite")
    return spark.read.parquet(out).select("mbrshp_sid", "offercode", "clip_date", "week_end", "clips")


def upsert_assignment_history(spark: SparkSession, history: DataFrame, incoming: DataFrame, run_name: str, out: str, force: bool = False) -> DataFrame:
    """Upsert a rerun's assignments into the assignment history at ``out``.

    Rows of (member, experiment) pairs present in ``incoming`` are replaced;
    other rows are kept.  Removed rows are appended to ``<out>_removed`` with
    the run name.  An existing history is only replaced with ``force``.
    """
    merged, removed = upsert_with_audit(history, incoming, ["member", "experiment_id"], run_name)
    if force:
        # ``history`` may be the table at ``out``: read all of it, log included, before replacing it
        merged = materialize(merged)
    else:
        feeds.require_new(spark, out)
    feeds.write_table(removed, f"{out}_removed", mode="append")
    feeds.write_table(merged, out, mode="overwrite" if force else "errorifexists")
    return spark.read.parquet(out).select(*history.columns)
