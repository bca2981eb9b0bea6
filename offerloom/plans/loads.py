"""The weekly load of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerloom.functions.dates import to_date_lit, week_end
from offerloom.functions.ranking import materialize
from offerloom.operators.conform import DATA_START
from offerloom.plans.context import Context, scratch_path
from offerloom.plans.quality import RUN_DATE
from offerloom.sources import feeds, schemas

#: For each feed its declared columns, the date that sets its week, and the column that names its owner.
FEEDS = {
    "baskets": (schemas.BASKETS, "purch_dt", None),
    "basket_lines": (schemas.BASKET_LINES, "purch_dt", "purch_hdr_id"),
    "payments": (schemas.PAYMENTS, "purch_dt", "purch_hdr_id"),
    "awards": (schemas.AWARDS, "awrd_cert_issue_dt", "mbrshp_sid"),
    "email_events": (schemas.EMAIL_EVENTS, "first_send_dt", "mbrshp_nbr"),
    "coupon_clips": (schemas.COUPON_CLIPS, "event_ts", "loyalty_nbr"),
}
CARD_DIGITS = 11
#: Most days between the events of feeds that are known by these only: certificates are issued once a year, mailings go out by season.
LONGER_AGES = {"awards": 366, "email_events": 100, "coupon_clips": 31}


class SchemaError(RuntimeError):
    """Raised when a feed lacks a declared column or has it in another type."""


def require_schema(df: DataFrame, ddl: str, name: str) -> None:
    """Stop unless ``df`` has the declared columns and types."""
    have = {f.name: f.dataType for f in df.schema}
    wrong = [f.name for f in schemas.schema(ddl) if have.get(f.name) != f.dataType]
    if wrong:
        raise SchemaError(f"{name}: missing or of another type: {', '.join(wrong)}")


def delivery_dates(name: str, df: DataFrame, baskets: DataFrame) -> DataFrame:
    """The dates (``feed_dt``) that tell how new a feed is: those of delivery, or else of its events.

    Payments have no date of their own and take that of their basket.
    """
    if "feed_dt" in df.columns:
        return df.select("feed_dt")
    date = FEEDS[name][1]
    if date not in df.columns:
        return baskets.join(df.select("purch_hdr_id"), "purch_hdr_id", "left_semi").select(F.col(date).alias("feed_dt"))
    return df.select(F.to_date(date).alias("feed_dt"))


def with_reason(name: str, rows: DataFrame, baskets: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct ``rows`` of a feed with their week and, if they can't be loaded, the ``reason``.

    Lines and payments belong to a basket, which also gives payments their
    date; awards belong to a member, email and clip events to a card number.
    """
    _, date, owner = FEEDS[name]
    early = F.col("purch_dt") < to_date_lit(DATA_START)
    if owner is None:
        return rows.withColumns({"week_end": week_end(date), "reason": F.when(early, "before the first date")})
    if owner == "purch_hdr_id":
        owners = baskets.select(F.col("purch_hdr_id").alias("_owner"), F.col("purch_dt").alias("_date"), F.when(early, "before the first date").alias("_reason"))
        key = F.col(owner)
    else:
        column = "mbrshp_sid" if owner == "mbrshp_sid" else "mbrshp_nbr"
        owners = members.select(F.col(column).alias("_owner"), F.lit(None).cast("date").alias("_date"), F.lit(None).cast("string").alias("_reason"))
        key = F.col(owner) if owner == "mbrshp_sid" else F.trim(owner)
        if name == "email_events":
            key = F.when(F.length(key) < CARD_DIGITS, F.lpad(key, CARD_DIGITS, "0")).otherwise(key)
    owners = owners.dropDuplicates(["_owner"]).withColumn("_found", F.lit(1))
    out = rows.withColumn("_key", key).join(owners, F.col("_key") == F.col("_owner"), "left")
    own_date = F.col(date) if date in rows.columns else F.lit(None).cast("date")
    return out.withColumns(
        {
            "week_end": week_end(F.coalesce("_date", F.to_date(own_date))),
            "reason": F.when(F.col("_found").isNull(), "no owner").otherwise(F.col("_reason")),
        }
    ).drop("_key", "_owner", "_date", "_reason", "_found")


def weekly_feed_load(spark: SparkSession, folder: str, out: str | None = None, run_date: str = RUN_DATE, max_age_days: int = 7) -> DataFrame:
    """Load all weekly feeds: drop repeats, set aside rows without an owner,
    write the rest by week, and report the counts.

    Nothing is written if a feed is missing or stale or its columns differ
    from those declared.  Good rows go to ``<out>/<feed>``, the others with
    their reason to ``<out>/<feed>_rejected``; a rerun replaces both, weeks that
    have no rows any more included.
    """
    t = Context(spark, folder).t
    tables = {name: t.table(name) for name in FEEDS}
    for name, df in tables.items():
        require_schema(df, FEEDS[name][0], name)
        dates, oldest = delivery_dates(name, df, t.baskets), max(max_age_days, LONGER_AGES.get(name, 0))
        feeds.require_fresh(feeds.latest_delivery(dates, run_date, oldest), name)
    out = out or scratch_path(spark, "weekly_load")
    counts = None
    for name, df in tables.items():
        rows = materialize(with_reason(name, df.dropDuplicates(), t.baskets, t.members))
        good = F.col("reason").isNull()
        feeds.write_table(rows.filter(good).drop("reason"), f"{out}/{name}", partition_by="week_end", mode="overwrite", whole_table=True)
        feeds.write_table(rows.filter(~good), f"{out}/{name}_rejected", mode="overwrite")
        loaded = rows.agg(F.count_if(~good).alias("rejected"), F.count_if(good).alias("rows_written"))
        count = df.agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(loaded).select(
            F.lit(name).alias("feed"), "rows_read", (F.col("rows_read") - F.col("rejected") - F.col("rows_written")).alias("repeats"), "rejected", "rows_written"
        )
        counts = count if counts is None else counts.unionByName(count)
    return counts


def load_delimited_feed(spark: SparkSession, pattern: str, schema: T.StructType, key: str, run_date: str = RUN_DATE, max_age_days: int = 7, out: str | None = None) -> DataFrame:
    """Load the newest dated delivery of a delimited text feed.

    Good records go to ``<out>/loaded`` in typed columns, broken ones to
    ``<out>/broken`` with their key and full text.  Returns both as one table.
    """
    out = out or scratch_path(spark, "delimited_feed")
    records = materialize(feeds.read_delimited(spark, feeds.latest_dated_files(spark, pattern, run_date, max_age_days), schema, key))
    feeds.write_table(records.filter(F.col("broken") == 0).drop("broken", "raw"), f"{out}/loaded", mode="overwrite")
    feeds.write_table(records.filter(F.col("broken") == 1).select(key, "raw"), f"{out}/broken", mode="overwrite")
    return records
