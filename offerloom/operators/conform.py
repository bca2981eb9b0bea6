"""Conforming raw facts and dimensions.

Shared shapes used by every later stage:

* ``distinct_baskets`` / ``distinct_lines`` / ``distinct_payments`` - exact
  repeats dropped.  Each table is hash-partitioned on ``purch_hdr_id`` first,
  which satisfies both the de-duplication and the later basket join, so each
  fact table is shuffled once.
* ``latest_items`` - one current item-master version per article.  Spark
  broadcasts it while its size allows.
* ``lines_with_basket`` - lines with their basket's member, store and date.
* ``basket_facts`` - one row per distinct basket with line measures rolled up
  (in-store, fuel, online, coupon).  Member features aggregate this table,
  which is several times smaller than the lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date, to_date_lit, week_end
from offerloom.functions.hashing import hex_prefix_uint, sha_hex
from offerloom.functions.ranking import first_per_group
from offerloom.functions.text import clean_card_number

# Merchandise classes that are not merchandise: gift cards and cafe.
NON_MERCH_MC = ("990000101", "990000102")
# Sales category codes of the line feed.
INSTORE, FUEL, ONLINE = "03", "01", "05"
# Discount type codes: paper coupon, digital coupon, clipped digital coupon.
PAPER, DIGITAL, CLIPPED = "ZPAP", "ZCOU", "ZCLP"
# Discount type priced at zero for in-store lines.
ZERO_PRICED_DISCOUNT = "ZECM"
DATA_START = "2017-01-01"


def _dedupe_on(df: DataFrame, *key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, partitioned by basket.

    Rows with equal keys are repeats of each other, so the columns that a job
    doesn't use are neither read nor shuffled.  A job that names its
    ``columns`` has them compared whole: Spark hashes texts in a key, but
    sorts all rows to carry texts beside it.
    """
    df = df.repartition("purch_hdr_id")
    if columns is None:
        return df.dropDuplicates(list(key))
    return df.select(*key, *[c for c in columns if c not in key]).distinct()


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Basket headers with exact repeats counted once, partitioned by basket."""
    return _dedupe_on(baskets, "purch_hdr_id")


def distinct_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Basket lines with exact repeats counted once, partitioned by basket; of
    their columns only the key and ``columns``, if given."""
    return _dedupe_on(lines, "purch_hdr_id", "purch_dtl_id", columns=columns)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact repeats counted once, partitioned by basket."""
    return _dedupe_on(payments, "purch_hdr_id", "purch_pymt_seq_id")


def instore_line() -> F.Column:
    """In-store sale: category 03 with positive quantity and units."""
    return (
        (F.col("sales_ctgry_cd") == INSTORE)
        & (F.col("sales_qty") > 0)
        & (F.col("qty_in_units") > 0)
    )


def is_merch(mc_col: str = "mc_cd") -> F.Column:
    """Merchandise: a non-null class that is not a gift card or cafe."""
    return F.col(mc_col).isNotNull() & ~F.col(mc_col).isin(*NON_MERCH_MC)


def latest_items(items: DataFrame) -> DataFrame:
    """Current version per article: latest eff_dt, then latest exp_dt, then smallest gtin_cd."""
    return first_per_group(
        items.filter(F.col("article_nbr").isNotNull()),
        "article_nbr",
        [F.col("eff_dt").desc(), F.col("exp_dt").desc(), F.col("gtin_cd").asc()],
    )


def attach_item(lines: DataFrame, items: DataFrame, cols=("ah4_cd", "ah5_cd")) -> DataFrame:
    """Left-join the current item version's columns on article_nbr."""
    current = latest_items(items).select("article_nbr", *cols)
    existing = [c for c in cols if c in lines.columns]
    return lines.drop(*existing).join(current, "article_nbr", "left")


def lines_with_basket(lines: DataFrame, baskets: DataFrame, basket_cols=("mbrshp_sid", "site_nbr", "purch_dt"), line_cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct lines (of their columns ``line_cols``, if given) inner-matched
    to distinct baskets; the basket's member, store and date replace the
    line's own.  Adds ``week_end``."""
    b = distinct_baskets(baskets).select("purch_hdr_id", *basket_cols)
    l = distinct_lines(lines, line_cols)
    l = l.drop(*[c for c in basket_cols if c in l.columns])
    out = l.join(b, "purch_hdr_id")
    if "purch_dt" in basket_cols:
        out = out.withColumn("week_end", week_end("purch_dt"))
    return out


def member_lines(lines: DataFrame, baskets: DataFrame, items: DataFrame | None = None, item_cols=("ah4_cd", "ah5_cd")) -> DataFrame:
    """Lines of baskets with a member, with the current item hierarchy."""
    out = lines_with_basket(lines, baskets).filter(F.col("mbrshp_sid").isNotNull())
    if items is not None:
        out = attach_item(out, items, item_cols)
    return out


def _coupon(codes) -> F.Column:
    return F.col("discount_type_cd").isin(*codes)


def basket_facts(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """One row per distinct basket with line measures rolled up.

    Baskets without lines keep zero measures; lines without a basket drop
    out.  The line roll-up groups by ``purch_hdr_id`` on the already
    partitioned distinct lines, so it adds no shuffle.
    """
    l = distinct_lines(lines)
    ins = instore_line()
    fuel = F.col("sales_ctgry_cd") == FUEL
    online = F.col("sales_ctgry_cd") == ONLINE
    pz = _coupon([DIGITAL, PAPER])
    zero = F.lit(0.0)

    def s(cond, val):
        return F.sum(F.when(cond, val).otherwise(zero))

    agg = l.groupBy("purch_hdr_id").agg(
        F.max(F.when(ins, 1).otherwise(0)).alias("instore"),
        s(ins, F.coalesce(F.col("extended_prc_amt"), zero)).alias("instore_sales"),
        s(ins & pz, F.coalesce(F.col("reduction_amt"), zero)).alias("instore_coupon_reduction"),
        s(pz, F.coalesce(F.col("reduction_amt"), zero)).alias("coupon_reduction"),
        F.sum(F.when(ins, F.col("qty_in_units")).otherwise(0)).cast("bigint").alias("units"),
        F.sum(F.when(ins & (F.col("extended_unit_prc_amt") > 50), F.col("qty_in_units")).otherwise(0))
        .cast("bigint")
        .alias("units_over_50"),
        F.max(F.when(fuel, 1).otherwise(0)).alias("fuel"),
        s(fuel, F.coalesce(F.col("extended_prc_amt"), zero)).alias("fuel_sales"),
        s(fuel, F.coalesce(F.col("sales_qty"), zero)).alias("fuel_qty"),
        F.max(F.when(online, 1).otherwise(0)).alias("online"),
        s(online, F.coalesce(F.col("extended_prc_amt"), zero)).alias("online_sales"),
        F.sum(F.when(_coupon([PAPER, DIGITAL, CLIPPED]), 1).otherwise(0)).cast("bigint").alias("line_redemptions"),
        s(_coupon([PAPER, DIGITAL, CLIPPED]), F.coalesce(F.col("reduction_amt"), zero)).alias("line_savings"),
        F.sum(F.when(_coupon([DIGITAL, CLIPPED]), 1).otherwise(0)).cast("bigint").alias("digital_redemptions"),
        F.max(F.when(_coupon([PAPER, DIGITAL]), 1).otherwise(0)).alias("redeemed"),
        s(F.col("discount_type_cd").isNotNull(), F.coalesce(F.col("reduction_amt"), zero)).alias("discounts"),
    )
    b = distinct_baskets(baskets)
    measures = [c for c in agg.columns if c != "purch_hdr_id"]
    out = b.join(agg, "purch_hdr_id", "left")
    out = out.select(
        "purch_hdr_id",
        "mbrshp_sid",
        "site_nbr",
        "purch_dt",
        "tot_sales_amt",
        week_end("purch_dt").alias("week_end"),
        *[F.coalesce(F.col(c), F.lit(0).cast(agg.schema[c].dataType)).alias(c) for c in measures],
    )
    return out


# ---------------------------------------------------------------- calendar


def fiscal_calendar(baskets: DataFrame, lookbacks=(4, 8, 12, 26, 52)) -> DataFrame:
    """One row per day of every whole week spanning the basket dates, with
    week bounds and the first day of each n-week window ending at the week."""
    span = baskets.agg(F.min("purch_dt").alias("lo"), F.max("purch_dt").alias("hi"))
    days = span.select(
        F.explode(F.sequence(F.date_sub(week_end("lo"), 6), week_end("hi"))).alias("day")
    )
    we = week_end("day")
    return days.select(
        "day",
        F.date_sub(we, 6).alias("week_start"),
        we.alias("week_end"),
        *[F.date_sub(we, 7 * (n - 1) + 6).alias(f"lb_{n}") for n in lookbacks],
    )


# ---------------------------------------------------------------- line views


def qualifying_flags(lines: DataFrame, non_merch=NON_MERCH_MC) -> DataFrame:
    """The three qualifying views of each distinct line as 0/1 flags."""
    l = distinct_lines(lines)
    merch = F.col("mc_cd").isNotNull() & ~F.col("mc_cd").isin(*non_merch)
    cat03 = F.col("sales_ctgry_cd") == INSTORE

    def flag(c):
        return F.when(c, 1).otherwise(0)

    return l.select(
        "purch_hdr_id",
        "purch_dtl_id",
        flag(cat03 & (F.col("sales_qty") > 0) & (F.col("qty_in_units") > 0)).alias("instore_no_return"),
        flag((F.col("extended_prc_amt") > 0) & (F.col("qty_in_units") > 0) & merch).alias("positive_merch"),
        flag(cat03 & merch & (F.col("sales_qty") > 0)).alias("trip_line"),
    )


def latest_item_category(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Restate each line's article and categories from the current item version.

    A line without article_nbr takes the article of the current item row
    with its gtin_cd.  Both lookups are one row per key, so lines never
    multiply.
    """
    current = latest_items(items).select("article_nbr", "gtin_cd", "ah4_cd", "ah5_cd")
    by_gtin = first_per_group(current, "gtin_cd", [F.col("article_nbr")]).select(
        "gtin_cd", F.col("article_nbr").alias("_gtin_article")
    )
    l = distinct_lines(lines).select("purch_hdr_id", "purch_dtl_id", "article_nbr", "gtin_cd")
    resolved = l.join(by_gtin, "gtin_cd", "left").select(
        "purch_hdr_id",
        "purch_dtl_id",
        F.coalesce(F.col("article_nbr"), F.col("_gtin_article")).alias("article_nbr"),
    )
    cats = current.select("article_nbr", "ah4_cd", "ah5_cd")
    return resolved.join(cats, "article_nbr", "left").select(
        "purch_hdr_id", "purch_dtl_id", "article_nbr", "ah4_cd", "ah5_cd"
    )


def brand_codes(items: DataFrame) -> DataFrame:
    """Surrogate brand codes 1..n in binary order of the cleaned brand name.

    The distinct brand list comes from the item-master lookup (thousands of
    names, independent of the fact tables), so numbering it with one ordered
    window is bounded work.
    """
    cleaned = items.withColumn("brand_name", F.upper(F.trim(F.col("brand_name"))))
    cleaned = cleaned.withColumn(
        "brand_name", F.when(F.length("brand_name") > 0, F.col("brand_name"))
    )
    names = cleaned.filter(F.col("brand_name").isNotNull()).select("brand_name").distinct()
    coded = names.withColumn("brand_cd", F.row_number().over(Window.orderBy("brand_name")).cast("int"))
    return cleaned.join(F.broadcast(coded), "brand_name", "left").select(
        "gtin_cd", "eff_dt", "article_nbr", "brand_name", "brand_cd"
    )


# ---------------------------------------------------------------- spine


def member_week_spine(
    baskets: DataFrame,
    members: DataFrame,
    start="2018-07-07",
    end="2019-06-29",
    as_of="2019-06-29",
    warmup_days: int = 364,
    lapse_days: int = 90,
) -> DataFrame:
    """Dense member x week spine: every buyer in the range and every member
    expiring no earlier than ``lapse_days`` before ``as_of``, for every week
    from ``start - warmup_days`` through ``end``.

    The weeks are generated per member with ``sequence``/``explode`` (no
    join), so every member has the same number of rows and row frames over
    the spine are calendar frames.
    """
    first = as_date(start) - _dt.timedelta(days=warmup_days)
    end_d = as_date(end)
    lo = first - _dt.timedelta(days=6)
    buyers = (
        baskets.filter(F.col("purch_dt").between(to_date_lit(lo), to_date_lit(end_d)))
        .filter(F.col("mbrshp_sid").isNotNull())
        .select("mbrshp_sid")
    )
    active = members.filter(
        F.col("mbrshp_exp_dt") >= F.date_sub(to_date_lit(as_of), lapse_days)
    ).select("mbrshp_sid")
    population = buyers.unionByName(active).distinct()
    return population.select(
        "mbrshp_sid",
        F.explode(
            F.sequence(to_date_lit(first), to_date_lit(end_d), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_end"),
    )


def spine_weeks(start="2018-07-07", end="2019-06-29", warmup_days: int = 364) -> list[_dt.date]:
    """The week ends of the spine, as Python dates."""
    d = as_date(start) - _dt.timedelta(days=warmup_days)
    out = []
    while d <= as_date(end):
        out.append(d)
        d += _dt.timedelta(days=7)
    return out


# ---------------------------------------------------------------- stores


def fuel_service_start(lines: DataFrame, baskets: DataFrame, threshold: float = 10000.0, weeks: int = 5) -> DataFrame:
    """First week whose trailing ``weeks``-week fuel sales reach ``threshold``, per store."""
    fuel = lines_with_basket(lines.filter(F.col("sales_ctgry_cd") == FUEL), baskets)
    weekly = fuel.groupBy("site_nbr", "week_end").agg(
        F.sum(F.coalesce(F.col("extended_prc_amt"), F.lit(0.0))).alias("sales")
    )
    # calendar frame on the week number: weeks without fuel count 0
    wk = F.floor(F.unix_date("week_end") / 7)
    trailing = Window.partitionBy("site_nbr").orderBy(wk).rangeBetween(-(weeks - 1), 0)
    scored = weekly.withColumn("trailing", F.sum("sales").over(trailing))
    return scored.groupBy("site_nbr").agg(
        F.min("week_end").alias("first_fuel_week"),
        F.min(F.when(F.col("trailing") >= threshold, F.col("week_end"))).alias("fuel_start_week"),
    )


def store_assortment(lines: DataFrame, baskets: DataFrame, items: DataFrame, as_of="2019-06-29", threshold: float = 0.0, days: int = 365) -> DataFrame:
    """Store x fine-category grid over the period with sales and a carried flag.

    Sales are aggregated sparsely first; the dense grid is the distinct stores
    crossed with the category lookup (a bounded broadcast), then left-joined.
    """
    sold = attach_item(lines_with_basket(lines, baskets, ("site_nbr", "purch_dt")), items, ("ah5_cd",))
    return assortment_sold(sold, baskets, items, as_of, threshold, days)


def assortment_sold(sold: DataFrame, baskets: DataFrame, items: DataFrame, as_of="2019-06-29", threshold: float = 0.0, days: int = 365) -> DataFrame:
    """``store_assortment`` from lines that have their basket's store and date and their fine category."""
    a = to_date_lit(as_of)
    period = (F.col("purch_dt") > F.date_sub(a, days)) & (F.col("purch_dt") <= a)
    b = distinct_baskets(baskets).filter(period)
    stores = b.select("site_nbr").distinct()
    cats = items.select("ah5_cd").filter(F.col("ah5_cd").isNotNull()).distinct()
    sales = (
        sold.filter(period & F.col("ah5_cd").isNotNull())
        .groupBy("site_nbr", "ah5_cd")
        .agg(F.sum(F.coalesce(F.col("extended_prc_amt"), F.lit(0.0))).alias("sales"))
    )
    grid = stores.crossJoin(F.broadcast(cats))
    out = grid.join(sales, ["site_nbr", "ah5_cd"], "left").withColumn(
        "sales", F.coalesce(F.col("sales"), F.lit(0.0))
    )
    return out.withColumn("carried", F.when(F.col("sales") > threshold, 1).otherwise(0))


# ---------------------------------------------------------------- sampling


def member_in_sample(sid_col: str = "mbrshp_sid", fraction: float = 0.05, buckets: int = 10000) -> F.Column:
    """Repeatable member sample: SHA-256 of the id text, first 8 hex digits mod ``buckets``."""
    return (hex_prefix_uint(sha_hex(F.col(sid_col))) % buckets) < int(round(fraction * buckets))


def consistent_sample(members: DataFrame, baskets: DataFrame, lines: DataFrame, payments: DataFrame, fraction: float = 0.05) -> dict[str, DataFrame]:
    """Cut members, baskets, lines (through their basket) and payments to the
    same hash-sampled members.  The predicate is evaluated per row, so no
    member list is shipped anywhere."""
    keep = member_in_sample("mbrshp_sid", fraction)
    b = baskets.filter(keep)
    sampled_hdr = b.select("purch_hdr_id", "mbrshp_sid").distinct()
    return {
        "members": members.filter(keep),
        "baskets": b,
        "basket_lines": lines.join(sampled_hdr, "purch_hdr_id"),
        "payments": payments.filter(keep),
    }


# ---------------------------------------------------------------- identity


def card_number_cleanup(raw: DataFrame, members: DataFrame, col: str = "mbrshp_nbr") -> DataFrame:
    """Distinct raw card numbers, their cleaned form and whether a member has it."""
    distinct_raw = raw.select(F.col(col).alias("raw_nbr")).filter(F.col("raw_nbr").isNotNull()).distinct()
    cleaned = distinct_raw.withColumn("mbrshp_nbr", clean_card_number("raw_nbr"))
    known = members.select("mbrshp_nbr").distinct().withColumn("_m", F.lit(1))
    return cleaned.join(known, "mbrshp_nbr", "left").select(
        "raw_nbr", "mbrshp_nbr", F.coalesce("_m", F.lit(0)).cast("int").alias("matched")
    )


def resolve_card(df: DataFrame, members: DataFrame, raw_col: str, exact: bool = False) -> DataFrame:
    """Attach ``mbrshp_sid`` through the cleaned card number; unmatched rows drop out."""
    keyed = df.withColumn("_card", clean_card_number(raw_col, exact=exact))
    m = members.select(F.col("mbrshp_nbr").alias("_card"), "mbrshp_sid").dropDuplicates(["_card"])
    return keyed.join(m, "_card").drop("_card")


def identity_report(df: DataFrame, members: DataFrame, raw_col: str, exact: bool = False) -> DataFrame:
    """Counts of malformed and unmatched card numbers in a feed (one row)."""
    keyed = df.select(clean_card_number(raw_col, exact=exact).alias("_card"))
    m = members.select(F.col("mbrshp_nbr").alias("_card")).distinct().withColumn("_m", F.lit(1))
    j = keyed.join(m, "_card", "left")
    return j.agg(
        F.count_if(F.col("_card").isNull()).alias("malformed"),
        F.count_if(F.col("_card").isNotNull() & F.col("_m").isNull()).alias("unmatched"),
        F.count_if(F.col("_m").isNotNull()).alias("matched"),
    )


def email_member_events(emails: DataFrame, members: DataFrame) -> DataFrame:
    """Email events per member, mail and first send date, stamped with the open week."""
    e = resolve_card(emails.dropDuplicates(), members, "mbrshp_nbr")
    out = e.groupBy("mbrshp_sid", "mail_id", "first_send_dt").agg(
        F.sum("total_send").cast("bigint").alias("total_send"),
        F.sum("total_open").cast("bigint").alias("total_open"),
        F.sum("total_click").cast("bigint").alias("total_click"),
        F.min("first_open_dt").alias("first_open_dt"),
    )
    return out.withColumn("open_week_end", week_end("first_open_dt"))


def clip_events(clips: DataFrame, members: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct clip events resolved to members (``clip_date`` and ``week_end`` added)."""
    c = clips.dropDuplicates().filter(F.lower(F.trim(F.col("eventtype"))) == "clip")
    c = resolve_card(c, members, "loyalty_nbr", exact=exact)
    return c.withColumn("clip_date", F.to_date("event_ts")).withColumn("week_end", week_end("clip_date"))


def clip_member_events(clips: DataFrame, members: DataFrame) -> DataFrame:
    """Clips per member, offer and day."""
    c = clip_events(clips, members)
    return c.groupBy("mbrshp_sid", "offercode", "clip_date", "week_end").agg(F.count(F.lit(1)).alias("clips"))


def digital_members(clips: DataFrame, members: DataFrame) -> DataFrame:
    """Members with a digital account: any resolved clip event."""
    resolved = resolve_card(clips.dropDuplicates(), members, "loyalty_nbr", exact=True)
    return resolved.select("mbrshp_sid").distinct().withColumn("digital", F.lit(1))


# ---------------------------------------------------------------- history


def clean_history(history: DataFrame) -> DataFrame:
    """Highest version per member and effective date; intervals must be positive."""
    top = first_per_group(history, ["mbrshp_sid", "eff_dt"], [F.col("mbrshp_hist_sid").desc()])
    return top.filter(F.datediff("exp_dt", "eff_dt") > 0).drop("mbrshp_hist_sid")


# ---------------------------------------------------------------- conformed facts


def conform_baskets(baskets: DataFrame, start=DATA_START) -> DataFrame:
    """Distinct basket headers from ``start`` on, stamped with their week."""
    b = distinct_baskets(baskets).filter(F.col("purch_dt").isNotNull())
    b = b.filter(F.col("purch_dt") >= to_date_lit(start))
    return b.select(
        "purch_hdr_id",
        "mbrshp_sid",
        "site_nbr",
        "purch_dt",
        "sales_channel_id",
        "tot_sales_amt",
        "tax_amt",
        "purchase_tm",
        week_end("purch_dt").alias("week_end"),
    ).dropDuplicates()


def conform_lines(lines: DataFrame, baskets: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct lines with basket member, store, date and week and the current
    item hierarchy; ZECM in-store lines are priced 0."""
    l = attach_item(lines_with_basket(lines, baskets), items)
    price = F.when(
        (F.col("discount_type_cd") == ZERO_PRICED_DISCOUNT) & (F.col("sales_ctgry_cd") == INSTORE),
        F.lit(0.0),
    ).otherwise(F.col("extended_prc_amt"))
    return l.select(
        "purch_hdr_id",
        "purch_dtl_id",
        "mbrshp_sid",
        "site_nbr",
        "purch_dt",
        "week_end",
        "article_nbr",
        "ah4_cd",
        "ah5_cd",
        "mc_cd",
        "sales_ctgry_cd",
        "sales_qty",
        price.alias("extended_prc_amt"),
        "reduction_amt",
        "discount_type_cd",
        "return_ind",
        "offer_id",
    )


def orphan_lines(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Distinct lines whose basket is missing (reported by the line load)."""
    return distinct_lines(lines).join(
        distinct_baskets(baskets).select("purch_hdr_id"), "purch_hdr_id", "left_anti"
    )


def conform_payments(payments: DataFrame, baskets: DataFrame) -> DataFrame:
    """Distinct payments with the basket's member, store, date and week."""
    p = distinct_payments(payments).drop("mbrshp_sid")
    b = distinct_baskets(baskets).select("purch_hdr_id", "mbrshp_sid", "site_nbr", "purch_dt")
    return p.join(b, "purch_hdr_id").select(
        "purch_hdr_id",
        "purch_pymt_seq_id",
        "mbrshp_sid",
        "site_nbr",
        "purch_dt",
        week_end("purch_dt").alias("week_end"),
        "tender_type_cd",
        "cpn_nbr",
        "sales_pymt_amt",
    )
