"""Offer preparation: catalog, exclusions, member-product trips, affinity,
usage, substitutes, candidates, exposure fatigue and lapsed-category
eligibility.

Offers, their product lists and the item master are lookups whose size does
not grow with the facts; they are broadcast into the member-level joins.
Member-level results are built from sparse joins (a member only meets the
offers whose products they bought); dense kinds (basket, special and dummy
offers that go to everyone) attach a broadcast array of the few offers and
explode it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date, to_date_lit
from offerloom.functions.hashing import unit_hash
from offerloom.functions.ranking import first_per_group
from offerloom.operators import conform as C
from offerloom.operators.recommend import spread_members

SID = "mbrshp_sid"
REDEEM_CODES = (C.PAPER, C.DIGITAL, C.CLIPPED)
EXCLUDED_TYPES = ("BANNED", "REGULATED", "SENSITIVE")


def _split_list(col: str) -> Column:
    items = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(items, lambda x: F.length(x) > 0))


def distinct_offers(offers: DataFrame) -> DataFrame:
    return offers.dropDuplicates()


def offer_catalog(offers: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Offer-product map: one row per listed article (with its current
    categories and whether the item master knows it) and per listed fine
    category, with each offer's discount share of its lowest unit price."""
    o = distinct_offers(offers)
    cur = C.latest_items(items).select("article_nbr", "ah4_cd", "ah5_cd")
    arts = o.select("cpn_nbr", "cpn_type", "cpn_dollar_off", F.explode(_split_list("article_list")).alias("article_nbr")).distinct()
    arts = arts.join(cur.withColumn("_known", F.lit(1)), "article_nbr", "left")
    arts = arts.select(
        "cpn_nbr", "cpn_type", "cpn_dollar_off", "article_nbr", "ah4_cd", "ah5_cd", F.coalesce("_known", F.lit(0)).cast("int").alias("known")
    )
    cats = o.select("cpn_nbr", "cpn_type", "cpn_dollar_off", F.explode(_split_list("ah5_list")).alias("ah5_cd")).distinct()
    cats = cats.select(
        "cpn_nbr", "cpn_type", "cpn_dollar_off", F.lit(None).cast("string").alias("article_nbr"), F.lit(None).cast("string").alias("ah4_cd"), "ah5_cd", F.lit(1).alias("known")
    )
    low = lines.filter(F.col("extended_unit_prc_amt") > 0).groupBy("article_nbr").agg(F.min("extended_unit_prc_amt").alias("_low"))
    offer_low = arts.filter(F.col("known") == 1).join(low, "article_nbr").groupBy("cpn_nbr").agg(F.min("_low").alias("_low"))
    out = arts.unionByName(cats).join(F.broadcast(offer_low), "cpn_nbr", "left")
    return out.select(
        "cpn_nbr", "cpn_type", "article_nbr", "ah4_cd", "ah5_cd", "known", F.try_divide(F.col("cpn_dollar_off"), F.col("_low")).alias("discount_share")
    )


def offer_articles(catalog: DataFrame, items: DataFrame | None = None, include_category_articles: bool = False) -> DataFrame:
    """(cpn_nbr, article_nbr, ah5_cd) of the offer's known articles; with
    ``include_category_articles`` also every current article of a listed
    fine category."""
    known = catalog.filter((F.col("known") == 1) & F.col("article_nbr").isNotNull()).select("cpn_nbr", "article_nbr", "ah5_cd")
    if not include_category_articles:
        return known
    cur = C.latest_items(items).select("article_nbr", "ah5_cd")
    listed = catalog.filter(F.col("article_nbr").isNull()).select("cpn_nbr", "ah5_cd").join(cur, "ah5_cd")
    return known.unionByName(listed.select("cpn_nbr", "article_nbr", "ah5_cd")).distinct()


def exclude_offers(offers: DataFrame, catalog: DataFrame, exclusions: DataFrame, items: DataFrame, types=EXCLUDED_TYPES, force_in=()) -> DataFrame:
    """kept = 0 when any article of the offer has an excluded type (unless
    forced in); reason = the smallest such type."""
    arts = offer_articles(catalog, items, include_category_articles=True)
    bad = exclusions.filter(F.col("exclusion_type").isin(*types)).select("article_nbr", "exclusion_type")
    hits = arts.join(bad, "article_nbr").groupBy("cpn_nbr").agg(F.min("exclusion_type").alias("reason"))
    out = distinct_offers(offers).select("cpn_nbr").distinct().join(hits, "cpn_nbr", "left")
    forced = F.col("cpn_nbr").isin(*force_in) if force_in else F.lit(False)
    excluded = F.col("reason").isNotNull() & ~forced
    return out.select("cpn_nbr", F.when(excluded, 0).otherwise(1).alias("kept"), F.when(excluded, F.col("reason")).alias("reason"))


def year_lines(mlines: DataFrame, as_of, days: int = 365) -> DataFrame:
    a = to_date_lit(as_of)
    return mlines.filter((F.col("purch_dt") > F.date_sub(a, days)) & (F.col("purch_dt") <= a))


def member_product_trips(mlines: DataFrame, as_of="2019-06-29", days: int = 365, levels=(("article", "article_nbr"), ("ah5", "ah5_cd"), ("ah4", "ah4_cd"))) -> DataFrame:
    """Distinct baskets and days since the last one per member and product
    code at each level, over the year before ``as_of``."""
    # dealt by member before they multiply, the codes need no shuffle of their own
    l = spread_members(year_lines(mlines, as_of, days).filter(F.col("sales_qty") > 0).select(SID, "purch_hdr_id", "purch_dt", *[col for _, col in levels]))
    codes = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.col(col).alias("code")) for name, col in levels]))
    u = l.select(SID, "purch_hdr_id", "purch_dt", codes.alias("_c")).select(SID, "purch_hdr_id", "purch_dt", "_c.level", "_c.code")
    u = u.filter(F.col("code").isNotNull())
    return u.groupBy(SID, "level", "code").agg(
        F.count_distinct("purch_hdr_id").alias("trips"),
        F.datediff(to_date_lit(as_of), F.max("purch_dt")).cast("int").alias("days_since_last"),
    )


def offer_affinity(catalog: DataFrame, offers: DataFrame, trips: DataFrame, seasonality: DataFrame | None, cycle: DataFrame | None, as_of="2019-06-29", season_weight: float = 0.8, cycle_weight: float = 0.2) -> DataFrame:
    """Member trips on each offer's known articles, raw and weighted by the
    article category's seasonality in the month of ``as_of`` and its
    purchase-cycle index, divided by the offer's quantity threshold."""
    month = as_date(as_of).month
    arts = offer_articles(catalog)
    if seasonality is not None:
        s = seasonality.filter(F.col("month") == month).select("ah5_cd", F.col("scaled").alias("_season"))
        arts = arts.join(F.broadcast(s), "ah5_cd", "left")
    else:
        arts = arts.withColumn("_season", F.lit(None).cast("double"))
    if cycle is not None:
        arts = arts.join(F.broadcast(cycle.select("ah5_cd", F.col("cycle_index").alias("_cycle"))), "ah5_cd", "left")
    else:
        arts = arts.withColumn("_cycle", F.lit(None).cast("double"))
    thr = distinct_offers(offers).select("cpn_nbr", "cpn_qty_threshold").dropDuplicates(["cpn_nbr"])
    arts = arts.join(F.broadcast(thr), "cpn_nbr", "left").withColumn(
        "_w", season_weight * F.coalesce("_season", F.lit(1.0)) + cycle_weight * F.coalesce("_cycle", F.lit(1.0))
    )
    t = trips.filter(F.col("level") == "article").select(SID, F.col("code").alias("article_nbr"), "trips", "days_since_last")
    j = t.join(arts.select("cpn_nbr", "article_nbr", "_w", "cpn_qty_threshold"), "article_nbr")
    g = j.groupBy(SID, "cpn_nbr").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum(F.col("trips") * F.col("_w")).alias("_adj"),
        F.min("days_since_last").cast("int").alias("days_since_last"),
        F.first("cpn_qty_threshold").alias("_thr"),
    )
    div = F.when(F.col("_thr").isNull() | (F.col("_thr") == 0), F.lit(1.0)).otherwise(F.col("_thr"))
    return g.filter(F.col("trips") > 0).select(SID, "cpn_nbr", "trips", (F.col("_adj") / div).alias("adjusted_trips"), "days_since_last")


def offer_usage(mlines: DataFrame, catalog: DataFrame, as_of="2019-06-29", days: int = 365) -> DataFrame:
    """Baskets with the offer's articles, those that used a coupon on them, and their ratio."""
    l = year_lines(mlines, as_of, days).filter(F.col("sales_qty") > 0)
    l = l.select(SID, "purch_hdr_id", "article_nbr", F.when(F.col("discount_type_cd").isin(*REDEEM_CODES), 1).otherwise(0).alias("_r"))
    arts = offer_articles(catalog).select("cpn_nbr", "article_nbr").distinct()
    per_basket = l.join(arts, "article_nbr").groupBy(SID, "cpn_nbr", "purch_hdr_id").agg(F.max("_r").alias("_r"))
    g = per_basket.groupBy(SID, "cpn_nbr").agg(F.count(F.lit(1)).alias("purchases"), F.sum("_r").cast("bigint").alias("redemptions"))
    return g.filter(F.col("purchases") > 0).withColumn("fraction", F.col("redemptions") / F.col("purchases"))


def prune_substitutes(offers: DataFrame, catalog: DataFrame, mlines: DataFrame, affinity: DataFrame, as_of="2019-06-29", days: int = 365, kept: DataFrame | None = None) -> DataFrame:
    """Each offer's best-selling fine category; among fallback-eligible offers
    of one category only the one with most adjusted trips stays a fallback.
    With ``kept`` (cpn_nbr, kept) dropped offers neither compete nor stay."""
    arts = offer_articles(catalog).select("cpn_nbr", "article_nbr").distinct()
    l = year_lines(mlines, as_of, days).filter(F.col("ah5_cd").isNotNull())
    sales = l.groupBy("article_nbr", "ah5_cd").agg(F.sum(F.coalesce("extended_prc_amt", F.lit(0.0))).alias("_s"))
    per_cat = sales.join(arts, "article_nbr").groupBy("cpn_nbr", "ah5_cd").agg(F.sum("_s").alias("_s"))
    best = first_per_group(per_cat, "cpn_nbr", [F.col("_s").desc(), F.col("ah5_cd")]).select("cpn_nbr", F.col("ah5_cd").alias("best_ah5"))
    total = affinity.groupBy("cpn_nbr").agg(F.sum("adjusted_trips").alias("total_adjusted"))
    o = distinct_offers(offers).groupBy("cpn_nbr").agg(F.max("backfill_eligible").alias("_bf"))
    out = o.join(best, "cpn_nbr", "left").join(total, "cpn_nbr", "left").withColumn(
        "total_adjusted", F.coalesce("total_adjusted", F.lit(0.0))
    )
    # an offer without sales has no category and so no substitute
    elig = out.filter(F.col("_bf") == 1)
    if kept is not None:
        elig = elig.join(kept.filter(F.col("kept") == 1).select("cpn_nbr"), "cpn_nbr", "left_semi")
    elig = elig.withColumn("_rival", F.coalesce("best_ah5", F.concat(F.lit("offer "), "cpn_nbr")))
    winners = first_per_group(elig, "_rival", [F.col("total_adjusted").desc(), F.col("cpn_nbr")]).select("cpn_nbr", F.lit(1).alias("fallback"))
    return out.join(winners, "cpn_nbr", "left").select("cpn_nbr", "best_ah5", "total_adjusted", F.coalesce("fallback", F.lit(0)).cast("int").alias("fallback"))


def broadcast_to_all(members: DataFrame, small: DataFrame, name: str = "_item") -> DataFrame:
    """Pair every member with every row of a small, bounded table by
    attaching it as one broadcast array and exploding it.  Members are dealt to
    all tasks before they multiply."""
    packed = small.agg(F.collect_list(F.struct(*small.columns)).alias("_all"))
    j = spread_members(members).withColumn("_k", F.lit(1)).join(F.broadcast(packed.withColumn("_k", F.lit(1))), "_k").drop("_k")
    out = j.select(*members.columns, F.explode("_all").alias(name))
    return out.select(*members.columns, *[F.col(f"{name}.{c}").alias(c) for c in small.columns])


def offer_candidates(members: DataFrame, offers: DataFrame, kept: DataFrame, catalog: DataFrame, scores: DataFrame, affinity: DataFrame, usage: DataFrame, experiment: int = 9008) -> DataFrame:
    """Member x offer candidates of one experiment by offer type.

    * article and category offers: members with trips on the offer's articles
      or a positive score on one of its categories (sparse joins);
    * basket and special offers: every member;
    * dummy offers: every member, without a score.
    """
    o = distinct_offers(offers).filter(F.col("experiment_id") == experiment).select("cpn_nbr", "cpn_type").dropDuplicates(["cpn_nbr"])
    o = o.join(kept.filter(F.col("kept") == 1).select("cpn_nbr"), "cpn_nbr", "left_semi")
    cats = catalog.select("cpn_nbr", "ah5_cd").filter(F.col("ah5_cd").isNotNull()).distinct().join(F.broadcast(o.select("cpn_nbr")), "cpn_nbr", "left_semi")
    s = scores.select(SID, "ah5_cd", "score").join(F.broadcast(cats), "ah5_cd")
    best = s.groupBy(SID, "cpn_nbr").agg(F.max("score").alias("score"))
    m = members.select(SID).distinct()
    to_all = F.col("cpn_type").isin("basket", "special", "dummy")
    # all that is known of a pair meets in one shuffle by member
    known = broadcast_to_all(m, o.filter(to_all).select("cpn_nbr"))
    for part in (best, affinity.select(SID, "cpn_nbr", "trips", "adjusted_trips"), usage.select(SID, "cpn_nbr", "fraction")):
        known = known.unionByName(part, allowMissingColumns=True)
    known = spread_members(known.join(F.broadcast(o), "cpn_nbr")).join(spread_members(m).hint("shuffle_hash"), SID, "left_semi")
    out = known.groupBy(SID, "cpn_nbr", "cpn_type").agg(*[F.max(c).alias(c) for c in ("score", "trips", "adjusted_trips", "fraction")])
    sparse = F.col("cpn_type").isin("article", "category") & (F.col("trips").isNotNull() | (F.col("score") > 0))
    return out.filter(to_all | sparse).select(
        SID,
        "cpn_nbr",
        "cpn_type",
        F.when(F.col("cpn_type") == "dummy", F.lit(None).cast("double")).otherwise(F.col("score")).alias("score"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("adjusted_trips", F.lit(0.0)).alias("adjusted_trips"),
        "fraction",
    )


def offer_class(offers: DataFrame) -> DataFrame:
    """Exposure class per offer: its class id, or its type for basket offers."""
    o = distinct_offers(offers).dropDuplicates(["cpn_nbr"])
    return o.select("cpn_nbr", F.when(F.col("cpn_type") == "basket", F.col("cpn_type")).otherwise(F.col("cpn_class_id").cast("string")).alias("offer_class"))


def exposure_fatigue(candidates: DataFrame, history: DataFrame, offers: DataFrame, drop_date="2019-08-03", days: int = 90, channels=("mail", "email", "app")) -> DataFrame:
    """Days from the drop date to the nearest past exposure of the same member,
    offer class and channel; keep candidates never exposed or exposed more
    than ``days`` away on every channel."""
    cls = F.broadcast(offer_class(offers))
    d = to_date_lit(drop_date)
    exp = history.dropDuplicates().filter((F.col("mail_flag") == 1) & F.col("cpn_nbr").isNotNull())
    exp = exp.join(cls, "cpn_nbr").select(F.col("member").alias(SID), "offer_class", "channel", F.abs(F.datediff(d, "inhome_date")).alias("_days"))
    near = exp.groupBy(SID, "offer_class").pivot("channel", list(channels)).agg(F.min("_days"))
    c = candidates.select(SID, "cpn_nbr").join(cls, "cpn_nbr", "left")
    out = c.join(near, [SID, "offer_class"], "left")
    cols = [F.col(ch).cast("int").alias(f"days_{ch}") for ch in channels]
    out = out.select(SID, "cpn_nbr", *cols)
    keep = F.lit(True)
    for ch in channels:
        keep = keep & (F.col(f"days_{ch}").isNull() | (F.col(f"days_{ch}") > days))
    return out.withColumn("keep", F.when(keep, 1).otherwise(0))


def lapsed_eligibility(offers: DataFrame, catalog: DataFrame, members: DataFrame, mlines: DataFrame, as_of="2019-06-29") -> DataFrame:
    """(offer, member) pairs for lapsed-category offers: active members who
    bought no units in the offer's categories within its own lookback.
    Purchases outside an offer's window never remove eligibility."""
    a = to_date_lit(as_of)
    lapsed = distinct_offers(offers).filter(F.col("closure_window").isNotNull()).select("cpn_nbr", "closure_window").dropDuplicates(["cpn_nbr"])
    cats = catalog.select("cpn_nbr", "ah5_cd").filter(F.col("ah5_cd").isNotNull()).distinct().join(F.broadcast(lapsed), "cpn_nbr")
    l = mlines.filter((F.col("qty_in_units") > 0) & (F.col("purch_dt") <= a) & F.col("ah5_cd").isNotNull())
    hits = l.select(SID, "ah5_cd", "purch_dt").join(F.broadcast(cats), "ah5_cd")
    window_start = F.date_sub(a, (7 * F.col("closure_window")).cast("int"))
    blocked = hits.filter(F.col("purch_dt") > window_start).select("cpn_nbr", SID).distinct()
    blocked = blocked.groupBy(SID).agg(F.collect_list("cpn_nbr").alias("_blocked"))
    active = members.filter(F.col("mbrshp_exp_dt") >= a).select(SID).distinct()
    # a member's offers are compared within their row, so the pairs are never shuffled
    m = spread_members(active.join(blocked, SID, "left")).crossJoin(F.broadcast(lapsed.agg(F.collect_list("cpn_nbr").alias("_all"))))
    left = F.array_except("_all", F.coalesce("_blocked", F.array().cast("array<string>")))
    return m.select(F.explode(left).alias("cpn_nbr"), SID)


def throttle_offer(candidates: DataFrame, offer: str | None, ratio: float = 0.5) -> DataFrame:
    """Keep a repeatable ``ratio`` of one offer's candidates; others stay.
    Without an offer all candidates stay."""
    if offer is None:
        return candidates
    draw = unit_hash(F.col(SID), F.col("cpn_nbr"))
    return candidates.filter((F.col("cpn_nbr") != offer) | (draw < ratio))
