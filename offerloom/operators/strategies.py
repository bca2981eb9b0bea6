"""Slot strategies: candidates -> (member, offer, rank), at most k per member.

Ties always end with the offer's mean positive trips and a seeded SHA-256 of
offer and member, so every strategy is a total order and its result does
not depend on partitioning.  Strategies compose (``compose``) or merge in
priority order (``waterfall``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.hashing import sha_hex
from offerloom.functions.ranking import materialize, top_k
from offerloom.operators.offers import broadcast_to_all

SID = "mbrshp_sid"
Strategy = Callable[[DataFrame], DataFrame]


def with_offer_mean_trips(c: DataFrame) -> DataFrame:
    """Add the offer's mean trips over its candidates with trips > 0."""
    means = c.filter(F.col("trips") > 0).groupBy("cpn_nbr").agg(F.avg("trips").alias("_offer_mean"))
    return c.join(F.broadcast(means), "cpn_nbr", "left").withColumn("_offer_mean", F.coalesce("_offer_mean", F.lit(0.0)))


def tie_order(seed: int = 42) -> list[Column]:
    """More trips, then larger offer mean trips, then the seeded hash."""
    return [F.col("trips").desc(), F.col("_offer_mean").desc(), sha_hex(F.lit(seed), F.col("cpn_nbr"), F.col(SID)).asc()]


def rank_by_column(c: DataFrame, k: int, by: str, ascending: bool = False, where: Column | None = None, seed: int = 42) -> DataFrame:
    """Top k offers per member by one column, offers unique per member."""
    if where is not None:
        c = c.filter(where)
    c = with_offer_mean_trips(c.dropDuplicates([SID, "cpn_nbr"]))
    primary = F.col(by).asc() if ascending else F.col(by).desc()
    ranked = top_k(c, SID, [primary, *tie_order(seed)], k)
    return ranked.select(SID, F.col("rank").cast("int"), "cpn_nbr")


def rank_by_popularity(c: DataFrame, members: DataFrame, k: int, measure: str = "trips") -> DataFrame:
    """Every member gets the k offers with the highest total ``measure``
    (ties: smallest cpn_nbr).  The offer ranking is one small aggregate,
    attached to members as a broadcast array."""
    pop = c.groupBy("cpn_nbr").agg(F.sum(measure).alias("_pop"))
    best = top_k(pop.withColumn("_g", F.lit(1)), "_g", [F.col("_pop").desc(), F.col("cpn_nbr")], k)
    best = best.select(F.col("rank").cast("int"), "cpn_nbr")
    return broadcast_to_all(members.select(SID).distinct(), best).select(SID, "rank", "cpn_nbr")


def rank_by_score(c: DataFrame, k: int = 5, category: str = "category", within: float | None = 0.5, per_category: int = 2, min_score: float = 0.0, label: str | None = None, label_col: str = "label", max_rank: int | None = None, seed: int = 42) -> DataFrame:
    """Score order with at most ``per_category`` offers per category, within
    a share of the member's best score, optionally restricted to a hook or
    stretch label."""
    c = c.filter(F.col("score") > min_score)
    if label is not None:
        c = c.filter(F.col(label_col) == label)
    c = with_offer_mean_trips(c)
    if within is not None:
        c = c.withColumn("_best", F.max("score").over(Window.partitionBy(SID))).filter(F.col("score") >= within * F.col("_best"))
    order = [F.col("score").desc(), *tie_order(seed)]
    cat_key = F.coalesce(F.col(category), F.lit("\u0000null"))
    c = c.withColumn("_in_cat", F.row_number().over(Window.partitionBy(SID, cat_key).orderBy(*order)))
    c = c.filter(F.col("_in_cat") <= per_category)
    ranked = top_k(c, SID, order, k)
    if max_rank is not None:
        ranked = ranked.filter(F.col("rank") <= max_rank)
    return ranked.select(SID, F.col("rank").cast("int"), "cpn_nbr", "score")


def rank_matching_score(picks: DataFrame, full: DataFrame) -> DataFrame:
    """Keep the picks that hold the same rank in the ``full`` order, renumbered without gaps."""
    kept = picks.join(full.select(SID, "cpn_nbr", F.col("rank").alias("_full")), [SID, "cpn_nbr"]).filter(F.col("rank") == F.col("_full"))
    order = Window.partitionBy(SID).orderBy("_full")
    return kept.select(SID, F.row_number().over(order).alias("rank"), "cpn_nbr")


def waterfall(outputs: Sequence[tuple[str, DataFrame]], k: int) -> DataFrame:
    """Merge strategy outputs in priority order: order by strategy position
    then rank, keep an offer's first place, keep k slots."""
    parts = [
        df.select(SID, "cpn_nbr", F.col("rank").cast("int").alias("_r"), F.lit(i).alias("_pos"), F.lit(name).alias("source"))
        for i, (name, df) in enumerate(outputs)
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    first = top_k(u, [SID, "cpn_nbr"], [F.col("_pos"), F.col("_r")], 1, "_dup")
    slots = top_k(first, SID, [F.col("_pos"), F.col("_r"), F.col("cpn_nbr")], k, "slot")
    return slots.select(SID, F.col("slot").cast("int"), "cpn_nbr", "source")


def compose(df: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Each strategy's output is the next one's input."""
    for s in strategies:
        df = df.transform(s)
    return df


class InvalidRanking(ValueError):
    """Raised when a ranking lacks columns or repeats a rank or an offer."""


def rank_by_sql(c: DataFrame, query: str) -> DataFrame:
    """A ranking by the caller's SQL over the table ``candidates``.

    The query returns mbrshp_sid, cpn_nbr and rank; further columns are
    dropped.  A result in which a column is missing, a value is null, or a
    member has a rank or an offer twice is refused.
    """
    text = query.replace("{", "{{").replace("}", "}}")  # braces of the caller are not places for arguments
    found = c.sparkSession.sql(f"WITH candidates AS (SELECT * FROM {{c}}) SELECT * FROM ({text})", c=c)
    missing = {SID, "rank", "cpn_nbr"} - set(found.columns)
    if missing:
        raise InvalidRanking(f"the query returns no {', '.join(sorted(missing))}")
    found = materialize(found.select(SID, F.col("rank").cast("int"), "cpn_nbr"))
    per = found.groupBy(SID).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rank").alias("ranks"), F.count_distinct("cpn_nbr").alias("offers"))
    wrong = per.filter(F.col(SID).isNull() | (F.col("n") > F.col("ranks")) | (F.col("n") > F.col("offers"))).first()
    if wrong:
        raise InvalidRanking(f"member {wrong[SID]} has {wrong.n} rows with {wrong.ranks} ranks and {wrong.offers} offers")
    return found


def rank_score_then_popular(c: DataFrame, members: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Score order (two per category), topped up from popularity."""
    return waterfall([("score", rank_by_score(c, k=k, within=None, seed=seed)), ("popular", rank_by_popularity(c, members, k))], k)


def rank_by_tenure(c: DataFrame, k: int, tenure: DataFrame, days: int = 150, label: str = "hook", seed: int = 42) -> DataFrame:
    """Hook/stretch restriction applied only to members with ``days`` of tenure."""
    j = c.join(tenure.select(SID, "tenure"), SID, "left")
    keep = (F.coalesce(F.col("tenure"), F.lit(0)) < days) | (F.col("label") == label)
    return rank_by_score(j.filter(keep), k=k, within=None, seed=seed)


def rank_in_order(c: DataFrame, k: int, *order: Column) -> DataFrame:
    """Each member's first ``k`` offers in an order, nulls last; ties go to the smallest offer."""
    ranked = top_k(c.dropDuplicates([SID, "cpn_nbr"]), SID, [*order, F.col("cpn_nbr")], k)
    return ranked.select(SID, F.col("rank").cast("int"), "cpn_nbr")


def _bought(c: DataFrame, k: int) -> DataFrame:
    bought = c.filter((F.col("cpn_type") == "article") & (F.col("adjusted_trips") > 0))
    return rank_in_order(bought, k, F.col("adjusted_trips").desc_nulls_last(), F.col("score").desc_nulls_last())


def _fallback_articles(c: DataFrame, k: int) -> DataFrame:
    articles = c.filter((F.col("cpn_type") == "article") & (F.col("backfill_eligible") == 1))
    return rank_in_order(articles, k, F.col("score").desc_nulls_last())


def rank_standard_mix(c: DataFrame, tenure: DataFrame, k: int = 12, n_category: int = 2, min_tenure: int = 150) -> DataFrame:
    """The standard mix: bought articles, then category offers to grow, then articles.

    Four tiers: articles that the member buys; category offers by score, for
    members of ``min_tenure`` days only those labelled stretch; the category
    offers with the highest total score, the same for everyone; and fallback
    articles by score.  The two middle tiers give at most ``n_category``
    offers together.  ``c`` are candidates with ``backfill_eligible`` and the
    ``label`` of the offer's best category for the member; ``tenure`` holds
    (member, tenure).  Returns rank, offer, tier and whether it is a fallback.
    """
    by_score = F.col("score").desc_nulls_last()
    categories = c.filter(F.col("cpn_type") == "category")
    grown = categories.join(tenure.select(SID, "tenure"), SID, "left").filter(
        (F.coalesce("tenure", F.lit(0)) < min_tenure) | (F.col("label") == "stretch")
    )
    total = categories.filter(F.col("backfill_eligible") == 1).groupBy("cpn_nbr").agg(F.sum("score").alias("score"))
    popular = top_k(total.withColumn("_all", F.lit(1)), "_all", [by_score, F.col("cpn_nbr")], 2 * n_category)
    popular = broadcast_to_all(c.select(SID).distinct(), popular.select(F.col("rank").cast("int"), "cpn_nbr"))
    middle = waterfall([("2", rank_in_order(grown, n_category, by_score)), ("3", popular)], n_category).withColumnRenamed("slot", "rank")
    tiers = [
        ("1", _bought(c, k)),
        ("2", middle.filter("source = '2'")),
        ("3", middle.filter("source = '3'")),
        ("4", _fallback_articles(c, 2 * k)),
    ]
    tier = F.col("source").cast("int")
    return waterfall(tiers, k).select(
        SID, F.col("slot").alias("rank"), "cpn_nbr", tier.alias("tier"), F.when(tier >= 3, 1).otherwise(0).alias("is_fallback")
    )


def rank_fixed_then_personal(c: DataFrame, members: DataFrame, rules: Sequence[tuple[Column, str]], k: int = 6) -> DataFrame:
    """The fixed offer of the first rule that a member meets, then the
    articles they buy, then fallback articles.

    ``c`` are candidates with ``backfill_eligible``, ``members`` the columns
    that the ``rules`` (condition, offer) read.  Only members with candidates
    get offers; ``source`` tells which part an offer comes from.
    """
    offer = F.lit(None).cast("string")
    for condition, fixed in reversed(list(rules)):
        offer = F.when(condition, F.lit(fixed)).otherwise(offer)
    fixed = members.select(SID, F.lit(1).alias("rank"), offer.alias("cpn_nbr")).filter(F.col("cpn_nbr").isNotNull())
    fixed = fixed.join(c.select(SID).distinct(), SID, "left_semi")
    parts = [("fixed", fixed), ("bought", _bought(c, k)), ("fallback", _fallback_articles(c, 2 * k + 1))]
    return waterfall(parts, k).select(SID, F.col("slot").alias("rank"), "cpn_nbr", "source")


def rank_basket_tier(members: DataFrame, offers: DataFrame, value: str = "avg_basket") -> DataFrame:
    """The offer of the smallest tier strictly above the member's value.

    Tiers are the distinct thresholds of the (few) basket offers; the sorted
    tier list is attached as one broadcast array and searched per member."""
    tiers = offers.groupBy(F.col("cpn_dollar_threshold").alias("tier")).agg(F.min("cpn_nbr").alias("cpn_nbr"))
    packed = tiers.agg(F.array_sort(F.collect_list("tier")).alias("_tiers"))
    m = members.withColumn("_k", F.lit(1)).join(F.broadcast(packed.withColumn("_k", F.lit(1))), "_k").drop("_k")
    m = m.withColumn("tier", F.array_min(F.filter("_tiers", lambda t: t > F.col(value)))).drop("_tiers")
    return m.filter(F.col("tier").isNotNull()).join(F.broadcast(tiers), "tier")


def rank_stretch_spend(members: DataFrame, offers: DataFrame, k: int = 2, value: str = "avg_basket") -> DataFrame:
    """Thresholds above the member's value first, closest first; then the
    rest from the highest down (ties: smallest cpn_nbr)."""
    pairs = broadcast_to_all(members.select(SID, value), offers.select("cpn_nbr", "cpn_dollar_threshold"))
    above = F.col("cpn_dollar_threshold") > F.col(value)
    order = [
        F.when(above, 0).otherwise(1),
        F.when(above, F.col("cpn_dollar_threshold")).otherwise(-F.col("cpn_dollar_threshold")),
        F.col("cpn_nbr"),
    ]
    return top_k(pairs, SID, order, k).select(SID, F.col("rank").cast("int"), "cpn_nbr")


def random_offer_order(members: DataFrame, offers: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """One repeatable random order of offers, the same for every member."""
    o = offers.select("cpn_nbr").distinct().withColumn("_g", F.lit(1))
    best = top_k(o, "_g", [sha_hex(F.lit(seed), F.col("cpn_nbr"))], k).select(F.col("rank").cast("int"), "cpn_nbr")
    return broadcast_to_all(members.select(SID).distinct(), best).select(SID, "rank", "cpn_nbr")


def random_per_member(members: DataFrame, offers: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """A repeatable random order of offers for each member."""
    pairs = broadcast_to_all(members.select(SID).distinct(), offers.select("cpn_nbr").distinct())
    return top_k(pairs, SID, [sha_hex(F.lit(seed), F.col("cpn_nbr"), F.col(SID))], k).select(SID, F.col("rank").cast("int"), "cpn_nbr")


def highest_threshold(members: DataFrame, offers: DataFrame, k: int = 1) -> DataFrame:
    """The offers with the highest dollar threshold for everyone."""
    o = offers.select("cpn_nbr", "cpn_dollar_threshold").withColumn("_g", F.lit(1))
    best = top_k(o, "_g", [F.col("cpn_dollar_threshold").desc_nulls_last(), F.col("cpn_nbr")], k).select(F.col("rank").cast("int"), "cpn_nbr")
    return broadcast_to_all(members.select(SID).distinct(), best).select(SID, "rank", "cpn_nbr")


def fixed_offer(members: DataFrame, cpn_nbr: str) -> DataFrame:
    """One fixed offer for everyone."""
    return members.select(SID).distinct().select(SID, F.lit(1).alias("rank"), F.lit(cpn_nbr).alias("cpn_nbr"))


def anniversary_rule(campaign_month: int) -> Column:
    """Preset: the member enrolled in the campaign's month."""
    return F.month("mbrshp_enrl_dt") == campaign_month


def rewards_upgrade_rule() -> Column:
    """Preset: a paying member without the rewards upgrade."""
    return (F.upper(F.trim(F.col("rwds_mbr_ind"))) != "Y") & (F.col("mbrshp_fee_inc") > 0)


def rank_by_rules(members: DataFrame, rules: Sequence[tuple[Column, str]], default: str, key: str = SID, out: str = "content") -> DataFrame:
    """The content code of the first matching rule (or ``default``); a code of
    "None" gives the member no row."""
    code = F.lit(default)
    for cond, value in reversed(list(rules)):
        code = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(code)
    picked = members.select(key, code.alias(out))
    return picked.filter(F.col(out) != "None")
