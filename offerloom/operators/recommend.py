"""Category recommender: interaction matrix, normalisation, implicit ALS,
scoring slate, business rules, labels, top-k and evaluation.

The slate is member x category: members are distributed, categories are a
bounded lookup (hundreds to a few thousand), so every member-level join
with category data is a broadcast and every per-member window is bounded by
the number of categories.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import to_date_lit
from offerloom.functions.joins import spread_by
from offerloom.functions.ranking import first_per_group, global_position, materialize, top_k
from offerloom.operators import conform as C

SID = "mbrshp_sid"
CAT = "ah5_cd"


def spread_members(df: DataFrame) -> DataFrame:
    """``df`` dealt by member to all tasks: a member's row is small but becomes one row per category."""
    return spread_by(df, SID)


def period_lines(mlines: DataFrame, as_of, days: int = 364) -> DataFrame:
    """In-store lines with a fine category in (as_of - days, as_of]."""
    a = to_date_lit(as_of)
    return mlines.filter(C.instore_line() & F.col(CAT).isNotNull() & (F.col("purch_dt") > F.date_sub(a, days)) & (F.col("purch_dt") <= a))


def interaction_matrix(mlines: DataFrame, members: DataFrame, as_of="2019-06-29", top_n: int = 1000, days: int = 364, reserved_prefix: str = "99") -> DataFrame:
    """Trips, sales and units per eligible member and top category."""
    l = period_lines(mlines, as_of, days)
    cat_sales = l.groupBy(CAT).agg(F.sum(F.coalesce("extended_prc_amt", F.lit(0.0))).alias("_s")).withColumn("_g", F.lit(1))
    top = top_k(cat_sales, "_g", [F.col("_s").desc(), F.col(CAT)], top_n).select(CAT)
    eligible = members.filter(F.col("mbrshp_nbr").isNotNull() & ~F.col("mbrshp_nbr").startswith(reserved_prefix)).select(SID).distinct()
    # members meet their rows only after these are summed up per category
    per_category = l.join(F.broadcast(top), CAT, "left_semi").groupBy(SID, CAT).agg(
        F.count_distinct("purch_hdr_id").alias("trips"),
        F.sum("extended_prc_amt").alias("sales"),
        F.sum("qty_in_units").cast("bigint").alias("units"),
    )
    return per_category.join(eligible, SID, "left_semi")


def scale_by_group(df: DataFrame, col: str, group: str, method: str = "minmax", out: str | None = None) -> DataFrame:
    """Min-max, z-score or divide-by-mean scaling within a group; null -> 0."""
    w = Window.partitionBy(group)
    x = F.col(col)
    if method == "minmax":
        lo, hi = F.min(x).over(w), F.max(x).over(w)
        v = F.try_divide(x - lo, F.when(hi != lo, hi - lo))
    elif method == "zscore":
        v = F.try_divide(x - F.avg(x).over(w), F.when(F.stddev_samp(x).over(w) != 0, F.stddev_samp(x).over(w)))
    elif method == "mean":
        v = F.try_divide(x, F.when(F.avg(x).over(w) != 0, F.avg(x).over(w)))
    else:
        raise ValueError(method)
    return df.withColumn(out or col, F.coalesce(v, F.lit(0.0)))


def normalize_interactions(matrix: DataFrame, cycle: DataFrame | None, value: str = "trips") -> DataFrame:
    """Trips over expected purchases, over the member mean, over relative
    category size, then clamped to [m - 2m, m + 2m] around the overall mean."""
    m = matrix
    if cycle is not None:
        m = m.join(F.broadcast(cycle.select(CAT, "cycle_days")), CAT, "left")
    else:
        m = m.withColumn("cycle_days", F.lit(None).cast("double"))
    cd = F.col("cycle_days")
    v1 = F.when(cd.isNull() | (cd == 0), F.col(value).cast("double")).otherwise(F.col(value) / (365.0 / cd))
    # the means below read these rows several times: written once
    m = materialize(m.select(SID, CAT, v1.alias("_v1")))
    member_mean = m.groupBy(SID).agg(F.avg("_v1").alias("_mm"))
    m = m.join(member_mean, SID).withColumn("_v2", F.try_divide(F.col("_v1"), F.col("_mm")))
    sizes = m.groupBy(CAT).agg(F.count(F.lit(1)).alias("_n"))
    mean_size = sizes.agg(F.avg("_n").alias("_mean_n"))
    rel = sizes.crossJoin(F.broadcast(mean_size)).select(CAT, (F.col("_n") / F.col("_mean_n")).alias("_rel"))
    m = m.join(F.broadcast(rel), CAT).withColumn("_v3", F.try_divide(F.col("_v2"), F.col("_rel")))
    overall = m.agg(F.avg("_v3").alias("_m"))
    m = m.crossJoin(F.broadcast(overall))
    lo, hi = F.col("_m") - 2 * F.col("_m"), F.col("_m") + 2 * F.col("_m")
    v3 = F.col("_v3")
    return m.select(SID, CAT, F.when(v3 < lo, lo).when(v3 > hi, hi).otherwise(v3).alias("value"))


def index_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """Dense 0-based integer ids for the distinct values of ``col`` (ALS needs
    int ids); numbered with the distributed global rank."""
    return global_position(df.select(col).distinct(), [F.col(col)], out).withColumn(out, F.col(out).cast("int"))


def train_als(matrix: DataFrame, value: str = "value", rank: int = 10, reg: float = 0.1, alpha: float = 1.0, iters: int = 10, seed: int = 42):
    """Implicit, non-negative, seeded ALS on (member, category, value).

    Returns ``(model, users, items)`` where users and items map ids to the
    dense integer ids of the model."""
    users = index_ids(matrix, SID, "_u")
    items = index_ids(matrix, CAT, "_i")
    data = matrix.join(users, SID).join(F.broadcast(items), CAT).select("_u", "_i", F.col(value).cast("float").alias("_r"))
    als = ALS(
        rank=rank,
        regParam=reg,
        alpha=alpha,
        maxIter=iters,
        implicitPrefs=True,
        nonnegative=True,
        coldStartStrategy="drop",
        seed=seed,
        userCol="_u",
        itemCol="_i",
        ratingCol="_r",
    )
    return als.fit(data), users, items


def score_all_pairs(model, users: DataFrame, items: DataFrame) -> DataFrame:
    """Dot product of every member's and every category's factors.

    Category factors are a bounded table that every task gets whole; the pairs
    stay dealt by member."""
    uf = model.userFactors.select(F.col("id").alias("_u"), F.col("features").alias("_uf")).join(users, "_u")
    itf = model.itemFactors.select(F.col("id").alias("_i"), F.col("features").alias("_if")).join(items, "_i")
    pairs = spread_members(uf.select(SID, "_uf")).crossJoin(F.broadcast(itf.select(CAT, "_if")))
    dot = F.lit(0.0)
    for i in range(model.rank):
        dot = dot + F.get("_uf", F.lit(i)) * F.get("_if", F.lit(i))
    return pairs.select(SID, CAT, dot.alias("score"))


def member_category_slate(mlines: DataFrame, items: DataFrame, as_of="2019-06-29", days: int = 364) -> DataFrame:
    """Every member with an in-store line in the period x every fine category,
    with the member's past trips in the category (cat_trips), in all (all_trips), and the
    category's penetration among slate members."""
    # each basket counts once for the member (null category) and once for each of its categories
    l = spread_members(period_lines(mlines, as_of, days).select(SID, "purch_hdr_id", CAT))
    visits = l.select(SID, "purch_hdr_id", F.explode(F.array(F.lit(None).cast("string"), F.col(CAT))).alias(CAT)).distinct()
    t = visits.groupBy(SID, CAT).agg(F.count("purch_hdr_id").alias("cat_trips"))
    whole = F.col(CAT).isNull()
    # one row per member, written once: all counts below read it
    own = materialize(
        t.groupBy(SID).agg(
            F.max(F.when(whole, F.col("cat_trips"))).alias("all_trips"),
            F.collect_list(F.when(~whole, F.struct(CAT, "cat_trips"))).alias("_own"),
        )
    )
    n = own.agg(F.count(F.lit(1)).alias("_members"))
    buyers = own.select(F.explode(F.col("_own").getField(CAT)).alias(CAT)).groupBy(CAT).agg(F.count(F.lit(1)).alias("_buyers"))
    cats = items.select(CAT).filter(F.col(CAT).isNotNull()).distinct()
    pen = cats.join(buyers, CAT, "left").crossJoin(n).select(CAT, (F.coalesce("_buyers", F.lit(0)) / F.col("_members")).alias("pen"))
    # members get their other categories within their row, so the pairs stay dealt by member
    slate = spread_members(own).crossJoin(F.broadcast(cats.agg(F.collect_list(CAT).alias("_all"))))
    others = F.array_except("_all", F.col("_own").getField(CAT))
    pairs = F.concat("_own", F.transform(others, lambda c: F.struct(c.alias(CAT), F.lit(0).cast("bigint").alias("cat_trips"))))
    slate = slate.select(SID, "all_trips", F.inline(pairs)).join(F.broadcast(pen), CAT)
    return slate.select(SID, CAT, "cat_trips", "all_trips", "pen")


def later_purchases(mlines: DataFrame, as_of, days: int = 91) -> DataFrame:
    """(member, category) pairs with an in-store line in (as_of, as_of + days]."""
    a = to_date_lit(as_of)
    l = mlines.filter(C.instore_line() & F.col(CAT).isNotNull() & (F.col("purch_dt") > a) & (F.col("purch_dt") <= F.date_add(a, days)))
    return l.select(SID, CAT).distinct().withColumn("actual", F.lit(1))


def eligibility_rules(scored: DataFrame, exclusions: DataFrame, assortment: DataFrame, members: DataFrame, month: int) -> DataFrame:
    """Negate scores of banned, out-of-season, sensitive-not-bought and
    not-carried categories; ``rule`` names the first rule that applied."""
    ex = exclusions.filter(F.col("excluded") == 1).select(CAT, "exclusion_type", F.col("season_months")[month - 1].alias("_season_m"))
    club = members.select(SID, F.col("club_of_frequency").alias("site_nbr")).dropDuplicates([SID])
    s = scored.join(F.broadcast(ex), CAT, "left").join(spread_members(club).hint("shuffle_hash"), SID, "left")
    # stores and categories are bounded: the pairs stay dealt by member
    s = s.join(F.broadcast(assortment.select("site_nbr", CAT, "carried")), ["site_nbr", CAT], "left")
    rule = (
        F.when(F.col("exclusion_type") == "BANNED", "banned")
        .when((F.col("exclusion_type") == "SEASONAL") & (F.col("_season_m") == 0), "season")
        .when((F.col("exclusion_type") == "SENSITIVE") & (F.col("cat_trips") == 0), "sensitive")
        .when(F.col("carried") == 0, "assortment")
    )
    s = s.withColumn("rule", rule)
    return s.select(SID, CAT, F.when(F.col("rule").isNotNull(), -F.col("score")).otherwise(F.col("score")).alias("score"), "rule", "cat_trips", "all_trips")


def reweight_scores(scored: DataFrame, profile: DataFrame, weights: dict[str, float] | None = None, reg: float = 0.0, trips: str = "cat_trips") -> DataFrame:
    """Multiply scores by a weighted sum of seasonality, cycle, margin and
    exposure (margin and exposure are 1; all-zero weights mean 1), and add a
    second score boosted by the member's trips relative to category buyers."""
    weights = weights or {"season": 0.0, "cycle": 0.0, "margin": 0.0, "exposure": 0.0}
    p = profile.select(CAT, F.coalesce("season", F.lit(1.0)).alias("_season"), F.coalesce("cycle_index", F.lit(1.0)).alias("_cycle"))
    s = scored.join(F.broadcast(p), CAT, "left").fillna(1.0, ["_season", "_cycle"])
    total = sum(weights.values())
    if total == 0:
        factor = F.lit(1.0)
    else:
        factor = (
            weights.get("season", 0.0) * F.col("_season")
            + weights.get("cycle", 0.0) * F.col("_cycle")
            + weights.get("margin", 0.0) * F.lit(1.0)
            + weights.get("exposure", 0.0) * F.lit(1.0)
        )
    s = s.withColumn("prediction", F.col("score") * factor)
    buyers_mean = s.filter(F.col(trips) > 0).groupBy(CAT).agg(F.avg(trips).alias("_bm"))
    s = s.join(F.broadcast(buyers_mean), CAT, "left")
    rel = F.coalesce(F.try_divide(F.col(trips).cast("double"), F.col("_bm")), F.lit(0.0))
    return s.withColumn("prediction_v2", F.col("prediction") * (1 + reg * rel)).drop("_season", "_cycle", "_bm")


def combine_levels(slates: dict[str, DataFrame], profiles: DataFrame, month: int, weights: dict[str, float] | None = None, reg: float = 1.5) -> DataFrame:
    """One score table over several category levels.

    ``slates`` maps a level's name to its scored member-category pairs, with
    the category in ``ah5_cd`` whatever the level; ``profiles`` holds (level,
    code, season_1.., cycle_index).  Scores are weighted by season and cycle,
    boosted by the member's own trips, and scaled to 0..1 over the member's
    categories of a level.
    """
    out = None
    for level, slate in slates.items():
        own = profiles.filter(F.col("level") == level).select(F.col("code").alias(CAT), F.col(f"season_{month}").alias("season"), "cycle_index")
        scored = reweight_scores(slate, own, weights or {"season": 0.8, "cycle": 0.2}, reg)
        scored = scale_by_group(scored, "prediction_v2", SID, "minmax", "scaled")
        part = scored.select(SID, F.lit(level).alias("level"), F.col(CAT).alias("code"), F.col("prediction").alias("score"), F.col("prediction_v2").alias("score_v2"), "scaled")
        out = part if out is None else out.unionByName(part)
    return out


def hook_or_stretch(slate: DataFrame, propensity: DataFrame, lam: float = 1.0, p_cap: float = 0.95, max_trips: int = 100, keep: Sequence[str] = (), everyone: DataFrame | None = None) -> DataFrame:
    """Hook (bought often) or stretch (to grow) per member-category pair.

    stretch if t <= 1 or 5 * lam * (1 - p^0.2) >= t / category mean; the
    mean ignores pairs with ``max_trips`` or more trips; ``label_v2`` uses the
    buyers-only mean.  A ratio with a 0 or null divisor counts as stretch.
    Columns of the slate named in ``keep`` follow.  The means come from the
    pairs of ``everyone``, if ``slate`` holds only some or took more work."""
    means = (slate if everyone is None else everyone).groupBy(CAT).agg(
        F.avg(F.when(F.col("cat_trips") < max_trips, F.col("cat_trips"))).alias("_mean"),
        F.avg(F.when((F.col("cat_trips") >= 1) & (F.col("cat_trips") < max_trips), F.col("cat_trips"))).alias("_bmean"),
    )
    s = slate.join(F.broadcast(means), CAT).join(spread_members(propensity.select(SID, "p")).hint("shuffle_hash"), SID, "left")
    p = F.least(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(p_cap))
    x = 5 * lam * (1 - F.pow(p, 0.2))

    def label(mean_col):
        ratio = F.try_divide(F.col("cat_trips").cast("double"), F.when(F.col(mean_col) != 0, F.col(mean_col)))
        stretch = (F.col("cat_trips") <= 1) | ratio.isNull() | (x >= ratio)
        return F.when(stretch, "stretch").otherwise("hook")

    return s.select(SID, CAT, F.col("cat_trips").alias("past_trips"), label("_mean").alias("label"), label("_bmean").alias("label_v2"), *keep)


def recommend(scored: DataFrame, k: int = 10, min_score: float = 0.0) -> DataFrame:
    """Top k positively scored categories per member."""
    s = scored.filter(F.col("score") > min_score)
    return top_k(s, SID, [F.col("score").desc(), F.col(CAT)], k).select(SID, F.col("rank").cast("int"), CAT, "score")


def ranking_metrics(scored: DataFrame, actual: DataFrame, k: int = 10) -> DataFrame:
    """RMSE, mean average precision at k and expected percentile rank.

    All three come from one pass over the pairs, summed up per member."""
    s = spread_members(scored).join(spread_members(actual), [SID, CAT], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    w = Window.partitionBy(SID).orderBy(F.col("score").desc(), F.col(CAT))
    r = s.withColumn("_rank", F.row_number().over(w))
    r = r.withColumn("_hits", F.sum("actual").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    r = r.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(SID)))
    place = F.when(F.col("actual") == 1, F.try_divide(F.col("_rank") - 1, F.col("_n") - 1))
    error = F.pow(F.col("score") - F.col("actual"), 2)
    per = r.groupBy(SID).agg(
        F.sum(error).alias("_se"),
        F.count(error).alias("_pairs"),
        F.sum("actual").alias("_na"),
        F.sum(F.when((F.col("_rank") <= k) & (F.col("actual") == 1), F.col("_hits") / F.col("_rank")).otherwise(0.0)).alias("_ap_sum"),
        F.sum(place).alias("_places"),
        F.count(place).alias("_placed"),
    )
    return per.agg(
        F.sqrt(F.try_divide(F.sum("_se"), F.sum("_pairs"))).alias("rmse"),
        F.avg(F.when(F.col("_na") > 0, F.col("_ap_sum") / F.least(F.lit(k), F.col("_na")))).alias(f"map_{k}"),
        F.try_divide(F.sum("_places"), F.sum("_placed")).alias("percentile_rank"),
    )


def hit_rate_by_score(pairs: DataFrame, bins: int = 10, lo: float = 0.0, hi: float = 1.0, score: str = "score", later: str = "later") -> DataFrame:
    """Equal-width histogram of scores with the share later bought per bin."""
    # multiplied by the number of bins, as dividing by their width puts 0.3 below 0.3
    b = F.least(F.floor((F.col(score) - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int")
    g = pairs.withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("pairs"), F.sum(later).cast("bigint").alias("bought"))
    return g.withColumn("hit_rate", F.col("bought") / F.col("pairs"))


def _logistic_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float, float]:
    """Weighted least-squares fit of y = m / (1 + exp(-k (x - x0))) by a
    coarse grid over (k, x0) with the optimal m in closed form."""
    best = (float(y.max() if len(y) else 0.0), 1.0, 0.5, math.inf)
    for k in np.linspace(0.5, 40.0, 80):
        for x0 in np.linspace(float(x.min()), float(x.max()), 60):
            g = 1.0 / (1.0 + np.exp(-k * (x - x0)))
            denom = float((w * g * g).sum())
            if denom <= 0:
                continue
            m = float((w * g * y).sum()) / denom
            err = float((w * (m * g - y) ** 2).sum())
            if err < best[3]:
                best = (m, float(k), float(x0), err)
    return best[0], best[1], best[2]


def calibrate_scores(scored: DataFrame, never_bought: DataFrame, bins: int = 20, score: str = "score") -> tuple[DataFrame, tuple[float, float, float]]:
    """Fit a logistic curve to the binned hit rate of never-bought pairs and
    apply it as a column expression.  Only the ``bins`` histogram rows reach
    the driver."""
    lo_hi = never_bought.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    lo, hi = float(lo_hi["lo"] or 0.0), float(lo_hi["hi"] or 1.0)
    if hi <= lo:
        hi = lo + 1.0
    hist = hit_rate_by_score(never_bought, bins, lo, hi, score).collect()
    width = (hi - lo) / bins
    x = np.array([lo + (r["bin"] + 0.5) * width for r in hist])
    y = np.array([r["hit_rate"] for r in hist])
    w = np.array([r["pairs"] for r in hist], dtype=float)
    m, k, x0 = _logistic_fit(x, y, w) if len(hist) else (0.0, 1.0, 0.0)
    prob = F.lit(m) / (1 + F.exp(-F.lit(k) * (F.col(score) - F.lit(x0))))
    return scored.withColumn("probability", prob), (m, k, x0)


def personalization_overlap(slate: DataFrame, n: int = 10) -> DataFrame:
    """Median overlap of each member's top new categories with the global top,
    the member's own top and a popularity baseline."""
    order = [F.col("score").desc(), F.col(CAT)]
    new = top_k(slate.filter(F.col("cat_trips") == 0), SID, order, n, "_r")
    new_sets = new.groupBy(SID).agg(F.collect_set(CAT).alias("_new"))
    own = top_k(slate, SID, order, n, "_r").groupBy(SID).agg(F.collect_set(CAT).alias("_own"))
    glob = slate.groupBy(CAT).agg(F.sum("score").alias("_s")).withColumn("_g", F.lit(1))
    glob = top_k(glob, "_g", [F.col("_s").desc(), F.col(CAT)], n).agg(F.collect_set(CAT).alias("_global"))
    pop = slate.filter(F.col("cat_trips") > 0).groupBy(CAT).agg(F.count(F.lit(1)).alias("_buyers"))
    s = slate.filter(F.col("cat_trips") == 0).join(F.broadcast(pop), CAT, "left").withColumn("_buyers", F.coalesce("_buyers", F.lit(0)))
    popular = top_k(s, SID, [F.col("_buyers").desc(), F.col(CAT)], n, "_r").groupBy(SID).agg(F.collect_set(CAT).alias("_pop"))
    j = new_sets.filter(F.size("_new") == n).join(own, SID).join(popular, SID, "left").crossJoin(F.broadcast(glob))

    def ov(c):
        return F.size(F.array_intersect("_new", F.coalesce(F.col(c), F.array().cast("array<string>")))) / n

    per = j.select(ov("_global").alias("g"), ov("_own").alias("o"), ov("_pop").alias("p"))
    return per.agg(
        F.percentile("g", 0.5).alias("global_overlap"), F.percentile("o", 0.5).alias("own_overlap"), F.percentile("p", 0.5).alias("popular_overlap")
    )


def recommendation_audit(scored: DataFrame, top: int = 5) -> DataFrame:
    """The most frequent first picks and the profile of members without a
    positive score."""
    first = first_per_group(scored, SID, [F.col("score").desc(), F.col(CAT)])
    freq = first.groupBy(CAT).agg(F.count(F.lit(1)).alias("_n")).withColumn("_g", F.lit(1))
    picks = top_k(freq, "_g", [F.col("_n").desc(), F.col(CAT)], top).select(
        F.lit("first_pick").alias("kind"), F.col(CAT).alias("subject"), F.col("_n").cast("double").alias("value")
    )
    per = scored.groupBy(SID).agg(F.max("score").alias("_best"), F.first("all_trips").alias("_T"))
    none = per.filter(~(F.col("_best") > 0)).agg(F.count(F.lit(1)).alias("members"), F.avg("_T").alias("mean_trips"))
    rows = none.select(F.explode(F.array(
        F.struct(F.lit("members").alias("subject"), F.col("members").cast("double").alias("value")),
        F.struct(F.lit("mean_trips").alias("subject"), F.col("mean_trips").cast("double").alias("value")),
    )).alias("_r")).select(F.lit("no_positive").alias("kind"), "_r.subject", "_r.value")
    return picks.unionByName(rows)


def backtest_lift(top_pick: DataFrame, assignments: DataFrame, outcomes: DataFrame, promoted: DataFrame, experiment: int) -> DataFrame:
    """On a past experiment: treated minus control mean outcome, split by
    whether the member's top recommended category was among those that the
    treated cell promoted, and weighted by the size of the treated groups.

    Control members are split by the same cell's promoted categories, so that
    both sides hold the same kind of member.  A treated group without control
    members has no lift and is left out of the mean.

    ``top_pick`` (member, ah5_cd); ``outcomes`` (member, outcome);
    ``promoted`` (cell_id, ah5_cd); control = lowest cell_id."""
    a = assignments.dropDuplicates().filter(F.col("experiment_id") == experiment).select(F.col("member").alias(SID), "cell_id").distinct()
    control_cell = a.agg(F.min("cell_id").alias("_ctrl"))
    a = a.crossJoin(F.broadcast(control_cell))
    m = a.join(outcomes, SID, "left").fillna(0.0, ["outcome"]).join(top_pick.select(SID, F.col(CAT).alias("_top")), SID, "left")
    # few rows from here on: one per cell and top category
    per_top = m.groupBy("cell_id", "_ctrl", "_top").agg(F.sum("outcome").alias("_s"), F.count(F.lit(1)).alias("_n"))
    treated = per_top.filter(F.col("cell_id") != F.col("_ctrl")).select("cell_id", "_top", "_s", "_n")
    control = per_top.filter(F.col("cell_id") == F.col("_ctrl")).select("_top", F.col("_s").alias("_cs"), F.col("_n").alias("_cn"))
    cells = treated.select("cell_id").distinct()
    sides = treated.withColumns({"_cs": F.lit(0.0), "_cn": F.lit(0)}).unionByName(
        cells.join(control).select("cell_id", "_top", F.lit(0.0).alias("_s"), F.lit(0).alias("_n"), "_cs", "_cn")
    )
    offered = promoted.select("cell_id", F.col(CAT).alias("_top"), F.lit(1).alias("promoted")).distinct()
    per = sides.join(offered, ["cell_id", "_top"], "left").fillna(0, ["promoted"]).groupBy("cell_id", "promoted").agg(
        *[F.sum(c).alias(c) for c in ("_s", "_n", "_cs", "_cn")]
    )
    both = (F.col("_n") > 0) & (F.col("_cn") > 0)
    lift = F.when(both, (F.col("_s") / F.col("_n") - F.try_divide("_cs", "_cn")) * F.col("_n"))
    return per.groupBy("promoted").agg(
        F.try_divide(F.sum(lift), F.sum(F.when(both, F.col("_n")))).alias("lift"),
        F.sum("_n").cast("bigint").alias("treated_members"),
        F.max("_cn").cast("bigint").alias("control_members"),
    )
