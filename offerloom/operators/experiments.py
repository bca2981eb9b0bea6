"""Segments, balanced samples and experiment cells.

Global orderings (deciles, serpentine dealing, exact-n samples, budgets)
use the distributed global rank in ``functions.ranking``; no step pulls the
member table into one task or onto the driver.  Loops run over the few
cells of a design, never over members, and checkpoint as they go.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.hashing import seeded_hex, seeded_unit_hash
from offerloom.functions.ranking import equal_count_groups, global_position, materialize, running_total

SID = "mbrshp_sid"


def with_groups(df: DataFrame, order: Sequence, groups: int, out: str) -> DataFrame:
    """Cut rows in ``order`` into ``groups`` equal-count groups 1..groups."""
    ranked = global_position(df, order, "_pos")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.crossJoin(F.broadcast(n)).withColumn(out, equal_count_groups("_pos", "_n", groups)).drop("_pos", "_n")


def flag(cond: Column) -> Column:
    """0/1 flag where a null condition counts as 0."""
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)


def member_predicates(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Evaluate named predicates as 0/1 columns (null counts as 0)."""
    return df.select("*", *[flag(c).alias(name) for name, c in predicates.items()])


def id_prefix(col: str, prefixes: Sequence[str]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | F.col(col).cast("string").startswith(p)
    return out


def segment_membership(df: DataFrame, predicates: dict[str, Column], segment: Sequence[str], negate: Sequence[str] = (), out: str = "in_segment") -> DataFrame:
    """Flags for every predicate and their AND as the segment (negated
    predicates enter as NOT flag)."""
    flagged = member_predicates(df, predicates)
    cond = F.lit(True)
    for name in segment:
        cond = cond & (F.col(name) == 1)
    for name in negate:
        cond = cond & (F.col(name) == 0)
    return flagged.withColumn(out, F.when(cond, 1).otherwise(0))


def combine_segments(df: DataFrame, names: Sequence[str], how: str = "and", out: str = "segment") -> DataFrame:
    cols = [F.col(n) == 1 for n in names]
    cond = cols[0]
    for c in cols[1:]:
        cond = (cond & c) if how == "and" else (cond | c)
    return df.withColumn(out, F.when(cond, 1).otherwise(0))


def roi_filter(pairs: DataFrame, cannibalization: float = 0.6, margin_rate: float = 0.175, min_sales: float = 0.1, min_margin: float = -1.0) -> DataFrame:
    """Expected extra sales and margin of basket offers; keep pairs that clear both."""
    lift = 1 - 3 * F.col("trips_52") / 52.0
    extra = lift * F.col("cpn_dollar_threshold") * F.col("p") * (1 - cannibalization)
    margin = margin_rate * F.col("extra_sales") - F.col("cpn_dollar_off") * F.col("p")
    out = pairs.withColumn("extra_sales", extra).withColumn("margin", margin)
    return out.withColumn("keep", F.when((F.col("extra_sales") >= min_sales) & (F.col("margin") >= min_margin), 1).otherwise(0))


def layout_satisfied(fitted: DataFrame, slots: Sequence[int], members: DataFrame) -> DataFrame:
    """How many of the named ``slots`` hold a primary pick, for each of
    ``members`` and of those with fitted slots, and whether all do."""
    primary = F.col("slot").isin(*slots) & (F.col("is_fallback") == 0)
    rows = fitted.select(SID, F.when(primary, F.col("slot")).alias("_slot")).unionByName(members.select(SID, F.lit(None).cast("int").alias("_slot")))
    counted = rows.groupBy(SID).agg(F.count_distinct("_slot").cast("int").alias("primary_picks"))
    return counted.withColumn("satisfied", F.when(F.col("primary_picks") == len(set(slots)), 1).otherwise(0))


def balance_keys(members: DataFrame, tenure_days: int = 150, deciles: int = 10, cap_pct: float = 0.99, recency_cap: int = 365) -> DataFrame:
    """Stratum (spend decile if tenured, else 0) and sampling value
    (ceil of capped spend minus scaled recency) per member.  Input columns:
    spend_52, days_since_trip, tenure."""
    m = members.fillna(0, ["days_since_trip", "tenure"])
    d = with_groups(m, [F.col("spend_52").desc(), F.col(SID)], deciles, "decile")
    cap = d.agg(F.percentile_approx("spend_52", cap_pct, 1000000).alias("_cap"))
    d = d.crossJoin(F.broadcast(cap))
    capped = F.least(F.greatest(F.col("spend_52"), F.lit(0.0)), F.col("_cap"))
    return d.select(
        SID,
        F.when(F.col("tenure") >= tenure_days, F.col("decile")).otherwise(0).cast("int").alias("stratum"),
        (F.ceil(capped) - F.least(F.col("days_since_trip"), F.lit(recency_cap)) / float(recency_cap)).alias("value"),
    )


def serpentine_sample(keys: DataFrame, share: float = 0.2, groups: int = 100, seed: int = 42) -> DataFrame:
    """Deal members in (stratum, value desc, hash) order into groups 1..n and
    back; select ceil(share x n) whole groups with the smallest hash."""
    order = [F.col("stratum").asc(), F.col("value").desc(), seeded_unit_hash(F.col(SID), seed).asc(), F.col(SID)]
    pos = global_position(keys, order, "_i")
    cyc = F.floor(F.col("_i") / groups)
    r = F.pmod(F.col("_i"), F.lit(groups))
    grp = F.when(F.pmod(cyc, F.lit(2)) == 0, r + 1).otherwise(groups - r).cast("int")
    dealt = pos.withColumn("grp", grp)
    take = math.ceil(share * groups)
    g = dealt.sparkSession.range(1, groups + 1).select(F.col("id").cast("int").alias("grp"))
    chosen = g.orderBy(seeded_unit_hash(F.col("grp"), seed), F.col("grp")).limit(take).withColumn("selected", F.lit(1))
    return dealt.join(F.broadcast(chosen), "grp", "left").select(SID, "grp", F.coalesce("selected", F.lit(0)).cast("int").alias("selected"))


def hash_sample(df: DataFrame, size: float, key: str = SID, seed: int = 42) -> DataFrame:
    """Exactly n rows (size >= 1) or ceil(size x rows) (size < 1), the ones
    with the smallest seeded hash of the key."""
    keys = df.select(key).distinct()
    ranked = global_position(keys, [seeded_unit_hash(F.col(key), seed), F.col(key)], "_pos")
    n = keys.agg(F.count(F.lit(1)).alias("_n"))
    limit = F.lit(int(size)) if size >= 1 else F.ceil(F.col("_n") * F.lit(size))
    return ranked.crossJoin(F.broadcast(n)).filter(F.col("_pos") < limit).select(key)


def hash_sample_share(df: DataFrame, share: float, key: str = SID, seed: int = 42) -> DataFrame:
    """Cheaper approximate-size variant: rows whose hash falls below the share."""
    return df.filter(seeded_unit_hash(F.col(key), seed) < share)


def random_split(df: DataFrame, weights: dict[str, float], key: str = SID, seed: int = 42, out: str = "label") -> DataFrame:
    """Repeatable labels by hash buckets: cumulative weights cut [0, 1)."""
    h = seeded_unit_hash(F.col(key), seed)
    total = sum(weights.values())
    expr = None
    cum = 0.0
    names = list(weights)
    for name in names[:-1]:
        cum += weights[name] / total
        expr = F.when(h < cum, name) if expr is None else expr.when(h < cum, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.select(key).distinct().withColumn(out, expr)


def exact_percentile_nearest(df: DataFrame, col: str, q: float) -> DataFrame:
    """Nearest-rank exact percentile (smallest value with at least q of the
    values at or below it), one row, via the distributed global rank."""
    v = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    ranked = global_position(v.withColumn("_tb", F.monotonically_increasing_id()), [F.col("_v"), F.col("_tb")], "_pos")
    n = v.agg(F.count(F.lit(1)).alias("_n"))
    target = n.select((F.ceil(F.col("_n") * F.lit(q)) - 1).alias("_t"))
    return ranked.join(F.broadcast(target), F.col("_pos") == F.col("_t")).select(F.col("_v").alias("value"))


def cap_impute_bucket(df: DataFrame, col: str, buckets: int = 5, q: float = 0.99, key: str = SID) -> DataFrame:
    """Cap at the nearest-rank percentile, fill nulls with the mean of the
    capped values, and cut into equal-count buckets."""
    cap = exact_percentile_nearest(df, col, q).select(F.col("value").alias("_cap"))
    c = df.select(key, col).crossJoin(F.broadcast(cap))
    c = c.withColumn("_capped", F.least(F.col(col).cast("double"), F.col("_cap")))
    mean = c.agg(F.avg("_capped").alias("_mean"))
    c = c.crossJoin(F.broadcast(mean)).withColumn("filled", F.coalesce("_capped", "_mean"))
    return with_groups(c, [F.col("filled").asc(), F.col(key)], buckets, "bucket").select(key, "filled", "bucket")


def spend_tier(expected: Column, bounds=(75, 125, 175, 225)) -> Column:
    """Tier 1..len(bounds)+1 for the first bound the value is below."""
    expr = None
    for i, b in enumerate(bounds, start=1):
        expr = F.when(expected < b, i) if expr is None else expr.when(expected < b, i)
    return expr.otherwise(len(bounds) + 1).cast("int")


def spend_tier_offers(members: DataFrame, weeks: int = 4, bounds=(75, 125, 175, 225)) -> DataFrame:
    """Expected n-week spend (annualised under a year of tenure) and its tier.
    Input columns: spend_52, tenure."""
    t = F.coalesce(F.col("tenure"), F.lit(0))
    span = F.when(t < 364, F.greatest(t / 7.0, F.lit(1.0))).otherwise(F.lit(52.0))
    exp = F.col("spend_52") / span * weeks
    return members.select(SID, exp.alias("expected")).withColumn("tier", spend_tier(F.col("expected"), bounds))


def mailing_list(requested: DataFrame, scores: DataFrame, members: DataFrame, control_share: float = 0.05, seed: int = 42, deciles: int = 10) -> DataFrame:
    """Score and decile for a requested member list, repeats dropped, the
    global control group removed."""
    r = requested.select(SID).distinct().filter(seeded_unit_hash(F.col(SID), seed) >= control_share)
    r = r.join(scores.select(SID, "score"), SID, "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    d = with_groups(r, [F.col("score").desc(), F.col(SID)], deciles, "decile")
    nbr = members.select(SID, "mbrshp_nbr").dropDuplicates([SID])
    return d.join(nbr, SID, "left").select(SID, "mbrshp_nbr", "score", "decile")


def longitudinal_cohort(history: DataFrame, members: DataFrame, test_id: int, as_of) -> DataFrame:
    """Returning members of a repeated test, new members never in any test,
    and a conflict flag for returning members also in another test."""
    h = history.select("member", "longitudinal_id").filter(F.col("longitudinal_id").isNotNull()).distinct()
    per = h.groupBy("member").agg(
        F.max(F.when(F.col("longitudinal_id") == test_id, 1).otherwise(0)).alias("_this"),
        F.max(F.when(F.col("longitudinal_id") != test_id, 1).otherwise(0)).alias("_other"),
    )
    past = per.filter(F.col("_this") == 1).select("member", F.lit("past").alias("kind"), F.col("_other").cast("int").alias("conflict"))
    active = members.filter(F.col("mbrshp_exp_dt") >= F.to_date(F.lit(str(as_of)))).select(F.col(SID).alias("member")).distinct()
    new = active.join(per.select("member"), "member", "left_anti").select("member", F.lit("new").alias("kind"), F.lit(0).alias("conflict"))
    return past.unionByName(new)


def near_best_category(slate: DataFrame, common: int = 20, margin: float = 0.05, seed: int = 42) -> DataFrame:
    """Among the most commonly bought categories, a repeatable random pick
    within ``margin`` of the member's best score."""
    buyers = slate.filter(F.col("cat_trips") > 0).groupBy("ah5_cd").agg(F.count(F.lit(1)).alias("_b"))
    all_cats = slate.select("ah5_cd").distinct().join(buyers, "ah5_cd", "left").withColumn("_b", F.coalesce("_b", F.lit(0)))
    top = all_cats.orderBy(F.col("_b").desc(), F.col("ah5_cd")).limit(common).select("ah5_cd")
    s = slate.join(F.broadcast(top), "ah5_cd", "left_semi")
    best = s.groupBy(SID).agg(F.max("score").alias("_best"))
    e = s.join(best, SID).filter(F.col("score") >= F.col("_best") - margin)
    key = F.sha2(F.concat(F.lit(f"{seed}|"), F.col(SID).cast("string"), F.lit("|"), F.col("ah5_cd")), 256)
    pick = e.groupBy(SID).agg(F.min_by(F.struct("ah5_cd", "score"), key).alias("_p"))
    return pick.select(SID, "_p.ah5_cd", "_p.score")


@dataclass(frozen=True)
class Cell:
    """One experiment arm: its id, the segment flag column it draws from, and
    its size (a share of the segment below 1, a count from 1, None for all)."""

    cell_id: int
    segment: str
    size: float | None = None
    returning: bool = True


def assign_cells(members: DataFrame, cells: Sequence[Cell], returning: DataFrame | None = None, keys: DataFrame | None = None, seed: int = 42) -> DataFrame:
    """Assign members to cells.

    Returning longitudinal members (``returning``: member, cell_id) keep their
    cell first.  Then each cell in order takes a balanced sample of its
    segment's unassigned members: members are dealt serpentine-wise by
    ``keys`` (stratum, value) so that every cell gets the same mix.  The loop
    is over cells, with a checkpoint per cell.
    """
    cols = [SID, "cell_id"]
    assigned = members.sparkSession.createDataFrame([], "mbrshp_sid bigint, cell_id bigint")
    if returning is not None:
        valid = {c.cell_id for c in cells if c.returning}
        assigned = returning.select(F.col(SID).cast("bigint"), F.col("cell_id").cast("bigint")).filter(F.col("cell_id").isin(*valid)).dropDuplicates([SID])
        assigned = materialize(assigned.join(members.select(SID), SID, "left_semi"))
    for cell in cells:
        pool = members.filter(F.col(cell.segment) == 1).select(SID).join(assigned.select(SID), SID, "left_anti")
        if keys is not None:
            pool = pool.join(keys, SID, "left").fillna({"stratum": 0, "value": 0.0})
        else:
            pool = pool.withColumn("stratum", F.lit(0)).withColumn("value", F.lit(0.0))
        if cell.size is None:
            take = pool.select(SID)
        else:
            order = [F.col("stratum").asc(), F.col("value").desc(), seeded_unit_hash(F.col(SID), seed + cell.cell_id), F.col(SID)]
            ranked = global_position(pool, order, "_i")
            n = pool.agg(F.count(F.lit(1)).alias("_n"))
            limit = F.lit(int(cell.size)) if cell.size >= 1 else F.round(F.col("_n") * F.lit(cell.size))
            # systematic sampling along the dealt order: exactly `limit` evenly
            # spaced members, so every cell gets the same mix of strata
            ranked = ranked.crossJoin(F.broadcast(n)).withColumn("_l", F.least(limit, F.col("_n")))
            step = F.floor((F.col("_i") + 1) * F.col("_l") / F.col("_n")) > F.floor(F.col("_i") * F.col("_l") / F.col("_n"))
            take = ranked.filter(step).select(SID)
        assigned = materialize(assigned.unionByName(take.withColumn("cell_id", F.lit(cell.cell_id).cast("bigint"))).select(*cols))
    return assigned


@dataclass
class CirculationPlan:
    """Mail-budget tiers: cells held out, cells mailed regardless of budget,
    deciles always mailed, piece budget and holdout share per tier."""

    budget: float
    forced_out: Sequence[int] = ()
    forced_in: Sequence[int] = ()
    sampled: Sequence[int] = ()
    always_deciles: Sequence[int] = (1, 2, 3, 4)
    holdout_share: float = 0.05
    seed: int = 42
    extra: dict = field(default_factory=dict)


def select_circulation(assigned: DataFrame, plan: CirculationPlan) -> DataFrame:
    """Choose mailed members under a piece budget.

    Input: member, cell_id, decile, score, is_new, pieces.  In order: forced-out
    cells are held out; sampled cells, new members, forced-in cells and the
    always-mailed deciles are mailed regardless of budget; the other deciles
    are mailed by score until the remaining budget is used (a distributed
    running sum).  Every mailed tier except forced-in gives up a holdout of
    evenly spaced members in score order, so that holdouts are like the rest.
    """
    a = assigned
    tier = (
        F.when(F.col("cell_id").isin(*plan.forced_out) if plan.forced_out else F.lit(False), "forced_out")
        .when(F.col("cell_id").isin(*plan.sampled) if plan.sampled else F.lit(False), "sampled")
        .when(F.col("is_new") == 1, "new")
        .when(F.col("cell_id").isin(*plan.forced_in) if plan.forced_in else F.lit(False), "forced_in")
        .when(F.col("decile").isin(*plan.always_deciles), "top_deciles")
        .otherwise("budget")
    )
    a = a.withColumn("tier", tier)
    a = global_position(a, [F.col("tier"), F.col("score").desc(), seeded_unit_hash(F.col(SID), plan.seed), F.col(SID)], "_at")
    share = F.lit(plan.holdout_share)
    hold = F.floor((F.col("_at") + 1) * share) > F.floor(F.col("_at") * share)
    a = a.withColumn("holdout", F.when(~F.col("tier").isin("forced_out", "forced_in") & hold, 1).otherwise(0)).drop("_at")
    fixed = a.filter(F.col("tier").isin("sampled", "new", "forced_in", "top_deciles") & (F.col("holdout") == 0))
    used = fixed.agg(F.coalesce(F.sum("pieces"), F.lit(0)).alias("_used"))
    cand = a.filter((F.col("tier") == "budget") & (F.col("holdout") == 0))
    run = running_total(cand, [F.col("score").desc(), F.col(SID)], "pieces", "_run")
    run = run.crossJoin(F.broadcast(used)).withColumn("_mail", F.when(F.col("_run") + F.col("_used") <= plan.budget, 1).otherwise(0))
    mailed_budget = run.select(SID, "_mail")
    out = a.join(mailed_budget, SID, "left")
    mail = F.when(F.col("tier").isin("sampled", "new", "forced_in", "top_deciles") & (F.col("holdout") == 0), 1).when(F.col("_mail") == 1, 1).otherwise(0)
    return out.select(SID, "cell_id", "decile", "tier", "holdout", mail.alias("mail_flag"), "pieces")
