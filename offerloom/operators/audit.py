"""Campaign audit: summaries, comparisons and validity checks of an assigned
experiment.

Member-level measures are computed once per member (prior-year spend from a
daily pre-aggregate, so a hot account costs one row per day) and then
aggregated per cell.  Exact percentiles use the distributed global rank, so
no cell's values are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.hashing import seeded_hex
from offerloom.functions.ranking import first_per_group, global_position, materialize
from offerloom.functions.text import norm_flag
from offerloom.operators import conform as C

SID = "mbrshp_sid"


def experiment_base(assignments: DataFrame, experiment: int) -> DataFrame:
    """Distinct assignment rows of one experiment."""
    return assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)


def prior_activity(base: DataFrame, baskets: DataFrame, days: int = 364) -> DataFrame:
    """Per member: spend and trips (distinct baskets) in the ``days`` before
    the in-home date (0 without baskets)."""
    members = base.groupBy("member").agg(F.min("inhome_date").alias("inhome_date"))
    b = C.distinct_baskets(baskets).filter(F.col(SID).isNotNull())
    daily = b.groupBy(SID, "purch_dt").agg(F.sum("tot_sales_amt").alias("_s"), F.count(F.lit(1)).alias("_t"))
    j = members.join(daily, members["member"] == daily[SID], "left")
    in_window = (F.col("purch_dt") >= F.date_sub("inhome_date", days)) & (F.col("purch_dt") < F.col("inhome_date"))
    return j.groupBy("member").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("_s"))), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum(F.when(in_window, F.col("_t"))), F.lit(0)).cast("bigint").alias("trips"),
    )


def compare_groups(base: DataFrame, prior: DataFrame, key: str = "cell_id", extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Members, impressions, mailed members, spend mean and deviation and
    basket size per group."""
    rows = base.groupBy(key).agg(
        F.count_distinct("member").alias("members"),
        F.count(F.col("cpn_nbr")).alias("impressions"),
        F.count_distinct(F.when(F.col("mail_flag") == 1, F.col("member"))).alias("mailed"),
        *extra_aggs,
    )
    mem = base.select(key, "member").distinct().join(prior, "member", "left").fillna({"spend": 0.0, "trips": 0})
    spend = mem.groupBy(key).agg(
        F.avg("spend").alias("mean_spend"),
        F.stddev_samp("spend").alias("sd_spend"),
        F.try_divide(F.sum("spend"), F.when(F.sum("trips") > 0, F.sum("trips"))).alias("mean_basket"),
    )
    return rows.join(spend, key)


def offer_distribution(base: DataFrame, offers: DataFrame, catalog: DataFrame, experiment: int) -> DataFrame:
    """Per catalog offer, unused ones included: impressions, fallback share,
    mean slot, article count and a sample article."""
    o = offers.filter(F.col("experiment_id") == experiment).select("cpn_nbr").distinct()
    use = base.filter(F.col("cpn_nbr").isNotNull()).groupBy("cpn_nbr").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(F.when(F.col("pool_type") == "backfill", 1.0).otherwise(0.0)).alias("fallback_share"),
        F.avg("slot_nbr").alias("mean_slot"),
    )
    arts = catalog.filter(F.col("article_nbr").isNotNull()).groupBy("cpn_nbr").agg(
        F.count_distinct("article_nbr").alias("articles"), F.min("article_nbr").alias("sample_article")
    )
    out = o.join(use, "cpn_nbr", "left").join(arts, "cpn_nbr", "left")
    return out.select(
        "cpn_nbr",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        "fallback_share",
        "mean_slot",
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        "sample_article",
    )


def cohort_overlap(assignments: DataFrame, current: int, previous: int) -> DataFrame:
    """Retained, dropped and new members against the previous wave, and
    members touched by at least two experiments up to the current one."""
    a = assignments.select("member", "experiment_id").distinct().filter(F.col("experiment_id") <= current)
    per = a.groupBy("member").agg(
        F.max(F.when(F.col("experiment_id") == current, 1).otherwise(0)).alias("_c"),
        F.max(F.when(F.col("experiment_id") == previous, 1).otherwise(0)).alias("_p"),
        F.count(F.lit(1)).alias("_n"),
    )
    return per.agg(
        F.sum("_c").cast("bigint").alias("current_members"),
        F.sum("_p").cast("bigint").alias("previous_members"),
        F.count_if((F.col("_c") == 1) & (F.col("_p") == 1)).alias("retained"),
        F.count_if((F.col("_c") == 0) & (F.col("_p") == 1)).alias("dropped"),
        F.count_if((F.col("_c") == 1) & (F.col("_p") == 0)).alias("added"),
        F.count_if(F.col("_n") >= 2).alias("touches"),
    )


def check_assignment(base: DataFrame, offers: DataFrame, experiment: int) -> DataFrame:
    """Violation counts: several cells per member, repeated offers, unequal
    slot counts within a cell, offers outside the experiment's catalog."""
    one_cell = base.groupBy("member").agg(F.count_distinct("cell_id").alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("v"))
    rep = base.filter(F.col("cpn_nbr").isNotNull()).groupBy("member", "cpn_nbr").agg(F.count_distinct("slot_nbr").alias("_n"))
    rep = rep.agg(F.count_if(F.col("_n") > 1).alias("v"))
    slots = base.groupBy("cell_id", "member").agg(F.count_distinct("slot_nbr").alias("_n"))
    slots = slots.groupBy("cell_id").agg(F.count_distinct("_n").alias("_k")).agg(F.count_if(F.col("_k") > 1).alias("v"))
    known = offers.filter(F.col("experiment_id") == experiment).select("cpn_nbr").distinct()
    unknown = base.filter(F.col("cpn_nbr").isNotNull()).join(F.broadcast(known), "cpn_nbr", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    parts = [("one_cell", one_cell), ("repeated_offer", rep), ("slot_count", slots), ("unknown_offer", unknown)]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("observed"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.when(F.col("observed") == 0, 1).otherwise(0))


def control_cell(base: DataFrame) -> DataFrame:
    """The lowest cell whose rows carry no offer (one row: _control)."""
    cells = base.groupBy("cell_id").agg(F.count(F.col("cpn_nbr")).alias("_offers"))
    return cells.filter(F.col("_offers") == 0).agg(F.min("cell_id").alias("_control"))


def check_balance(base: DataFrame, prior: DataFrame, tol: float = 0.05) -> DataFrame:
    """Each treated cell's mean prior spend against the control cell's."""
    mem = base.select("cell_id", "member").distinct().join(prior, "member", "left").fillna({"spend": 0.0})
    means = mem.groupBy("cell_id").agg(F.avg("spend").alias("mean_spend"))
    ctrl = control_cell(base)
    cm = means.join(F.broadcast(ctrl), means["cell_id"] == ctrl["_control"]).select(F.col("mean_spend").alias("control_mean"))
    out = means.join(F.broadcast(ctrl), means["cell_id"] != ctrl["_control"]).crossJoin(F.broadcast(cm))
    ratio = F.try_divide(F.col("mean_spend"), F.col("control_mean"))
    return out.select(
        "cell_id", "mean_spend", "control_mean", ratio.alias("ratio"), F.when(F.abs(ratio - 1) <= tol, 1).otherwise(0).alias("passed")
    )


def pct_name(q: float) -> str:
    """Column name of a percentile, e.g. 0.05 -> p_0_05."""
    return "p_" + f"{q:g}".replace(".", "_")


def exact_group_percentiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Exact percentiles with linear interpolation per group, computed from
    global positions in (group, value) order; no group is gathered into one
    task.  Returns the group and one column per percentile (``pct_name``)."""
    v = df.select(group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = global_position(v.withColumn("_tb", F.monotonically_increasing_id()), [F.col(group), F.col("_v"), F.col("_tb")], "_pos")
    bounds = ranked.groupBy(group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    out = bounds
    for i, q in enumerate(qs):
        h = (F.col("_n") - 1) * q
        out = out.withColumn(f"_lo{i}", F.col("_start") + F.floor(h)).withColumn(f"_hi{i}", F.col("_start") + F.ceil(h)).withColumn(f"_f{i}", h - F.floor(h))
    needed = out.select(group, F.explode(F.array(*[F.col(f"_{b}{i}") for i in range(len(qs)) for b in ("lo", "hi")])).alias("_pos")).distinct()
    vals = ranked.join(needed, [group, "_pos"]).select(group, "_pos", "_v")
    res = out
    for i, q in enumerate(qs):
        lo = vals.select(group, F.col("_pos").alias(f"_lo{i}"), F.col("_v").alias(f"_vlo{i}"))
        hi = vals.select(group, F.col("_pos").alias(f"_hi{i}"), F.col("_v").alias(f"_vhi{i}"))
        res = res.join(lo, [group, f"_lo{i}"], "left").join(hi, [group, f"_hi{i}"], "left")
        res = res.withColumn(pct_name(q), F.col(f"_vlo{i}") + (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")) * F.col(f"_f{i}"))
    return res.select(group, *[pct_name(q) for q in qs])


def grouped_summary(df: DataFrame, measures: Sequence[str], key: str = "cell_id", member: str = "member", qs=(0.01, 0.99)) -> DataFrame:
    """Per group and measure: members, nulls, mean and exact percentiles."""
    out = None
    for m in measures:
        basic = df.groupBy(key).agg(
            F.count_distinct(member).alias("members"), F.count_if(F.col(m).isNull()).alias("nulls"), F.avg(m).alias("mean")
        )
        pct = exact_group_percentiles(df, key, m, qs)
        row = basic.join(pct, key, "left").select(
            key, F.lit(m).alias("measure"), "members", "nulls", "mean", *[F.col(pct_name(q)).alias(f"p{int(round(q * 100)):02d}") for q in qs]
        )
        out = row if out is None else out.unionByName(row)
    return out


def grouped_shares(df: DataFrame, flags: Sequence[str], key: str = "cell_id") -> DataFrame:
    """Share of members meeting each 0/1 flag, per group (long form)."""
    wide = df.groupBy(key).agg(*[F.avg(F.coalesce(F.col(f), F.lit(0))).alias(f) for f in flags])
    return wide.unpivot(key, list(flags), "flag", "share")


def crosstab_shares(df: DataFrame, key: str, categorical: str, values: Sequence) -> DataFrame:
    """Row-normalised cross-tab of a categorical per group."""
    counts = df.groupBy(key).pivot(categorical, list(values)).agg(F.count(F.lit(1))).fillna(0)
    total = sum(F.col(str(v)) for v in values)
    return counts.select(key, *[(F.col(str(v)) / total).alias(f"share_{v}") for v in values])


def example_members(base: DataFrame, seed: int = 42) -> DataFrame:
    """One repeatable example member per cell, preferring members without a
    fallback offer."""
    per = base.groupBy("cell_id", "member").agg(F.max(F.when(F.col("pool_type") == "backfill", 1).otherwise(0)).alias("has_fallback"))
    pick = first_per_group(per, "cell_id", [F.col("has_fallback").asc(), seeded_hex(F.col("member"), seed).asc()])
    return pick.select("cell_id", "member", F.col("has_fallback").cast("int"))


def value_at_share(df: DataFrame, value: str, percent: int, key: str) -> DataFrame:
    """One row ``_cap``: the smallest value that ``percent`` % of the non-null ones don't exceed."""
    known = df.filter(F.col(value).isNotNull()).select(key, value)
    placed = global_position(known, [F.col(value), F.col(key)], "_at")
    place = known.agg(F.ceil(F.count(F.lit(1)) * percent / F.lit(100)).alias("_place"))
    return placed.join(F.broadcast(place), F.col("_at") == F.col("_place") - 1).agg(F.max(value).alias("_cap"))


def audit_base(base: DataFrame, offers: DataFrame, affinity: DataFrame, candidates: DataFrame, activity: DataFrame, percent: int = 99) -> DataFrame:
    """Every assigned slot with its offer, fallback flag, the offer's ranks
    for the member, and the member's yearly activity.

    An offer ranks by adjusted trips among all that the member has bought, and
    by score among all candidates with a score.  ``activity`` (member,
    trips_52, spend_52) is limited to the value that ``percent`` % of the
    experiment's members don't exceed.  Rows are neither lost nor multiplied;
    what is missing is null.
    """
    o = offers.groupBy("cpn_nbr").agg(F.min("cpn_type").alias("cpn_type"), F.min("cpn_desc").alias("cpn_desc"))
    members = base.select("member").distinct()

    def place(order: str) -> Column:
        return F.row_number().over(Window.partitionBy("member").orderBy(F.col(order).desc(), F.col("cpn_nbr"))).cast("int")

    bought = affinity.withColumnRenamed(SID, "member").join(members, "member", "left_semi")
    bought = bought.select("member", "cpn_nbr", "trips", "adjusted_trips", place("adjusted_trips").alias("trips_rank"))
    scored = candidates.withColumnRenamed(SID, "member").filter(F.col("score").isNotNull()).join(members, "member", "left_semi")
    scored = scored.select("member", "cpn_nbr", "score", place("score").alias("score_rank"))
    active = materialize(members.join(activity.withColumnRenamed(SID, "member"), "member"))
    for measure in ("trips_52", "spend_52"):
        cap = value_at_share(active, measure, percent, "member")
        limited = F.when(F.col(measure).isNotNull(), F.least(F.col(measure), F.col("_cap")))
        active = active.crossJoin(F.broadcast(cap)).withColumn(measure, limited).drop("_cap")
    out = base.join(o, "cpn_nbr", "left").join(bought, ["member", "cpn_nbr"], "left").join(scored, ["member", "cpn_nbr"], "left")
    out = materialize(
        out.join(active, "member", "left").select(
            "member",
            "slot_nbr",
            "cell_id",
            "cpn_nbr",
            "mail_flag",
            "cpn_type",
            "cpn_desc",
            F.when(F.col("pool_type") == "backfill", 1).otherwise(0).alias("is_fallback"),
            "trips",
            "adjusted_trips",
            "trips_rank",
            "score",
            "score_rank",
            "trips_52",
            "spend_52",
        )
    )
    rows, wanted = out.count(), base.count()
    if rows != wanted:
        raise ValueError(f"the audit base has {rows} rows for {wanted} assigned slots")
    return out


def check_sensitive(base: DataFrame, catalog: DataFrame, exclusions: DataFrame, bought: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Fallback rows whose offer has a sensitive category the member never
    bought, unless another non-excluded category of the offer scores >= 0.

    ``exclusions``: ah5_cd, excluded, exclusion_type; ``bought``: member,
    ah5_cd; ``scores``: member, ah5_cd, score."""
    fb = base.filter((F.col("pool_type") == "backfill") & F.col("cpn_nbr").isNotNull()).select("member", "cpn_nbr", "slot_nbr")
    cats = catalog.select("cpn_nbr", "ah5_cd").filter(F.col("ah5_cd").isNotNull()).distinct()
    cats = cats.join(F.broadcast(exclusions.select("ah5_cd", "excluded", "exclusion_type")), "ah5_cd", "left")
    rows = fb.join(F.broadcast(cats), "cpn_nbr")
    rows = rows.join(bought.select("member", "ah5_cd", F.lit(1).alias("_bought")).distinct(), ["member", "ah5_cd"], "left")
    if scores is not None:
        rows = rows.join(scores.select("member", "ah5_cd", "score"), ["member", "ah5_cd"], "left")
    else:
        rows = rows.withColumn("score", F.lit(None).cast("double"))
    sensitive_unbought = (F.col("exclusion_type") == "SENSITIVE") & (F.col("excluded") == 1) & F.col("_bought").isNull()
    rescue = (F.coalesce(F.col("excluded"), F.lit(0)) == 0) & (F.col("score") >= 0)
    per = rows.groupBy("member", "cpn_nbr", "slot_nbr").agg(
        F.max(F.when(sensitive_unbought, 1).otherwise(0)).alias("sensitive"), F.max(F.when(rescue, 1).otherwise(0)).alias("rescued")
    )
    return per.withColumn("flagged", F.when((F.col("sensitive") == 1) & (F.col("rescued") == 0), 1).otherwise(0))


def population_funnel(members: DataFrame, base: DataFrame, as_of) -> DataFrame:
    """Profile of a campaign's members by stage.

    Considered are all assigned and all active members; those without a cell
    were excluded.  Assigned members are in the control cell (without
    offers), mailed, or held out.  An assigned member counts even if the
    membership has lapsed since.
    """
    per = base.groupBy("member").agg(F.max("mail_flag").alias("_mail"), F.count("cpn_nbr").alias("_offers"))
    m = members.select(F.col(SID).alias("member"), "mbrshp_exp_dt", "member_age", "household_income", norm_flag("rwds_mbr_ind").alias("rewards"))
    m = per.join(m, "member", "full").filter(F.col("_mail").isNotNull() | (F.col("mbrshp_exp_dt") >= F.to_date(F.lit(str(as_of)))))
    stage = (
        F.when(F.col("_mail").isNull(), "excluded").when(F.col("_offers") == 0, "control").when(F.col("_mail") == 1, "mailed").otherwise("holdout")
    )
    m = m.withColumn("stage", stage)
    assigned = m.filter(F.col("_mail").isNotNull()).withColumn("stage", F.lit("assigned"))
    considered = m.withColumn("stage", F.lit("considered"))
    u = m.unionByName(assigned).unionByName(considered)
    return u.groupBy("stage").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("member_age").alias("mean_age"),
        F.avg("household_income").alias("mean_income"),
        F.avg("rewards").alias("rewards_share"),
    )
