"""Experiment, layout, delivery and audit jobs for one campaign."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.functions.joins import attach_source
from offerloom.functions.ranking import materialize
from offerloom.functions.text import norm_flag
from offerloom.operators import audit as A
from offerloom.operators import experiments as E
from offerloom.operators import features as MF
from offerloom.operators import layout as L
from offerloom.operators import recommend as R
from offerloom.operators import strategies as S
from offerloom.operators.offers import broadcast_to_all
from offerloom.plans.context import EXPERIMENT, SEED, Context, scratch_path
from offerloom.plans.offers import OfferInputs
from offerloom.sources import feeds

SID = "mbrshp_sid"


def member_keys(c: Context) -> DataFrame:
    """Spine members at the last week with trailing-year spend and trips,
    days since the last trip and tenure (nulls as 0)."""
    rt = c.at_week(MF.rolling_totals(c.spine_weekly)).select(SID, "spend_52", "trips_52")
    rec = c.at_week(
        MF.recency_features(c.spine, c.facts, c.t.basket_lines, c.t.baskets, c.t.email_events, c.t.coupon_clips, c.t.members, c.first_week)
    ).select(SID, "days_since_trip")
    life = MF.membership_lifecycle(c.at_week(c.spine), c.t.member_history, c.t.members).select(SID, "tenure", "tenure_group")
    return rt.join(rec, SID, "left").join(life, SID, "left").fillna({"days_since_trip": 0, "tenure": 0})


def balance_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stratum and sampling value per member for balanced samples."""
    return E.balance_keys(member_keys(Context(spark, folder)))


def serpentine_sample(spark: SparkSession, folder: str, share: float = 0.2) -> DataFrame:
    """Serpentine deal into 100 groups and a share of whole groups."""
    keys = E.balance_keys(member_keys(Context(spark, folder)))
    return E.serpentine_sample(keys, share, 100, SEED)


def hash_sample(spark: SparkSession, folder: str, size: float = 0.1) -> DataFrame:
    """Repeatable sample of a share (or count) of members."""
    return E.hash_sample(Context(spark, folder).t.members, size, SID, SEED)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable 90/10 test and control labels."""
    return E.random_split(Context(spark, folder).t.members, {"test": 0.9, "control": 0.1}, SID, SEED)


def cap_impute_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Household income capped, imputed and cut into five buckets."""
    return E.cap_impute_bucket(Context(spark, folder).t.members, "household_income", 5, 0.99)


def spend_tier_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Expected four-week spend and its tier per member."""
    return E.spend_tier_offers(member_keys(Context(spark, folder)))


def trip_share(c: Context) -> DataFrame:
    """Share of the 52 weeks to the last week with an in-store trip."""
    sw = c.spine_weekly.withColumn("_wk", F.when(F.col("trips") > 0, 1).otherwise(0))
    r = sw.select(SID, "week_end", (F.sum("_wk").over(MF.trailing(52)) / 52.0).alias("score"))
    return c.at_week(r).select(SID, "score")


def mailing_list(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Scored, deduplicated mailing list without the global control group."""
    c = Context(spark, folder)
    pa = c.t.past_assignments
    req = pa.filter((F.col("experiment_id") == experiment) & (F.col("mail_flag") == 1)).select(F.col("member").alias(SID))
    return E.mailing_list(req, trip_share(c), c.t.members, 0.05, SEED)


def roi_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Expected extra sales and margin of basket offers per member."""
    c = OfferInputs(spark, folder)
    m = c.spine_members_at().select(SID, "trips_52", "p")
    offers = c.experiment_offers("basket").filter(F.col("cpn_dollar_threshold").isNotNull()).dropDuplicates(["cpn_nbr"])
    pairs = broadcast_to_all(m, offers.select("cpn_nbr", "cpn_dollar_threshold", "cpn_dollar_off"))
    return E.roi_filter(pairs).select(SID, "cpn_nbr", "extra_sales", "margin", "keep")


def segment_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Segment flags and membership at the last week."""
    c = Context(spark, folder)
    t = c.t
    life = MF.membership_lifecycle(c.at_week(c.spine), t.member_history, t.members).select(SID, "tenure_group")
    flags = MF.member_flags(t.members, t.baskets).select(SID, F.col("trial").alias("_trial"))
    ch = MF.on_spine(c.spine, MF.channel_activity(c.facts).select(SID, "week_end", "fuel_trips"), ("fuel_trips",))
    fuel = c.at_week(ch.select(SID, "week_end", F.sum("fuel_trips").over(MF.trailing(52)).alias("_fuel52"))).select(SID, "_fuel52")
    rt = c.at_week(MF.rolling_totals(c.spine_weekly)).select(SID, "spend_52", "trips_52")
    base = c.at_week(c.spine).select(SID).join(life, SID, "left").join(flags, SID, "left").join(fuel, SID, "left").join(rt, SID, "left")
    g = F.col("tenure_group")
    preds = {
        "expired": g == "expired",
        "is_new": g == "new",
        "tenured": g == "tenured",
        "trial": F.col("_trial") == 1,
        "fuel": F.col("_fuel52") > 0,
        "basket_ok": F.try_divide(F.col("spend_52"), F.col("trips_52")) >= 50,
    }
    out = E.segment_membership(base, preds, ["tenured", "fuel", "basket_ok"], negate=["trial"])
    return out.select(SID, "expired", "is_new", "tenured", "trial", "fuel", "basket_ok", "in_segment")


def longitudinal_cohort(spark: SparkSession, folder: str, test_id: int = 701) -> DataFrame:
    """Returning and new members for the next wave of a repeated test."""
    c = Context(spark, folder)
    return E.longitudinal_cohort(c.t.past_assignments, c.t.members, test_id, c.as_of)


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of basket totals per store
    (mergeable quantile sketches: partial aggregation, no skew)."""
    from offerloom.operators.conform import distinct_baskets

    b = distinct_baskets(Context(spark, folder).t.baskets).filter(F.col("tot_sales_amt").isNotNull())
    q = F.percentile_approx("tot_sales_amt", [0.25, 0.5, 0.75, 0.99], 10000)
    g = b.groupBy("site_nbr").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
    return g.select("site_nbr", "baskets", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def design_cells(experiment: int = 9009) -> list[E.Cell]:
    """A three-arm design: a 10% control of everyone, then two test cells
    splitting the tenured segment, and a catch-all test cell."""
    base = experiment * 10
    return [
        E.Cell(base + 1, "_all", 0.1),
        E.Cell(base + 2, "tenured", 0.5),
        E.Cell(base + 3, "_all", None),
    ]


def assign_cells(spark: SparkSession, folder: str, experiment: int = 9009, test_id: int = 701) -> DataFrame:
    """Assign active members to the cells of a new wave: returning members of
    the repeated test keep their cell position, then each cell takes a
    balanced sample of its segment's unassigned members."""
    c = Context(spark, folder)
    keys_in = member_keys(c)
    keys = E.balance_keys(keys_in)
    members = keys_in.select(SID, F.lit(1).alias("_all"), F.when(F.col("tenure_group") == "tenured", 1).otherwise(0).alias("tenured"))
    cells = design_cells(experiment)
    pa = c.t.past_assignments.filter(F.col("longitudinal_id") == test_id)
    last = pa.groupBy("member").agg(F.max_by("cell_id", "experiment_id").alias("_cell"), F.max("experiment_id").alias("_exp"))
    lowest = pa.groupBy("experiment_id").agg(F.min("cell_id").alias("_low"))
    ret = last.join(F.broadcast(lowest), last["_exp"] == lowest["experiment_id"]).select(
        F.col("member").alias(SID), (F.lit(experiment * 10 + 1) + F.least(F.col("_cell") - F.col("_low"), F.lit(2))).alias("cell_id")
    )
    return E.assign_cells(members, cells, returning=ret, keys=keys, seed=SEED)


def circulation_selection(spark: SparkSession, folder: str, experiment: int = EXPERIMENT, budget_share: float = 0.6) -> DataFrame:
    """Mail flags under a piece budget of ``budget_share`` of the assigned
    members, with holdouts and a forced-out control cell."""
    c = Context(spark, folder)
    pa = c.t.past_assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)
    assigned = pa.groupBy(F.col("member").alias(SID)).agg(F.min("cell_id").alias("cell_id"))
    scores = trip_share(c)
    d = E.with_groups(assigned.join(scores, SID, "left").fillna({"score": 0.0}), [F.col("score").desc(), F.col(SID)], 10, "decile")
    m = c.t.members.select(SID, "mbrshp_enrl_dt", "hh_sid").dropDuplicates([SID])
    hh = c.t.members.groupBy("hh_sid").agg(F.count(F.lit(1)).alias("_cards"))
    d = d.join(m, SID, "left").join(hh, "hh_sid", "left")
    inhome = pa.agg(F.min("inhome_date").alias("_in"))
    d = d.crossJoin(F.broadcast(inhome))
    d = d.withColumn("is_new", F.when(F.datediff("_in", "mbrshp_enrl_dt") < 365, 1).otherwise(0))
    d = d.withColumn("pieces", F.when(F.col("_cards") >= 2, 2).otherwise(1))
    ctrl = A.control_cell(pa).first()
    total = d.agg(F.sum("pieces").alias("p")).first()["p"] or 0
    plan = E.CirculationPlan(budget=float(total) * budget_share, forced_out=[ctrl["_control"]] if ctrl and ctrl["_control"] is not None else [])
    return E.select_circulation(d, plan)


# ---------------------------------------------------------------- layout and delivery


def mail_file(spark: SparkSession, folder: str, experiment: int = EXPERIMENT, out: str | None = None) -> DataFrame:
    """Write the mail file (one delimited file) and the long email and app
    feeds; returns the mail file rows."""
    c = Context(spark, folder)
    mf = L.mail_file(c.t.past_assignments, c.t.members, experiment)
    out = out or scratch_path(spark, "mail_file")
    feeds.write_table(mf, f"{out}/mail_file", formats=("csv",), single_file=True, mode="overwrite")
    feeds.write_table(L.long_feed(mf, channel="email"), f"{out}/email_feed", mode="overwrite")
    feeds.write_table(L.long_feed(mf, channel="app"), f"{out}/app_feed", mode="overwrite")
    return mf


def measurement_tables(spark: SparkSession, folder: str, experiment: int = EXPERIMENT, out: str | None = None) -> DataFrame:
    """Write the populations of a campaign whose last cell is mailed whatever
    the budget, what other layouts would have offered its members, and
    synthetic sub-cells; returns the sub-cell table."""
    c = Context(spark, folder)
    scores = trip_share(c)
    pa = c.t.past_assignments
    members = pa.filter(F.col("experiment_id") == experiment).select(F.col("member").alias(SID)).distinct()
    deciles = E.with_groups(members.join(scores, SID, "left").fillna({"score": 0.0}), [F.col("score").desc(), F.col(SID)], 10, "decile")
    cells = pa.filter(F.col("experiment_id") == experiment).select(F.col("member").alias(SID), "cell_id").distinct()
    layouts = materialize(fitted_layouts(OfferInputs(spark, folder, experiment=experiment), cells))
    last_cell = cells.agg(F.max("cell_id")).first()[0]
    forced = [] if last_cell is None else [last_cell]
    tables = L.measurement_tables(pa, c.t.members, layouts, experiment, forced_cells=forced, deciles=deciles)
    out = out or scratch_path(spark, "measurement")
    for name, df in tables.items():
        feeds.write_table(df, f"{out}/{name}", partition_by="cell_id" if "cell_id" in df.columns else None, mode="overwrite")
    return spark.read.parquet(f"{out}/sub_cells")


def fit_layout(spark: SparkSession, folder: str, experiment: int = EXPERIMENT, priority: str = "high") -> DataFrame:
    """Fit a three-group layout for every active member: two article slots
    (per-member random order, fallback: one shared random order), one basket
    slot (highest threshold) and one universal slot."""
    c = OfferInputs(spark, folder, experiment=experiment)
    members = c.t.members.filter(F.col("mbrshp_exp_dt") >= F.to_date(F.lit(c.as_of))).select(SID)
    arts = c.experiment_offers("article", kept_only=True)
    baskets = c.experiment_offers("basket", kept_only=True)
    groups = [L.SlotGroup("article", 2), L.SlotGroup("basket", 1), L.SlotGroup("universal", 1, universal=True)]
    picks = [
        S.random_per_member(members, arts, 2, SEED).withColumn("group", F.lit("article")).withColumn("pool", F.lit("primary")),
        S.random_offer_order(members, arts, 4, SEED + 1).withColumn("group", F.lit("article")).withColumn("pool", F.lit("fallback")),
        S.highest_threshold(members, baskets, 1).withColumn("group", F.lit("basket")).withColumn("pool", F.lit("primary")),
        S.random_offer_order(members, arts, 1, SEED + 2).withColumn("group", F.lit("universal")).withColumn("pool", F.lit("primary")),
    ]
    ranked = picks[0]
    for p in picks[1:]:
        ranked = ranked.unionByName(p)
    return L.fit_layout(ranked, groups, priority)


def content_by_rules(spark: SparkSession, folder: str, campaign_month: int = 8) -> DataFrame:
    """One content message per active member: anniversary month first, then a
    rewards-upgrade message for paying non-rewards members, then thanks for a
    renewal within the last quarter, else the default; a code of "None" gives
    no row."""
    c = Context(spark, folder)
    m = c.t.members.filter(F.col("mbrshp_exp_dt") >= F.to_date(F.lit(c.as_of)))
    hist = c.t.member_history.groupBy(SID).agg(F.max("mbrshp_rnwl_dt").alias("_last_renewal"))
    m = m.join(hist, SID, "left")
    rules = [
        (F.month("mbrshp_enrl_dt") == campaign_month, "ANNIVERSARY"),
        ((norm_flag("rwds_mbr_ind") == 0) & (F.col("mbrshp_fee_inc") > 0), "REWARDS_UPGRADE"),
        (F.col("mbrshp_type_id") == 9, "None"),
        (F.datediff(F.to_date(F.lit(c.as_of)), "_last_renewal").between(0, 91), "RENEWAL_THANKS"),
    ]
    return S.rank_by_rules(m, rules, "GENERAL")


def swap_equivalents(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Swap offers for their lapsed-category twins on eligible members."""
    from offerloom.operators.offers import lapsed_eligibility

    c = OfferInputs(spark, folder)
    assigned = c.t.past_assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)
    eligible = materialize(lapsed_eligibility(c.t.offers, c.catalog, c.t.members, c.lapsed_purchases, c.as_of))
    quotas = c.offers.filter(F.col("closure_window").isNotNull()).select("cpn_nbr", "equivalent_cpn_nbr", "closure_priority", "max_distribution").dropDuplicates(["cpn_nbr"])
    return L.swap_equivalents(assigned, eligible, quotas)


def lapsed_quota_fill(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Fill lapsed-category offers to their minimum and maximum distribution."""
    from offerloom.operators.offers import lapsed_eligibility

    c = OfferInputs(spark, folder)
    assigned = c.t.past_assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)
    eligible = materialize(lapsed_eligibility(c.t.offers, c.catalog, c.t.members, c.lapsed_purchases, c.as_of))
    quotas = c.offers.filter(F.col("closure_window").isNotNull()).select("cpn_nbr", "closure_priority", "min_distribution", "max_distribution").dropDuplicates(["cpn_nbr"])
    arts = c.offers.filter(F.col("cpn_type") == "article").select("cpn_nbr")
    return L.fill_quotas(assigned, eligible, quotas, arts)


def attach_member_source(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Assigned slots with their member's census tract and lifestyle group."""
    t = Context(spark, folder).t
    assigned = t.past_assignments.filter(F.col("experiment_id") == experiment).dropDuplicates().select("member", "slot_nbr", "cpn_nbr")
    tracts = t.member_tracts.select(SID, "tract_cd", "cluster", "update_dt")
    return attach_source(assigned, tracts, {"member": SID}, ["tract_cd", "cluster", "update_dt"], {"cluster": 0})


def quota_offer_plan(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Distribute the quota offers planned for an experiment to lapsed members
    so that nobody gets two offers of one category.

    Returns the changed slots with the stage that changed them.
    """
    from offerloom.operators.offers import lapsed_eligibility

    c = OfferInputs(spark, folder)
    assigned = c.t.past_assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)
    codes = F.array_remove(F.array_distinct(F.transform(F.split("ah5_list", ","), F.trim)), "")
    plan = c.t.quota_offers.filter(F.col("experiment_id") == experiment).dropDuplicates(["cpn_nbr"]).withColumn("categories", codes)
    listed = plan.select("cpn_nbr", F.explode("categories").alias("ah5_cd"))
    eligible = lapsed_eligibility(plan, listed, c.t.members, c.purchases_of(listed), c.as_of)
    arts = c.offers.filter(F.col("cpn_type") == "article").select("cpn_nbr")
    filled = L.fill_quotas(assigned, eligible, plan, arts, distinct_categories=True)
    return filled.filter(F.col("method").isNotNull()).select("member", "cell_id", "slot_nbr", "cpn_nbr", "original_cpn_nbr", "pool_type", "method")


def ranked_picks(c: OfferInputs, members: DataFrame) -> dict[str, DataFrame]:
    """Ranked offers of the campaign for each way to fill a slot.

    Only kept offers take part.  A member's score for an offer is that of the
    recommender for the best of its categories.
    """
    from offerloom.operators.offers import offer_candidates
    from offerloom.plans.models import ModelInputs

    c.with_shared_lines()
    m = ModelInputs(c.spark, c.t.folder)
    m.mlines = c.mlines
    matrix = m.matrix(c.as_of).withColumn("value", F.col("trips").cast("double"))
    model, users, items = R.train_als(matrix, "value", seed=SEED)
    offered = c.catalog.join(c.experiment_offers(kept_only=True).select("cpn_nbr"), "cpn_nbr", "left_semi")
    scores = R.score_all_pairs(model, users, items).join(offered.select("ah5_cd").distinct(), "ah5_cd", "left_semi")
    category = c.catalog.groupBy("cpn_nbr").agg(F.min("ah5_cd").alias("category"))
    cand = offer_candidates(members, c.t.offers, c.kept, c.catalog, scores, c.affinity, c.usage, c.experiment)
    cand = materialize(cand.join(category, "cpn_nbr", "left"))
    articles, categories = (cand.filter(F.col("cpn_type") == kind) for kind in ("article", "category"))
    baskets = c.experiment_offers("basket", kept_only=True)
    return {
        "bought": S.rank_by_column(articles.filter(F.col("trips") > 0), 12, "adjusted_trips", seed=SEED),
        "scored": S.rank_by_score(articles, k=12, within=None, seed=SEED),
        "category": S.rank_by_score(categories, k=12, within=None, seed=SEED),
        "popular": S.rank_by_popularity(articles, members, 12),
        "tier": S.rank_basket_tier(c.avg_basket(), baskets.filter(F.col("cpn_dollar_threshold").isNotNull())).select(SID, F.lit(1).alias("rank"), "cpn_nbr"),
        "top_tier": S.highest_threshold(members, baskets, 2),
    }


SLOTS = 8
#: For each layout its slot groups: name, slots, ranking of the first picks and of the fallback.
LAYOUTS = {
    "L_BOUGHT": (("article", 4, "bought", "popular"), ("basket", 1, "tier", "top_tier"), ("category", 2, "category", "popular")),
    "L_SCORED": (("category", 3, "category", "popular"), ("article", 3, "scored", "popular"), ("basket", 1, "tier", "top_tier")),
}
#: The layout of control members, who get no offers.
CONTROL_LAYOUT = "L_CONTROL"


def own_layouts(cells: DataFrame) -> DataFrame:
    """Layout (``own``) of each cell: none for the first, which is the control, then all layouts in turn."""
    place = F.row_number().over(Window.orderBy("cell_id")) - 1  # one row a cell
    turn = F.get(F.array(*map(F.lit, LAYOUTS)), (place - 1) % len(LAYOUTS))
    return cells.select("cell_id").distinct().select("cell_id", F.when(place == 0, CONTROL_LAYOUT).otherwise(turn).alias("own"))


def fitted_layouts(c: OfferInputs, cells: DataFrame) -> DataFrame:
    """The slots of every layout for all members of ``cells`` (member, cell).

    Slots that a layout's own rankings leave open are filled from all kept
    offers in one repeatable order; what is still open is an empty slot.
    ``chosen`` is 1 for the slots of the member's own layout and 0 for what
    another layout would have given them.
    """
    cells = materialize(cells.select(SID, "cell_id"))
    picks = ranked_picks(c, cells.select(SID))
    picks["any"] = S.random_offer_order(cells.select(SID), c.experiment_offers(kept_only=True), 4 * SLOTS, SEED)
    fitted = None
    for construct, groups in LAYOUTS.items():
        sources = [(name, pool, source) for name, _, first, fallback in groups for pool, source in (("primary", first), ("fallback", fallback))]
        ranked = None
        for name, pool, source in [*sources, ("rest", "fallback", "any")]:
            part = picks[source].select(SID, "rank", "cpn_nbr", F.lit(name).alias("group"), F.lit(pool).alias("pool"))
            ranked = part if ranked is None else ranked.unionByName(part)
        slots = L.fit_layout(ranked, [*(L.SlotGroup(name, size) for name, size, _, _ in groups), L.SlotGroup("rest", SLOTS)])
        slots = slots.withColumn("construct", F.lit(construct))
        fitted = slots if fitted is None else fitted.unionByName(slots)
    names = [*LAYOUTS, CONTROL_LAYOUT]
    places = cells.join(F.broadcast(own_layouts(cells)), "cell_id").select("*", F.explode(F.array(*map(F.lit, names))).alias("construct"))
    places = places.filter((F.col("construct") != CONTROL_LAYOUT) | (F.col("own") == CONTROL_LAYOUT))
    places = places.select("*", F.explode(F.sequence(F.lit(1), F.lit(SLOTS))).alias("slot"))
    return places.join(fitted, [SID, "construct", "slot"], "left").select(
        F.col(SID).alias("member"),
        "cell_id",
        F.col("slot").cast("bigint").alias("slot_nbr"),
        "construct",
        "cpn_nbr",
        F.when(F.col("is_fallback") == 1, "backfill").when(F.col("is_fallback") == 0, "frontfill").alias("pool_type"),
        F.when(F.col("construct") == F.col("own"), 1).otherwise(0).alias("chosen"),
    )


def campaign_assignment(spark: SparkSession, folder: str, experiment: int = 9009) -> DataFrame:
    """End to end: assign active members to cells and fill the slots of every
    layout for every member from ranked offers, with fallbacks.

    The test cells have different layouts; control members have one without
    offers.  ``chosen`` tells a member's own slots from those that another
    layout would have given them.
    """
    fitted = fitted_layouts(OfferInputs(spark, folder), assign_cells(spark, folder, experiment))
    return fitted.select("member", F.lit(experiment).cast("bigint").alias("experiment_id"), *[c for c in fitted.columns if c != "member"])


def campaign_delivery(spark: SparkSession, folder: str, placeholder: str | None = None, out: str | None = None) -> DataFrame:
    """Write what each mailed member of a new campaign gets: offers from the
    highest saving to the lowest, then one message.

    ``placeholder`` is an offer that only keeps a place free (default: the
    first of the experiment); its slot is delivered empty.
    """
    c = OfferInputs(spark, folder)
    mailed = circulation_selection(spark, folder).filter(F.col("mail_flag") == 1).select(SID).distinct()
    slots = campaign_assignment(spark, folder).filter(F.col("chosen") == 1).withColumnRenamed("member", SID).join(mailed, SID, "left_semi")
    if placeholder is None:
        placeholder = c.experiment_offers().agg(F.min("cpn_nbr")).first()[0]
    savings = c.offers.groupBy("cpn_nbr").agg(F.max("cpn_dollar_off").alias("_saving"))
    slots = slots.select(SID, F.col("slot_nbr").cast("int").alias("old_slot"), "cpn_nbr").join(savings, "cpn_nbr", "left").withColumn("slot", F.col("old_slot"))
    printed = L.reorder_slots(slots, sort_by=[F.col("_saving").desc_nulls_last()], blank=[placeholder] if placeholder else [])
    flags = MF.member_flags(c.t.members, c.t.baskets)
    message = F.when(F.col("trial") == 1, "TRIAL").when(F.col("fee_tier") == "premium", "PREMIUM").otherwise("THANKS")
    printed = printed.select(SID, F.col("slot").alias("slot_nbr"), F.lit("offer").alias("kind"), F.col("cpn_nbr").alias("content"), "old_slot")
    delivered = L.append_content_slot(materialize(printed), flags.select(SID, message.alias("content")), SLOTS + 1)
    out = out or scratch_path(spark, "delivery")
    feeds.write_table(delivered, out, mode="overwrite")
    return spark.read.parquet(out)


# ---------------------------------------------------------------- audit


def _base(c: Context, experiment: int) -> DataFrame:
    return A.experiment_base(c.t.past_assignments, experiment)


def compare_groups(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Cell comparison of members, impressions, mail and prior spend."""
    c = Context(spark, folder)
    b = _base(c, experiment)
    return A.compare_groups(b, A.prior_activity(b, c.t.baskets)).select(
        "cell_id", "members", "impressions", "mailed", "mean_spend", "sd_spend", "mean_basket"
    )


def offer_distribution(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Per catalog offer: impressions, fallback share, mean slot and articles."""
    c = OfferInputs(spark, folder, experiment=experiment)
    return A.offer_distribution(_base(c, experiment), c.offers, c.catalog, experiment)


def cohort_overlap(spark: SparkSession, folder: str, current: int = EXPERIMENT, previous: int = EXPERIMENT - 1) -> DataFrame:
    """Retained, dropped and added members against the previous wave."""
    return A.cohort_overlap(Context(spark, folder).t.past_assignments, current, previous)


def check_assignment(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Validity checks of an assigned experiment."""
    c = Context(spark, folder)
    return A.check_assignment(_base(c, experiment), c.t.offers.dropDuplicates(), experiment)


def check_balance(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Treated cells' mean prior spend against the control cell."""
    c = Context(spark, folder)
    b = _base(c, experiment)
    return A.check_balance(b, A.prior_activity(b, c.t.baskets))


def grouped_summary(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Per cell: members, nulls, mean and exact percentiles of age and spend."""
    c = Context(spark, folder)
    b = _base(c, experiment)
    mem = b.select("cell_id", "member").distinct()
    mem = mem.join(c.t.members.select(F.col(SID).alias("member"), F.col("member_age").alias("age")).dropDuplicates(["member"]), "member", "left")
    mem = mem.join(A.prior_activity(b, c.t.baskets).select("member", "spend"), "member", "left").fillna({"spend": 0.0})
    return A.grouped_summary(mem, ["age", "spend"], "cell_id", "member")


def grouped_shares(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Per cell: share of staff, trial, fuel, auto-renewing and rewards members."""
    c = Context(spark, folder)
    t = c.t
    b = _base(c, experiment)
    mem = b.groupBy("cell_id", "member").agg(F.min("inhome_date").alias("inhome_date"))
    flags = MF.member_flags(t.members, t.baskets).select(F.col(SID).alias("member"), "staff", "trial", "auto_renew")
    rw = t.members.select(F.col(SID).alias("member"), norm_flag("rwds_mbr_ind").alias("rewards"))
    fuel_days = c.facts.filter((F.col("fuel") == 1) & F.col(SID).isNotNull()).select(F.col(SID).alias("member"), "purch_dt").distinct()
    fm = mem.join(fuel_days, "member").filter((F.col("purch_dt") >= F.date_sub("inhome_date", 364)) & (F.col("purch_dt") < F.col("inhome_date")))
    fm = fm.select("cell_id", "member").distinct().withColumn("fuel", F.lit(1))
    m = mem.join(flags, "member", "left").join(rw, "member", "left").join(fm, ["cell_id", "member"], "left")
    return A.grouped_shares(m, ["staff", "trial", "fuel", "auto_renew", "rewards"], "cell_id")


def example_members(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """One repeatable example member per cell."""
    return A.example_members(_base(Context(spark, folder), experiment), SEED)


def check_sensitive(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Fallback offers in sensitive categories the member never bought,
    unless another non-excluded category of the offer scores >= 0 (score:
    the member's trips in the category minus one trip)."""
    from offerloom.operators.profiles import category_exclusions

    c = OfferInputs(spark, folder, experiment=experiment)
    b = _base(c, experiment)
    excl = category_exclusions(c.t.category_rules, c.t.item_master)
    bought = c.mlines.filter(F.col("ah5_cd").isNotNull()).select(F.col(SID).alias("member"), "ah5_cd").distinct()
    trips = c.product_trips.filter(F.col("level") == "ah5").select(F.col(SID).alias("member"), F.col("code").alias("ah5_cd"), (F.col("trips") - 1).cast("double").alias("score"))
    return A.check_sensitive(b, c.catalog, excl, bought, trips)


def population_funnel(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Profile of considered, excluded, assigned, mailed and holdout members."""
    c = Context(spark, folder)
    return A.population_funnel(c.t.members, _base(c, experiment), c.as_of)


def campaign_audit(spark: SparkSession, folder: str, experiment: int = EXPERIMENT) -> DataFrame:
    """Audit report in long form: (section, subject, metric, value) rows from
    group comparisons, member profiles by stage and cell, offer distribution,
    balance and validity checks."""

    def keyed(df: DataFrame, what: str) -> DataFrame:
        return df.withColumn("subject", F.concat_ws(" ", "cell_id", what)).drop("cell_id")

    parts = {
        "compare_groups": (compare_groups(spark, folder, experiment), "cell_id"),
        "offer_distribution": (offer_distribution(spark, folder, experiment), "cpn_nbr"),
        "check_balance": (check_balance(spark, folder, experiment), "cell_id"),
        "check_assignment": (check_assignment(spark, folder, experiment), "check"),
        "population_funnel": (population_funnel(spark, folder, experiment), "stage"),
        "grouped_summary": (keyed(grouped_summary(spark, folder, experiment), "measure"), "subject"),
        "grouped_shares": (keyed(grouped_shares(spark, folder, experiment), "flag"), "subject"),
    }
    out = None
    for section, (df, key) in parts.items():
        metrics = [c for c, t in df.dtypes if c != key and t in ("bigint", "int", "double")]
        long = df.select(F.col(key).cast("string").alias("subject"), *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
            "subject", metrics, "metric", "value"
        )
        long = long.select(F.lit(section).alias("section"), "subject", "metric", "value")
        out = long if out is None else out.unionByName(long)
    return out
