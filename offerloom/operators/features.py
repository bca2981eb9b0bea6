"""Member features: one row per member and week.

Plan shape shared by all families:

1. Facts are rolled up to one row per basket (``conform.basket_facts``) and
   then to one row per member and week (map-side partial aggregation, so a
   hot account costs one row per week, not one per basket).
2. The weekly rows are left-joined to the dense member-week spine.  Both
   sides are hash-partitioned on ``mbrshp_sid`` only; that satisfies the join
   on (member, week) and every ``Window.partitionBy(member)`` after it, so a
   family costs one member shuffle.
3. Trailing windows are row frames over the gap-free spine; values that need
   distinct counts over a window carry small per-week arrays.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date, to_date_lit, week_end
from offerloom.functions.joins import spread_by
from offerloom.functions.ranking import first_per_group, top_k
from offerloom.functions.text import norm_flag, upper_trim
from offerloom.operators import conform as C

SID = "mbrshp_sid"


def wm() -> Window:
    """Member window over spine weeks."""
    return Window.partitionBy(SID).orderBy("week_end")

LOOKBACKS = (4, 8, 12, 26, 52)


def trailing(n: int) -> Window:
    """The n spine weeks ending at the current week."""
    return wm().rowsBetween(-(n - 1), 0)


def running() -> Window:
    return wm().rowsBetween(Window.unboundedPreceding, 0)


def by_member(df: DataFrame) -> DataFrame:
    """Dealt by member to all tasks, as member-weeks compress well and often multiply afterwards."""
    return spread_by(df, SID)


def join_weeks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join member-week rows to member-week rows, both dealt by member.

    Such rows compress so well that Spark would take them for a small table
    and gather them all on the driver; the merge hint rules that out."""
    return left.join(right.hint("merge"), [SID, "week_end"], "left")


def on_spine(spine: DataFrame, weekly: DataFrame, zero_fill=()) -> DataFrame:
    """Left-join weekly member rows to the spine; listed columns default to 0."""
    out = join_weeks(by_member(spine), by_member(weekly))
    for c in zero_fill:
        dtype = weekly.schema[c].dataType
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(dtype)))
    return out


def output_weeks(df: DataFrame, start) -> DataFrame:
    """Drop warm-up weeks."""
    return df.filter(F.col("week_end") >= to_date_lit(start))


def _clamp_week(col: Column, first_week) -> Column:
    """Week of an event, with events before the spine folded into its first week."""
    return F.greatest(week_end(col), to_date_lit(first_week))


# ---------------------------------------------------------------- weekly families


def weekly_activity(facts: DataFrame) -> DataFrame:
    """Trips, transactions, shopping days, spend, in-store spend and units per member-week."""
    f = facts.filter(F.col(SID).isNotNull())
    return f.groupBy(SID, "week_end").agg(
        F.sum("instore").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(F.when(F.col("instore") == 1, F.col("purch_dt"))).alias("shop_days"),
        (F.coalesce(F.sum("tot_sales_amt"), F.lit(0.0)) + F.sum("coupon_reduction")).alias("spend"),
        F.sum(F.col("instore_sales") + F.col("instore_coupon_reduction")).alias("instore_spend"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("units_over_50").cast("bigint").alias("units_over_50"),
    )


def channel_activity(facts: DataFrame) -> DataFrame:
    """Fuel and online trips, days and spend per member-week, and fuel-plus-store days."""
    f = facts.filter(F.col(SID).isNotNull())
    daily = f.groupBy(SID, "purch_dt", "week_end").agg(
        F.sum("fuel").alias("fuel_trips"),
        F.max("fuel").alias("fuel_day"),
        F.sum("fuel_sales").alias("fuel_spend"),
        F.sum("online").alias("online_trips"),
        F.sum("online_sales").alias("online_spend"),
        F.max("instore").alias("instore_day"),
        F.max("online").alias("online_day"),
    )
    weekly = daily.groupBy(SID, "week_end").agg(
        F.sum("fuel_trips").cast("bigint").alias("fuel_trips"),
        F.sum("fuel_day").cast("bigint").alias("fuel_days"),
        F.sum("fuel_spend").alias("fuel_spend"),
        F.sum("online_trips").cast("bigint").alias("online_trips"),
        F.sum("online_spend").alias("online_spend"),
        F.sum(F.col("fuel_day") * F.col("instore_day")).cast("bigint").alias("dual_days"),
        F.max("online_day").alias("_online"),
    )
    return weekly.filter((F.col("fuel_trips") > 0) | (F.col("_online") > 0)).drop("_online")


def spine_activity(spine: DataFrame, facts: DataFrame) -> DataFrame:
    """Spine with weekly trips, spend and shopping days (0 without activity)."""
    w = weekly_activity(facts).select(SID, "week_end", "trips", "spend", "shop_days")
    return on_spine(spine, w, ("trips", "spend", "shop_days"))


def rolling_totals(spine_weekly: DataFrame, measures=("trips", "spend"), lookbacks=LOOKBACKS) -> DataFrame:
    """Trailing n-week sums of weekly measures, current week included."""
    cols = [
        F.sum(m).over(trailing(n)).alias(f"{m}_{n}") for m in measures for n in lookbacks
    ]
    return spine_weekly.select(SID, "week_end", *cols)


def block_volatility(spine_weekly: DataFrame, measures=(("spend", "spend_volatility"), ("shop_days", "days_volatility")), block: int = 4, blocks: int = 13) -> DataFrame:
    """Sample standard deviation of the ``blocks`` non-overlapping ``block``-week
    totals ending at each week."""
    out = spine_weekly
    cols = []
    for m, name in measures:
        total = f"_{m}_block"
        out = out.withColumn(total, F.sum(F.col(m).cast("double")).over(trailing(block)))
        arr = F.array(*[F.lag(total, block * k).over(wm()) for k in range(blocks)])
        out = out.withColumn(f"_{m}_arr", arr)
        a = F.col(f"_{m}_arr")
        mean = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / blocks
        ss = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
        cols.append(F.sqrt(ss / (blocks - 1)).alias(name))
    return out.select(SID, "week_end", *cols)


def rolling_median_basket(spine: DataFrame, baskets: DataFrame, first_week, days: int = 364) -> DataFrame:
    """Exact median of daily net spend over the trailing ``days``; 0 without days."""
    b = C.distinct_baskets(baskets).filter(F.col(SID).isNotNull())
    b = b.filter(F.col("purch_dt") > F.date_sub(to_date_lit(first_week), days))
    daily = b.groupBy(SID, "purch_dt").agg(F.sum("tot_sales_amt").alias("_v"))
    events = daily.select(SID, F.col("purch_dt").alias("_d"), "_v", F.lit(None).cast("date").alias("week_end"))
    marks = spine.select(SID, F.col("week_end").alias("_d"), F.lit(None).cast("double").alias("_v"), "week_end")
    u = by_member(events.unionByName(marks))
    frame = Window.partitionBy(SID).orderBy(F.unix_date("_d")).rangeBetween(-(days - 1), 0)
    med = u.withColumn("median_basket", F.percentile("_v", 0.5).over(frame))
    return med.filter(F.col("week_end").isNotNull()).select(
        SID, "week_end", F.coalesce("median_basket", F.lit(0.0)).alias("median_basket")
    )


def _weekly_sets(rows: DataFrame, value: Column, name: str) -> DataFrame:
    return rows.groupBy(SID, "week_end").agg(F.collect_set(value).alias(name))


def _window_set(col: str, n: int) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(col).over(trailing(n))))


def rolling_distinct_categories(spine: DataFrame, mlines: DataFrame, weeks: int = 52) -> DataFrame:
    """Distinct coarse categories bought in-store in the trailing weeks."""
    l = mlines.filter(C.instore_line() & F.col("ah4_cd").isNotNull())
    sets = _weekly_sets(l, F.col("ah4_cd"), "_cats")
    s = on_spine(spine, sets).withColumn("_cats", F.coalesce("_cats", F.array().cast("array<string>")))
    return s.select(SID, "week_end", F.size(_window_set("_cats", weeks)).cast("bigint").alias(f"categories_{weeks}"))


def trip_intervals(spine: DataFrame, facts: DataFrame, weeks: int = 52) -> DataFrame:
    """Shortest and longest gap between consecutive trip days in the trailing weeks."""
    f = facts.filter(F.col(SID).isNotNull() & (F.col("instore") == 1))
    sets = _weekly_sets(f, F.col("purch_dt"), "_days")
    s = on_spine(spine, sets).withColumn("_days", F.coalesce("_days", F.array().cast("array<date>")))
    days = F.array_sort(_window_set("_days", weeks))
    s = s.withColumn("_d", days)
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("_d") - 1),
        lambda i: F.datediff(F.element_at("_d", i + 1), F.element_at("_d", i)),
    )
    has_two = F.size("_d") >= 2
    return s.select(
        SID,
        "week_end",
        F.when(has_two, F.array_min(gaps)).cast("int").alias("min_gap"),
        F.when(has_two, F.array_max(gaps)).cast("int").alias("max_gap"),
    )


# Tender groups by tender type code; every other code is "other" and is not output.
TENDER_GROUPS = {
    "cash": ("CASH",),
    "check": ("CHEK",),
    "credit": ("VISA", "MCRD", "AMEX"),
    "debit": ("DEBT", "EBT"),
    "store_card": ("CLUB",),
    "coupon": ("PCPN", "ECPN"),
}


def tender_mix(spine: DataFrame, payments: DataFrame, baskets: DataFrame, weeks: int = 52, groups=TENDER_GROUPS) -> DataFrame:
    """Trailing spend per tender group (the "other" group left out)."""
    p = C.conform_payments(payments, baskets).filter(F.col(SID).isNotNull())
    code = upper_trim("tender_type_cd")
    zero = F.lit(0).cast("decimal(9,2)")
    weekly = p.groupBy(SID, "week_end").agg(
        *[
            F.sum(F.when(code.isin(*codes), F.col("sales_pymt_amt")).otherwise(zero)).alias(f"_w_{g}")
            for g, codes in groups.items()
        ]
    )
    s = on_spine(spine, weekly, [f"_w_{g}" for g in groups])
    return s.select(
        SID,
        "week_end",
        *[
            F.sum(f"_w_{g}").over(trailing(weeks)).cast("decimal(19,2)").alias(f"spend_{g}_{weeks}")
            for g in groups
        ],
    )


# Keyword lists for category-description affinities (word or phrase tokens).
KEYWORD_FEATURES = {
    "men": (("MEN", "MENS", "MEN'S"), ("WOMEN", "WOMENS", "WOMEN'S")),
    "women": (("WOMEN", "WOMENS", "WOMEN'S"), ("MEN", "MENS", "MEN'S")),
    "pet": (("PET", "PETS", "PET'S"), ("FUNERAL", "URN")),
    "children": (
        ("CHILDREN", "CHILDREN'S", "KID", "KIDS", "KID'S", "GIRL", "GIRLS", "GIRL'S", "BOY", "BOYS", "BOY'S"),
        ("NEWBORN", "INFANT", "CEREAL"),
    ),
    "baby": (
        ("BABY", "BABY'S", "BABIES", "INFANT", "DIAPERS", "NEWBORN"),
        ("RIBS", "COTTON SWABS", "WIPES"),
    ),
}


def _tokens(c: Column) -> Column:
    """Upper-cased text with every run of non-letters (apostrophes kept) as one
    blank, padded with blanks so whole tokens match as `` WORD ``."""
    return F.concat(F.lit(" "), F.regexp_replace(F.upper(c), r"[^\p{L}']+", " "), F.lit(" "))


def _has_any(padded: list[Column], words) -> Column:
    conds = [p.contains(f" {w} ") for p in padded for w in words]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def item_keyword_flags(items: DataFrame, features=KEYWORD_FEATURES, desc_cols=("ah4_desc", "ah5_desc", "ah6_desc")) -> DataFrame:
    """Per current article: 1 when a description names an include word and
    none names an exclude word.  Evaluated once on the item lookup."""
    cur = C.latest_items(items)
    padded = [_tokens(F.coalesce(F.col(c), F.lit(""))) for c in desc_cols]
    return cur.select(
        "article_nbr",
        *[
            F.when(_has_any(padded, inc) & ~_has_any(padded, exc), 1).otherwise(0).alias(f"bought_{name}")
            for name, (inc, exc) in features.items()
        ],
    )


def keyword_affinity(spine: DataFrame, lines: DataFrame, baskets: DataFrame, items: DataFrame, weeks: int = 52, features=KEYWORD_FEATURES) -> DataFrame:
    """Whether the member bought in-store from a keyword category in the trailing weeks."""
    flags = item_keyword_flags(items, features)
    l = C.member_lines(lines, baskets).filter(C.instore_line())
    l = l.join(flags, "article_nbr")
    names = [f"bought_{n}" for n in features]
    weekly = l.groupBy(SID, "week_end").agg(*[F.max(n).alias(n) for n in names])
    s = on_spine(spine, weekly, names)
    return s.select(SID, "week_end", *[F.max(n).over(trailing(weeks)).cast("int").alias(n) for n in names])


def _spread_weeks(df: DataFrame, start, end, weeks: int) -> DataFrame:
    """Copy each member-week row to the ``weeks`` output weeks whose trailing
    window contains it (bounded fan-out of ``weeks`` per row)."""
    s, e = to_date_lit(start), to_date_lit(end)
    target = F.explode(F.sequence(F.col("week_end"), F.date_add(F.col("week_end"), 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS")))
    out = df.withColumn("target_week", target)
    return out.filter((F.col("target_week") >= s) & (F.col("target_week") <= e))


def top_categories(spine: DataFrame, mlines: DataFrame, start, end, weeks: int = 52, k: int = 2, min_units: int = 2) -> DataFrame:
    """The member's top fine categories by units in the trailing weeks."""
    l = mlines.filter(C.instore_line() & F.col("ah5_cd").isNotNull())
    weekly = l.groupBy(SID, "ah5_cd", "week_end").agg(
        F.sum("qty_in_units").alias("_u"), F.max("purch_dt").alias("_last")
    )
    # dealt by member first, the copies need no shuffle of their own
    spread = _spread_weeks(by_member(weekly), start, end, weeks)
    sums = spread.groupBy(SID, "target_week", "ah5_cd").agg(
        F.sum("_u").cast("bigint").alias("units"), F.max("_last").alias("_last")
    ).filter(F.col("units") >= min_units)
    ranked = top_k(sums, [SID, "target_week"], [F.col("units").desc(), F.col("_last").desc(), F.col("ah5_cd")], k)
    wide = ranked.groupBy(SID, F.col("target_week").alias("week_end")).agg(
        *[
            c
            for i in range(1, k + 1)
            for c in (
                F.max(F.when(F.col("rank") == i, F.col("ah5_cd"))).alias(f"top_{i}"),
                F.max(F.when(F.col("rank") == i, F.col("units"))).alias(f"units_{i}"),
            )
        ]
    )
    base = output_weeks(spine, start)
    return join_weeks(by_member(base), by_member(wide))


def preferred_store(spine: DataFrame, facts: DataFrame, members: DataFrame, start, end, weeks: int = 52) -> DataFrame:
    """Most visited store in the trailing weeks, its trip share and fuel status."""
    f = facts.filter(F.col(SID).isNotNull() & (F.col("instore") == 1))
    weekly = f.groupBy(SID, "site_nbr", "week_end").agg(F.count(F.lit(1)).alias("_t"))
    # dealt by member first, the copies need no shuffle of their own
    spread = _spread_weeks(by_member(weekly), start, end, weeks)
    per_store = spread.groupBy(SID, "target_week", "site_nbr").agg(F.sum("_t").alias("_t"))
    totals = per_store.groupBy(SID, "target_week").agg(F.sum("_t").alias("_all"))
    best = first_per_group(per_store, [SID, "target_week"], [F.col("_t").desc(), F.col("site_nbr").desc()])
    best = best.join(totals, [SID, "target_week"]).select(
        SID,
        F.col("target_week").alias("week_end"),
        F.col("site_nbr").alias("_best"),
        (F.col("_t") / F.col("_all")).alias("store_share"),
    )
    fuel_start = (
        facts.filter(F.col("fuel") == 1).groupBy("site_nbr").agg(F.min("purch_dt").alias("_fuel_from"))
    )
    home = members.select(SID, F.col("club_of_frequency").alias("_home")).dropDuplicates([SID])
    base = output_weeks(spine, start)
    out = join_weeks(by_member(base), by_member(best)).join(home, SID, "left")
    out = out.withColumn("preferred_store", F.coalesce("_best", "_home").cast("int"))
    # stores are a bounded dimension (one row per site)
    out = out.join(F.broadcast(fuel_start), out["preferred_store"] == fuel_start["site_nbr"], "left")
    return out.select(
        SID,
        "week_end",
        "preferred_store",
        "store_share",
        F.when(F.col("_fuel_from") <= F.col("week_end"), 1).otherwise(0).alias("store_has_fuel"),
    )


def period_over_period(spine_weekly: DataFrame, metrics=("trips", "spend"), periods=(12, 26)) -> DataFrame:
    """Trailing n-week figure over the same figure n weeks earlier."""
    out = spine_weekly
    cols = []
    for m in metrics:
        for n in periods:
            cur = f"_{m}_{n}"
            out = out.withColumn(cur, F.sum(F.col(m).cast("double")).over(trailing(n)))
            prev = F.lag(cur, n).over(wm())
            cols.append(F.try_divide(F.col(cur), F.when(prev != 0, prev)).alias(f"{m}_pop_{n}"))
    return out.select(SID, "week_end", *cols)


def forward_labels(spine_weekly: DataFrame, offsets=(0, 3, 5), width: int = 3) -> DataFrame:
    """Any visit and spend in ``width``-week windows starting ``a`` weeks ahead;
    null when the window passes the last spine week."""
    cols = []
    for a in offsets:
        b = a + width - 1
        frame = wm().rowsBetween(a, b)
        complete = F.lead("week_end", b).over(wm()).isNotNull()
        trips = F.sum("trips").over(frame)
        cols.append(F.when(complete, F.when(trips > 0, 1).otherwise(0)).cast("int").alias(f"visit_{a}_{b}"))
        cols.append(F.when(complete, F.sum("spend").over(frame)).alias(f"spend_{a}_{b}"))
    return spine_weekly.select(SID, "week_end", *cols)


# ---------------------------------------------------------------- recency


def recency_features(spine: DataFrame, facts: DataFrame, lines: DataFrame, baskets: DataFrame, emails: DataFrame, clips: DataFrame, members: DataFrame, first_week) -> DataFrame:
    """Last date of a trip, redemption, email open and clip, and days since it."""
    f = facts.filter(F.col(SID).isNotNull())
    trips = f.filter(F.col("instore") == 1).select(SID, F.col("purch_dt").alias("_d"), F.lit("trip").alias("_k"))
    redeem = f.filter(F.col("redeemed") == 1).select(SID, F.col("purch_dt").alias("_d"), F.lit("redeem").alias("_k"))
    e = C.resolve_card(emails.dropDuplicates(), members, "mbrshp_nbr")
    opens = e.select(SID, F.explode(F.array("first_open_dt", "last_open_dt")).alias("_d")).filter(
        F.col("_d").isNotNull()
    ).withColumn("_k", F.lit("open"))
    cl = C.clip_events(clips, members).select(SID, F.col("clip_date").alias("_d"), F.lit("clip").alias("_k"))
    events = trips.unionByName(redeem).unionByName(opens).unionByName(cl)
    kinds = ["trip", "redeem", "open", "clip"]
    weekly = events.withColumn("week_end", _clamp_week(F.col("_d"), first_week)).groupBy(SID, "week_end").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_d"))).alias(f"_w_{k}") for k in kinds]
    )
    s = on_spine(spine, weekly)
    cols = []
    for k in kinds:
        last = F.max(f"_w_{k}").over(running())
        cols.append(last.alias(f"last_{k}_dt"))
    s = s.select(SID, "week_end", *cols)
    return s.select(
        SID,
        "week_end",
        *[
            c
            for k in kinds
            for c in (F.col(f"last_{k}_dt"), F.datediff("week_end", f"last_{k}_dt").cast("int").alias(f"days_since_{k}"))
        ],
    )


# ---------------------------------------------------------------- membership history


HISTORY_COLS = (
    "eff_dt",
    "mbrshp_stat_cd",
    "mbrshp_exp_dt",
    "mbrshp_rnwl_dt",
    "mbrshp_fee_inc",
    "rwds_mbr_ind",
    "club_of_frequency",
    "team_mbr_ind",
)


def history_as_of(spine: DataFrame, history: DataFrame, cols=HISTORY_COLS) -> DataFrame:
    """As-of join: the cleaned history version in force at each spine week.

    Spine rows and versions are unioned per member and ordered by date
    (versions first on the same day); the last non-null version struct seen
    is the one in force.  Adds ``renewals``, the running number of distinct
    renewal dates, and ``first_fee``.
    """
    h = C.clean_history(history)
    versions = h.select(
        SID,
        F.col("eff_dt").alias("_d"),
        F.lit(0).alias("_o"),
        F.struct(*[F.col(c) for c in cols]).alias("_v"),
        F.lit(None).cast("date").alias("week_end"),
    )
    vtype = versions.schema["_v"].dataType
    marks = spine.select(
        SID, F.col("week_end").alias("_d"), F.lit(1).alias("_o"), F.lit(None).cast(vtype).alias("_v"), "week_end"
    )
    u = by_member(versions.unionByName(marks))
    w = Window.partitionBy(SID).orderBy("_d", "_o").rowsBetween(Window.unboundedPreceding, 0)
    u = u.select(
        SID,
        "week_end",
        F.last("_v", ignorenulls=True).over(w).alias("_in_force"),
        F.size(F.collect_set(F.col("_v.mbrshp_rnwl_dt")).over(w)).cast("int").alias("renewals"),
    ).filter(F.col("week_end").isNotNull())
    first_fee = h.groupBy(SID).agg(F.min_by("mbrshp_fee_inc", "eff_dt").alias("first_fee"))
    return u.select(SID, "week_end", *[F.col(f"_in_force.{c}").alias(c) for c in cols], "renewals").join(
        first_fee, SID, "left"
    )


def membership_lifecycle(spine: DataFrame, history: DataFrame, members: DataFrame, new_days: int = 660) -> DataFrame:
    """Tenure, tenure group, days to expiry and since renewal, renewals, first fee."""
    h = history_as_of(spine, history)
    m = members.select(SID, "mbrshp_enrl_dt", F.col("mbrshp_exp_dt").alias("_m_exp")).dropDuplicates([SID])
    out = h.join(m, SID, "left")
    group = (
        F.when(F.col("_m_exp").isNull(), F.lit(None).cast("string"))
        .when(F.col("_m_exp") < F.col("week_end"), "expired")
        .when(F.datediff("mbrshp_exp_dt", "mbrshp_enrl_dt") < new_days, "new")
        .otherwise("tenured")
    )
    return out.select(
        SID,
        "week_end",
        F.datediff("week_end", "mbrshp_enrl_dt").cast("int").alias("tenure"),
        group.alias("tenure_group"),
        F.datediff("mbrshp_exp_dt", "week_end").cast("int").alias("days_to_expiry"),
        F.datediff("week_end", "mbrshp_rnwl_dt").cast("int").alias("days_since_renewal"),
        "renewals",
        "first_fee",
    )


# ---------------------------------------------------------------- member attributes


def member_flags(members: DataFrame, baskets: DataFrame, staff_type: int = 9, dummy_cap: float = 500000.0, reserved_prefix: str = "99") -> DataFrame:
    """Current attributes with staff, trial, fee tier, auto-renewal and dummy flags."""
    b = C.distinct_baskets(baskets).filter(F.col(SID).isNotNull())
    yearly = b.groupBy(SID, F.year("purch_dt").alias("_y")).agg(F.sum("tot_sales_amt").alias("_s"))
    big = yearly.filter(F.col("_s") > dummy_cap).select(SID).distinct().withColumn("_big", F.lit(1))
    fee = F.col("mbrshp_fee_inc")
    out = members.join(big, SID, "left")
    return out.select(
        SID,
        "mbrshp_nbr",
        "club_of_frequency",
        F.when(F.col("mbrshp_type_id") == staff_type, 1).otherwise(0).alias("staff"),
        F.when((fee == 0) & (upper_trim("mkt_cd") == "TRL"), 1).otherwise(0).alias("trial"),
        F.when(fee.isNull() | (fee == 0), "none").when(fee < 100, "basic").otherwise("premium").alias("fee_tier"),
        norm_flag("auto_rnwl_ind").alias("auto_renew"),
        F.when(F.col("mbrshp_nbr").startswith(reserved_prefix) | (F.col("_big") == 1), 1).otherwise(0).alias("dummy"),
    )


def household_demographics(members: DataFrame, free_supplementary: int = 2) -> DataFrame:
    """Free supplementary members take the household head's age and income."""
    heads = members.select(
        F.col(SID).alias("mbr_prmry_sid"), F.col("member_age").alias("_h_age"), F.col("household_income").alias("_h_inc"), F.lit(1).alias("_h")
    ).dropDuplicates(["mbr_prmry_sid"])
    sizes = members.groupBy("hh_sid").agg(F.count(F.lit(1)).alias("household_size"))
    out = members.join(heads, "mbr_prmry_sid", "left").join(sizes, "hh_sid", "left")
    take = (F.col("pri_supp_fhh_ind") == free_supplementary) & (F.col("_h") == 1)
    return out.select(
        SID,
        "hh_sid",
        F.when(take, F.col("_h_age")).otherwise(F.col("member_age")).cast("int").alias("age"),
        F.when(take, F.col("_h_inc")).otherwise(F.col("household_income")).cast("int").alias("income"),
        "household_size",
    )


# ---------------------------------------------------------------- coupons


COUPON_TENDERS = ("PCPN", "ECPN")


def coupon_activity(spine: DataFrame, facts: DataFrame, payments: DataFrame, baskets: DataFrame, clips: DataFrame, members: DataFrame, weeks: int = 52) -> DataFrame:
    """Weekly and trailing coupon redemptions, savings and clips."""
    p = C.conform_payments(payments, baskets).filter(F.col(SID).isNotNull())
    tender = p.filter(F.col("tender_type_cd").isin(*COUPON_TENDERS)).groupBy(SID, "week_end").agg(
        F.count(F.lit(1)).alias("tender_redemptions"),
        (-F.sum("sales_pymt_amt")).cast("double").alias("tender_savings"),
    )
    f = facts.filter(F.col(SID).isNotNull())
    line = f.groupBy(SID, "week_end").agg(
        F.sum("line_redemptions").cast("bigint").alias("line_redemptions"),
        F.sum("line_savings").alias("line_savings"),
        F.sum("digital_redemptions").cast("bigint").alias("digital_redemptions"),
    )
    c = clips.dropDuplicates().filter(F.lower(F.trim("eventtype")) == "clip")
    c = c.withColumn("_card", F.trim("loyalty_nbr")).join(
        members.select(F.col("mbrshp_nbr").alias("_card"), SID).dropDuplicates(["_card"]), "_card"
    )
    clip_w = c.groupBy(SID, week_end(F.to_date("event_ts")).alias("week_end")).agg(F.count(F.lit(1)).alias("clips"))
    weekly = tender.join(line, [SID, "week_end"], "full").join(clip_w, [SID, "week_end"], "full")
    zero = ["tender_redemptions", "tender_savings", "line_redemptions", "line_savings", "digital_redemptions", "clips"]
    s = on_spine(spine, weekly, zero)
    t = trailing(weeks)
    return s.select(
        SID,
        "week_end",
        *zero,
        F.sum(F.col("tender_redemptions") + F.col("line_redemptions")).over(t).cast("bigint").alias(f"redemptions_{weeks}"),
        F.sum(F.col("tender_savings") + F.col("line_savings")).over(t).alias(f"savings_{weeks}"),
        F.sum("clips").over(t).cast("bigint").alias(f"clips_{weeks}"),
    )


def coupon_channel(spine: DataFrame, lines: DataFrame, baskets: DataFrame, weeks: int = 26, share: float = 0.9) -> DataFrame:
    """Paper, digital, dual or none from the distinct offers redeemed in the trailing weeks."""
    l = C.member_lines(lines, baskets).filter(
        F.col("discount_type_cd").isin(C.PAPER, C.DIGITAL) & F.col("offer_id").isNotNull()
    )
    pairs = _weekly_sets(l, F.struct(F.col("offer_id"), F.col("discount_type_cd")), "_pairs")
    s = on_spine(spine, pairs)
    s = s.withColumn("_all", _window_set("_pairs", weeks))
    n = F.size("_all")
    paper = F.size(F.filter("_all", lambda x: x["discount_type_cd"] == C.PAPER))
    ps = F.when(n > 0, paper / n)
    channel = (
        F.when(n == 0, "none").when(ps > share, "paper").when((1 - ps) > share, "digital").otherwise("dual")
    )
    return s.select(SID, "week_end", ps.alias("paper_share"), channel.alias("channel"))


def email_open_rate(spine: DataFrame, emails: DataFrame, members: DataFrame, first_week, weeks: int = 52) -> DataFrame:
    """Opened over sent, for mail first sent in the trailing weeks and opened by week end.

    Each mail adds to "sent" from its send week for ``weeks`` weeks and to
    "opened" from its open week (if within those weeks); running sums of
    these additions and removals over the spine give exact window counts.
    """
    # events of one mail and card are repeats of each other: subjects and other texts need not be compared
    mails = emails.select("mail_id", "mbrshp_nbr", "first_send_dt", "first_open_dt", "total_open")
    e = C.resolve_card(spread_by(mails, "mbrshp_nbr").dropDuplicates(), members, "mbrshp_nbr")
    send_wk = week_end("first_send_dt")
    open_wk = F.greatest(send_wk, week_end("first_open_dt"))
    stop_wk = F.date_add(send_wk, 7 * weeks)
    opened = (F.col("total_open") > 0) & F.col("first_open_dt").isNotNull() & (open_wk < stop_wk)
    ev = e.select(
        SID,
        F.explode(
            F.array(
                F.struct(send_wk.alias("w"), F.lit(1).alias("ds"), F.lit(0).alias("do")),
                F.struct(stop_wk.alias("w"), F.lit(-1).alias("ds"), F.when(opened, -1).otherwise(0).alias("do")),
                F.struct(open_wk.alias("w"), F.lit(0).alias("ds"), F.when(opened, 1).otherwise(0).alias("do")),
            )
        ).alias("_e"),
    ).filter(F.col("_e.w").isNotNull())
    ev = ev.select(SID, F.greatest(F.col("_e.w"), to_date_lit(first_week)).alias("week_end"), F.col("_e.ds").alias("ds"), F.col("_e.do").alias("do"))
    weekly = by_member(ev).groupBy(SID, "week_end").agg(F.sum("ds").alias("ds"), F.sum("do").alias("do"))
    s = by_member(on_spine(spine, weekly, ("ds", "do")))
    sent = F.sum("ds").over(running()).cast("bigint")
    opened_n = F.sum("do").over(running()).cast("bigint")
    s = s.select(SID, "week_end", sent.alias("sent"), opened_n.alias("opened"))
    return s.withColumn("open_rate", F.when(F.col("sent") > 0, F.col("opened") / F.col("sent")).otherwise(0.0))


def total_savings(members: DataFrame, facts: DataFrame, payments: DataFrame, baskets: DataFrame, awards: DataFrame, as_of="2019-06-29", days: int = 365, reward_rate: float = 0.20, fuel_rate: float = 0.10, premium_type: int = 2) -> DataFrame:
    """A member's savings over the period from rewards, discounts, coupon
    tenders, the premium fuel discount and redeemed awards."""
    a = to_date_lit(as_of)

    def period(c):
        return (F.col(c) > F.date_sub(a, days)) & (F.col(c) <= a)

    f = facts.filter(F.col(SID).isNotNull() & period("purch_dt")).groupBy(SID).agg(
        F.sum("instore_sales").alias("_instore"), F.sum("discounts").alias("_disc"), F.sum("fuel_qty").alias("_gal")
    )
    p = C.conform_payments(payments, baskets).filter(period("purch_dt") & F.col("tender_type_cd").isin(*COUPON_TENDERS))
    t = p.groupBy(SID).agg((-F.sum("sales_pymt_amt")).cast("double").alias("_tend"))
    aw = awards.dropDuplicates().filter((F.col("awrd_cert_rdmptn_cd") == "REDEEMED") & period("awrd_rdmptn_dt"))
    aw = aw.groupBy(SID).agg(F.sum("awrd_cert_amt").alias("_aw"))
    m = members.select(SID, "rwds_mbr_ind", "mbrshp_type_id")
    out = m.join(f, SID, "left").join(t, SID, "left").join(aw, SID, "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    out = out.select(
        SID,
        F.when(norm_flag("rwds_mbr_ind") == 1, reward_rate * z("_instore")).otherwise(0.0).alias("reward"),
        z("_disc").alias("discounts"),
        z("_tend").alias("tenders"),
        F.when(F.col("mbrshp_type_id") == premium_type, fuel_rate * z("_gal")).otherwise(0.0).alias("fuel"),
        z("_aw").alias("awards"),
    )
    return out.withColumn("total", F.col("reward") + F.col("discounts") + F.col("tenders") + F.col("fuel") + F.col("awards"))


# ---------------------------------------------------------------- geography

EARTH_KM = 6371.0


def _haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(a))


def store_locations(members: DataFrame) -> DataFrame:
    """Store coordinates estimated as the centroid of their home members."""
    m = members.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("club_of_frequency").isNotNull())
    return m.groupBy(F.col("club_of_frequency").alias("site_nbr")).agg(F.avg("latitude").alias("store_lat"), F.avg("longitude").alias("store_lon"))


def geo_attributes(members: DataFrame, stores: DataFrame | None = None, speed_kmh: float = 40.0, road_factor: float = 1.3) -> DataFrame:
    """One tract per member with the distance and drive time to the home store
    and to the nearest rival store.  Stores are a bounded dimension attached
    as one broadcast array; the nearest rival is an array minimum."""
    stores = stores if stores is not None else store_locations(members)
    one = members.select(SID, "tract_cd", "latitude", "longitude", "club_of_frequency").dropDuplicates([SID])
    packed = stores.agg(F.collect_list(F.struct("site_nbr", "store_lat", "store_lon")).alias("_stores")).withColumn("_k", F.lit(1))
    j = one.withColumn("_k", F.lit(1)).join(F.broadcast(packed), "_k").drop("_k")
    lat, lon = F.col("latitude"), F.col("longitude")
    dists = F.transform("_stores", lambda s: F.struct(s["site_nbr"].alias("site"), _haversine(lat, lon, s["store_lat"], s["store_lon"]).alias("km")))
    j = j.withColumn("_d", dists)
    own = F.filter("_d", lambda x: x["site"] == F.col("club_of_frequency"))
    rival = F.filter("_d", lambda x: x["site"] != F.col("club_of_frequency"))
    nearest = F.array_min(F.transform(rival, lambda x: F.struct(x["km"].alias("km"), x["site"].alias("site"))))
    minutes = 60.0 * road_factor / speed_kmh
    out = j.select(
        SID,
        "tract_cd",
        "club_of_frequency",
        F.try_element_at(own, F.lit(1))["km"].alias("own_store_km"),
        nearest["site"].alias("rival_store"),
        nearest["km"].alias("rival_store_km"),
    )
    return out.withColumn("own_drive_min", F.col("own_store_km") * minutes).withColumn("rival_drive_min", F.col("rival_store_km") * minutes)


# Distance bands (km) as (name, lower, upper, strategic).
DISTANCE_BANDS = (("near", 0.0, 5.0, False), ("mid", 5.0, 10.0, True), ("far", 10.0, 20.0, True), ("remote", 20.0, None, False))


def segment_headroom(geo: DataFrame, spend: DataFrame, bands=DISTANCE_BANDS) -> DataFrame:
    """Band each member by distance [lower, upper); in strategic bands, a
    member spending under the band's 25th percentile has headroom = band
    median - spend, else 0.  Band quantiles are mergeable sketches."""
    b = F.lit(None).cast("string")
    strat = F.lit(False)
    for name, lo, hi, st in reversed(bands):
        cond = (F.col("own_store_km") >= lo) & ((F.col("own_store_km") < hi) if hi is not None else F.lit(True))
        b = F.when(cond, F.lit(name)).otherwise(b)
        strat = F.when(cond, F.lit(st)).otherwise(strat)
    m = geo.select(SID, "own_store_km").join(spend.select(SID, "annual_spend"), SID, "left").fillna({"annual_spend": 0.0})
    m = m.withColumn("band", b).withColumn("strategic", strat)
    q = m.groupBy("band").agg(F.percentile_approx("annual_spend", [0.25, 0.5], 10000).alias("_q"))
    m = m.join(F.broadcast(q), "band", "left")
    low = F.col("strategic") & (F.col("annual_spend") < F.col("_q")[0])
    return m.select(
        SID, "band", F.col("strategic").cast("int").alias("strategic"), "annual_spend",
        F.when(low, F.col("_q")[1] - F.col("annual_spend")).otherwise(0.0).alias("headroom"),
    )
