"""Member feature jobs: weekly activity, trailing windows on the dense spine,
recency, membership history and coupon behaviour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize
from offerloom.operators import features as MF
from offerloom.plans.context import Context, scratch_path
from offerloom.sources import feeds

SID = MF.SID


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, transactions, shopping days, spend and units per member-week."""
    return MF.weekly_activity(Context(spark, folder).facts)


def channel_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel and online activity per member-week."""
    return MF.channel_activity(Context(spark, folder).facts)


def rolling_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 4 to 52-week trips and spend on the spine."""
    c = Context(spark, folder)
    return c.out(MF.rolling_totals(c.spine_weekly))


def block_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility of four-week spend and shopping-day totals."""
    c = Context(spark, folder)
    return c.out(MF.block_volatility(c.spine_weekly))


def rolling_median_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Median daily spend over the trailing year."""
    c = Context(spark, folder)
    return c.out(MF.rolling_median_basket(c.out(c.spine), c.t.baskets, c.first_week))


def rolling_distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct coarse categories bought in the trailing year."""
    c = Context(spark, folder)
    return c.out(MF.rolling_distinct_categories(c.spine, c.mlines))


def recency_features(spark: SparkSession, folder: str) -> DataFrame:
    """Last trip, redemption, open and clip dates and days since."""
    c = Context(spark, folder)
    t = c.t
    return c.out(
        MF.recency_features(c.spine, c.facts, t.basket_lines, t.baskets, t.email_events, t.coupon_clips, t.members, c.first_week)
    )


def trip_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest and longest gap between trip days in the trailing year."""
    c = Context(spark, folder)
    return c.out(MF.trip_intervals(c.spine, c.facts))


def tender_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing-year spend per tender group."""
    c = Context(spark, folder)
    return c.out(MF.tender_mix(c.spine, c.t.payments, c.t.baskets))


def keyword_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases from men, women, pet, children and baby categories."""
    c = Context(spark, folder)
    return c.out(MF.keyword_affinity(c.spine, c.t.basket_lines, c.t.baskets, c.t.item_master))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Two most-bought fine categories by units in the trailing year."""
    c = Context(spark, folder)
    return MF.top_categories(c.spine, c.mlines, c.start, c.end)


def preferred_store(spark: SparkSession, folder: str) -> DataFrame:
    """Most visited store, its trip share and fuel status."""
    c = Context(spark, folder)
    return MF.preferred_store(c.spine, c.facts, c.t.members, c.start, c.end)


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 12 and 26-week trips and spend against the previous period."""
    c = Context(spark, folder)
    return c.out(MF.period_over_period(c.spine_weekly))


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Membership record in force at each week end."""
    c = Context(spark, folder)
    h = MF.history_as_of(c.out(c.spine), c.t.member_history)
    return h.select(SID, "week_end", *MF.HISTORY_COLS)


def membership_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure, tenure group, expiry and renewal measures per member-week."""
    c = Context(spark, folder)
    return MF.membership_lifecycle(c.out(c.spine), c.t.member_history, c.t.members)


def member_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Staff, trial, fee tier, auto-renewal and dummy flags per member."""
    t = Context(spark, folder).t
    return MF.member_flags(t.members, t.baskets)


def household_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Age and income with household-head values for free supplementary members."""
    return MF.household_demographics(Context(spark, folder).t.members)


def coupon_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and trailing coupon redemptions, savings and clips."""
    c = Context(spark, folder)
    t = c.t
    return c.out(MF.coupon_activity(c.spine, c.facts, t.payments, t.baskets, t.coupon_clips, t.members))


def total_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly savings per member by source."""
    c = Context(spark, folder)
    t = c.t
    return MF.total_savings(t.members, c.facts, t.payments, t.baskets, t.awards, c.as_of)


def coupon_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Paper, digital, dual or no coupon channel per member-week."""
    c = Context(spark, folder)
    return c.out(MF.coupon_channel(c.spine, c.t.basket_lines, c.t.baskets))


def email_open_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of mails opened among those sent in the trailing year."""
    c = Context(spark, folder)
    return c.out(MF.email_open_rate(c.spine, c.t.email_events, c.t.members, c.first_week))


def forward_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Visit and spend labels three weeks wide, 0, 3 and 5 weeks ahead."""
    c = Context(spark, folder)
    return c.out(MF.forward_labels(c.spine_weekly))


def _families(c: Context) -> list[DataFrame]:
    t = c.t
    sw = c.spine_weekly
    rolling = MF.rolling_totals(sw)
    vol = MF.block_volatility(sw)
    pop = MF.period_over_period(sw)
    med = MF.rolling_median_basket(c.spine, t.baskets, c.first_week)
    cats = MF.rolling_distinct_categories(c.spine, c.mlines)
    rec = MF.recency_features(c.spine, c.facts, t.basket_lines, t.baskets, t.email_events, t.coupon_clips, t.members, c.first_week)
    gaps = MF.trip_intervals(c.spine, c.facts)
    tender = MF.tender_mix(c.spine, t.payments, t.baskets)
    kw = MF.keyword_affinity(c.spine, t.basket_lines, t.baskets, t.item_master)
    coupons = MF.coupon_activity(c.spine, c.facts, t.payments, t.baskets, t.coupon_clips, t.members).select(
        SID, "week_end", "redemptions_52", "savings_52", "clips_52"
    )
    channel = MF.coupon_channel(c.spine, t.basket_lines, t.baskets)
    opens = MF.email_open_rate(c.spine, t.email_events, t.members, c.first_week).select(SID, "week_end", "open_rate")
    life = MF.membership_lifecycle(c.spine, t.member_history, t.members)
    activity = MF.on_spine(c.spine, MF.weekly_activity(c.facts), ("trips", "transactions", "shop_days", "spend", "instore_spend", "units", "units_over_50"))
    channels = MF.on_spine(c.spine, MF.channel_activity(c.facts), ("fuel_trips", "fuel_days", "fuel_spend", "online_trips", "online_spend", "dual_days"))
    return [activity, channels, rolling, vol, pop, med, cats, rec, gaps, tender, kw, coupons, channel, opens, life]


#: Feature families that one plan computes.
FAMILIES_AT_ONCE = 5


def member_feature_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join every weekly feature family onto the spine, apply defaults, drop
    warm-up weeks and write the table partitioned by week.

    The families share basket facts, spine and weekly totals, which are
    written once.  A few families at a time are joined and written, so no plan
    holds them all and few lookup tables are in memory at once; what holds for
    a member in any week (flags, demographics, yearly savings) is joined at
    the end.  Weeks without activity count 0; a ratio without a divisor and a
    date or gap that doesn't exist are null.
    """
    c = Context(spark, folder).with_shared_facts()
    t = c.t
    top = MF.top_categories(c.spine, c.mlines, c.start, c.end)
    store = MF.preferred_store(c.spine, c.facts, t.members, c.start, c.end)
    families = [*(c.out(family) for family in _families(c)), top, store]

    def joined(parts: list[DataFrame]) -> DataFrame:
        return reduce(MF.join_weeks, parts, MF.by_member(c.out(c.spine)))

    parts = [materialize(joined(families[i : i + FAMILIES_AT_ONCE])) for i in range(0, len(families), FAMILIES_AT_ONCE)]
    table = joined(parts)
    flags = MF.member_flags(t.members, t.baskets).drop("mbrshp_nbr", "club_of_frequency")
    demo = MF.household_demographics(t.members).drop("hh_sid")
    savings = MF.total_savings(t.members, c.facts, t.payments, t.baskets, t.awards, c.as_of)
    savings = savings.select(SID, *[F.col(s).alias(f"saved_{s}") for s in savings.columns if s != SID])
    table = table.join(flags, SID, "left").join(demo, SID, "left").join(savings, SID, "left").fillna(0.0, subset=savings.columns[1:])
    out = out or scratch_path(spark, "member_features")
    feeds.write_table(table, out, partition_by="week_end", mode="overwrite")
    return spark.read.parquet(out)


def geo_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Tract, home and rival store distances and drive times per member."""
    return MF.geo_attributes(Context(spark, folder).t.members)


def segment_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Spend headroom of members in strategic distance bands."""
    from offerloom.operators import conform as C

    c = Context(spark, folder)
    b = C.distinct_baskets(c.t.baskets).filter(F.col(SID).isNotNull())
    a = F.to_date(F.lit(c.as_of))
    spend = b.filter((F.col("purch_dt") > F.date_sub(a, 365)) & (F.col("purch_dt") <= a)).groupBy(SID).agg(F.sum("tot_sales_amt").alias("annual_spend"))
    return MF.segment_headroom(MF.geo_attributes(c.t.members), spend)
