"""Offer preparation and slot-ranking jobs for one experiment."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators import conform as C
from offerloom.operators import features as MF
from offerloom.operators import offers as O
from offerloom.operators import profiles as P
from offerloom.operators import strategies as S
from offerloom.plans.category import population
from offerloom.functions.joins import spread_by
from offerloom.functions.ranking import materialize
from offerloom.plans.context import EXPERIMENT, SEED, Context, scratch_path
from offerloom.sources import feeds

SID = "mbrshp_sid"


class OfferInputs(Context):
    """Shared offer-side frames of one data set."""

    def __init__(self, spark, folder, experiment: int = EXPERIMENT, **kw):
        super().__init__(spark, folder, **kw)
        self.experiment = experiment

    def with_shared_lines(self) -> OfferInputs:
        """Write the lines once, for jobs that use them many times: member lines, profiles and assortments read them."""
        columns = ("article_nbr", "mc_cd", "sales_ctgry_cd", "sales_qty", "qty_in_units", "extended_prc_amt", "discount_type_cd")
        lines = C.lines_with_basket(self.t.basket_lines, self.t.baskets, line_cols=columns).drop("purch_dtl_id")
        self.shared_lines = materialize(C.attach_item(lines, self.t.item_master))
        self.mlines = self.shared_lines.filter(F.col(SID).isNotNull())
        return self

    @cached_property
    def assortment(self) -> DataFrame:
        """Fine categories that each store carries, written once."""
        t = self.t
        if self.shared_lines is None:
            return materialize(C.store_assortment(t.basket_lines, t.baskets, t.item_master, self.as_of))
        return materialize(C.assortment_sold(self.shared_lines, t.baskets, t.item_master, self.as_of))

    def purchases_of(self, categories: DataFrame) -> DataFrame:
        """Purchases of some fine categories (``ah5_cd``) by members: who bought, when and how many units.

        Repeated lines and baskets stay, as they don't change who bought.
        Other categories leave before any shuffle."""
        items = C.latest_items(self.t.item_master).join(F.broadcast(categories.select("ah5_cd").distinct()), "ah5_cd", "left_semi")
        lines = self.t.basket_lines.join(F.broadcast(items.select("article_nbr", "ah5_cd")), "article_nbr")
        lines = lines.select("purch_hdr_id", "qty_in_units", "ah5_cd")
        baskets = self.t.baskets.filter(F.col(SID).isNotNull()).select("purch_hdr_id", SID, "purch_dt")
        # such narrow rows compress well and would meet in a few tasks
        return spread_by(lines, "purch_hdr_id").join(spread_by(baskets, "purch_hdr_id"), "purch_hdr_id")

    @cached_property
    def lapsed_purchases(self) -> DataFrame:
        """Purchases of the categories that lapsed-category offers name."""
        lapsed = self.offers.filter(F.col("closure_window").isNotNull()).select("cpn_nbr")
        return self.purchases_of(self.catalog.join(F.broadcast(lapsed), "cpn_nbr", "left_semi"))

    @cached_property
    def offers(self) -> DataFrame:
        return O.distinct_offers(self.t.offers)

    @cached_property
    def catalog(self) -> DataFrame:
        """The offer-product map, written once: it takes prices from all lines, and most offer jobs read it often."""
        return materialize(O.offer_catalog(self.t.offers, self.t.item_master, self.t.basket_lines))

    @cached_property
    def exclusions(self) -> DataFrame:
        return P.inherit_exclusions(self.t.category_rules, self.t.item_master)

    @cached_property
    def kept(self) -> DataFrame:
        return materialize(O.exclude_offers(self.t.offers, self.catalog, self.exclusions, self.t.item_master))

    @cached_property
    def product_trips(self) -> DataFrame:
        return O.member_product_trips(self.mlines, self.as_of)

    @cached_property
    def category_days(self) -> DataFrame:
        """Purchases per member, day and fine category, written once: seasonality and cycle read them."""
        return materialize(P.category_days(population(self), self.t.item_master))

    @cached_property
    def seasonality(self) -> DataFrame:
        seasons = P.category_seasons(self.category_days).drop("level").withColumnRenamed("code", "ah5_cd")
        return materialize(P.bound_and_rescale(seasons, "season_index"))

    @cached_property
    def cycle(self) -> DataFrame:
        return materialize(P.category_cycles(self.category_days).drop("level").withColumnRenamed("code", "ah5_cd"))

    def affinity_to(self, catalog: DataFrame) -> DataFrame:
        """Member trips on the articles of the offers in ``catalog``, written once."""
        # few articles have an offer: the others leave before the lines are shuffled
        offered = O.offer_articles(catalog).select("article_nbr").distinct()
        lines = self.mlines.join(F.broadcast(offered), "article_nbr", "left_semi")
        trips = O.member_product_trips(lines, self.as_of, levels=(("article", "article_nbr"),))
        return materialize(O.offer_affinity(catalog, self.t.offers, trips, self.seasonality, self.cycle, self.as_of))

    @cached_property
    def affinity(self) -> DataFrame:
        """Affinity to all offers: candidates, substitutes and audits read it."""
        return self.affinity_to(self.catalog)

    @cached_property
    def usage(self) -> DataFrame:
        return O.offer_usage(self.mlines, self.catalog, self.as_of)

    def experiment_offers(self, cpn_type: str | None = None, kept_only: bool = False) -> DataFrame:
        o = self.offers.filter(F.col("experiment_id") == self.experiment)
        if cpn_type:
            o = o.filter(F.col("cpn_type") == cpn_type)
        if kept_only:
            o = o.join(self.kept.filter(F.col("kept") == 1).select("cpn_nbr"), "cpn_nbr", "left_semi")
        return o

    @cached_property
    def article_candidates(self) -> DataFrame:
        """Affinity to the experiment's kept article offers, which several strategies read."""
        offered = self.experiment_offers("article", kept_only=True).select("cpn_nbr")
        return self.affinity_to(self.catalog.join(offered, "cpn_nbr", "left_semi"))

    def spine_members_at(self, week=None) -> DataFrame:
        """Spine members at a week with trailing-year trips, spend and the
        share of weeks with a trip."""
        sw = self.spine_weekly.withColumn("_wk", F.when(F.col("trips") > 0, 1).otherwise(0))
        r = sw.select(
            SID,
            "week_end",
            F.sum("trips").over(MF.trailing(52)).alias("trips_52"),
            F.sum("spend").over(MF.trailing(52)).alias("spend_52"),
            (F.sum("_wk").over(MF.trailing(52)) / 52.0).alias("p"),
        )
        return self.at_week(r, week)

    def avg_basket(self, min_propensity: float = 0.08) -> DataFrame:
        m = self.spine_members_at()
        ab = F.when((F.col("trips_52") == 0) | (F.col("p") < min_propensity), F.lit(0.0)).otherwise(F.col("spend_52") / F.col("trips_52"))
        return m.select(SID, ab.alias("avg_basket"))


def offer_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Offer-product map with hierarchy codes and discount share."""
    return OfferInputs(spark, folder).catalog


def exclude_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers kept or dropped by article exclusions, with the reason."""
    return OfferInputs(spark, folder).kept


def member_product_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and recency per member and product at three levels."""
    return OfferInputs(spark, folder).product_trips


def offer_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and weighted member trips on each offer's articles."""
    return OfferInputs(spark, folder).affinity


def offer_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with an offer's articles and those redeeming a coupon on them."""
    return OfferInputs(spark, folder).usage.select(SID, "cpn_nbr", "purchases", "redemptions", "fraction")


def prune_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Best-selling category per offer and one fallback offer per category."""
    c = OfferInputs(spark, folder)
    return O.prune_substitutes(c.t.offers, c.catalog, c.mlines, c.affinity, c.as_of)


def offer_preparation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare a campaign's offers in one run, dropped ones included.

    Writes the offer bank that it returns, the offer-to-product map, the
    offers of each experiment, discounts, members' trips and coupon use per
    offer, and the logs of excluded offers and of fallback choices.
    """
    c = OfferInputs(spark, folder)
    catalog, usage, kept = materialize(c.catalog), materialize(c.usage), materialize(c.kept)
    choice = materialize(O.prune_substitutes(c.t.offers, catalog, c.mlines, c.affinity, c.as_of, kept=kept))
    products = catalog.groupBy("cpn_nbr").agg(F.count_if(F.col("known") == 1).alias("products"), F.max("discount_share").alias("discount_share"))
    bought = c.affinity.groupBy("cpn_nbr").agg(
        F.count(F.lit(1)).alias("members"), F.sum("trips").alias("trips"), F.sum("adjusted_trips").alias("adjusted_trips")
    )
    used = usage.groupBy("cpn_nbr").agg(F.sum("purchases").alias("purchases"), F.sum("redemptions").alias("redemptions"))
    bank = c.offers.dropDuplicates(["cpn_nbr"]).select("cpn_nbr", "cpn_type")
    for part in (products, kept, choice.drop("total_adjusted"), bought, used):
        bank = bank.join(part, "cpn_nbr", "left")
    bank = bank.fillna(0, ["products", "members", "trips", "adjusted_trips", "purchases", "redemptions"]).select(
        "cpn_nbr", "cpn_type", "products", "discount_share", "kept", "reason", "best_ah5", "fallback",
        "members", "trips", "adjusted_trips", "purchases", "redemptions",
    )
    out = out or scratch_path(spark, "offers")
    tables = {
        "bank": bank,
        "products": catalog,
        "discounts": products.select("cpn_nbr", "discount_share"),
        "member_trips": c.affinity,
        "member_usage": usage,
        "excluded": kept.filter(F.col("kept") == 0),
        "fallback_choices": choice,
    }
    for name, df in tables.items():
        feeds.write_table(df, f"{out}/{name}", mode="overwrite")
    feeds.write_table(c.offers, f"{out}/experiments", partition_by="experiment_id", mode="overwrite")
    return spark.read.parquet(f"{out}/bank")


def lapsed_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Members eligible for each lapsed-category offer."""
    c = OfferInputs(spark, folder)
    return O.lapsed_eligibility(c.t.offers, c.catalog, c.t.members, c.lapsed_purchases, c.as_of)


def rank_by_column(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top k article offers per member by adjusted trips."""
    c = OfferInputs(spark, folder)
    return S.rank_by_column(c.article_candidates, k, "adjusted_trips", seed=SEED)


def rank_by_popularity(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most-bought article offers for every member with a candidate."""
    c = OfferInputs(spark, folder)
    cand = c.article_candidates
    return S.rank_by_popularity(cand, cand.select(SID).distinct(), k)


def top_three_offers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three offers per member: best-affinity offers first, then best sellers."""
    c = OfferInputs(spark, folder)
    cand = c.article_candidates
    primary = S.rank_by_column(cand, k, "adjusted_trips", seed=SEED)
    fallback = S.rank_by_popularity(cand, cand.select(SID).distinct(), k)
    slots = S.waterfall([("primary", primary), ("fallback", fallback)], k)
    return slots.select(SID, "slot", "cpn_nbr", F.when(F.col("source") == "fallback", 1).otherwise(0).alias("is_fallback"))


def basket_tier_offer(spark: SparkSession, folder: str, min_propensity: float = 0.08) -> DataFrame:
    """The basket offer of the first spend tier above each member's average basket."""
    c = OfferInputs(spark, folder)
    offers = c.experiment_offers("basket").filter(F.col("cpn_dollar_threshold").isNotNull())
    out = S.rank_basket_tier(c.avg_basket(min_propensity), offers)
    return out.select(SID, "avg_basket", "tier", "cpn_nbr")


def stretch_spend_rank(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Basket offers ranked by how closely their threshold stretches spend."""
    c = OfferInputs(spark, folder)
    offers = c.experiment_offers("basket").filter(F.col("cpn_dollar_threshold").isNotNull()).dropDuplicates(["cpn_nbr"])
    return S.rank_stretch_spend(c.avg_basket(), offers, k)


def random_offer_order(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """One repeatable random order of the kept article offers for everyone."""
    c = OfferInputs(spark, folder)
    offers = c.experiment_offers("article", kept_only=True)
    members = c.at_week(c.spine)
    return S.random_offer_order(members, offers, k, SEED)
