"""Category profile jobs, at the fine-category level unless their name says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.functions.ranking import materialize
from offerloom.operators import profiles as P
from offerloom.plans.context import Context


def population(c: Context) -> DataFrame:
    """Lines eligible for category profiles, from the lines that the job has written, if any."""
    t = c.t
    if c.shared_lines is not None:
        return P.member_population(c.mlines, t.members)
    return P.profile_population(t.basket_lines, t.baskets, t.members)


def profile_population(spark: SparkSession, folder: str) -> DataFrame:
    """Lines eligible for category profiles."""
    return population(Context(spark, folder))


def category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report-year metrics per fine category."""
    c = Context(spark, folder)
    return P.category_metrics(population(c), c.t.item_master, c.as_of)


def monthly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Buying members per fine category and calendar month."""
    c = Context(spark, folder)
    return P.monthly_reach(population(c), c.t.item_master, c.as_of)


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly seasonality index per fine category over full years."""
    c = Context(spark, folder)
    return P.seasonality_index(population(c), c.t.item_master)


def purchase_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Mean purchase gap per fine category and its index."""
    c = Context(spark, folder)
    return P.purchase_cycle(population(c), c.t.item_master)


def bound_and_rescale(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonality indices clamped to [0.1, 1.5] and rescaled to mean 1."""
    c = Context(spark, folder)
    s = P.seasonality_index(population(c), c.t.item_master)
    return P.bound_and_rescale(s, "season_index").select("ah5_cd", "month", "clamped", "scaled")


def inherit_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Exclusion rules pushed down to articles."""
    t = Context(spark, folder).t
    return P.inherit_exclusions(t.category_rules, t.item_master)


def brand_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Brand-level exclusion decisions from each brand's top category."""
    t = Context(spark, folder).t
    return P.brand_exclusions(t.item_master, t.basket_lines, t.category_rules)


def profiles(c: Context, levels=tuple(P.LEVELS), history_days: int = 5 * 365) -> DataFrame:
    """Profiles at all ``levels`` from one pass over the lines.

    Seasonality and cycle use up to ``history_days`` of history."""
    recent = population(c).filter(P.in_period(c.as_of, history_days))
    days = materialize(P.category_days(recent, c.t.item_master, levels))
    return P.category_profiles(days, c.t.category_rules, c.t.item_master, levels, c.as_of)


def category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per fine category."""
    found = profiles(Context(spark, folder), ("ah5_cd",)).drop("level")
    return found.withColumnsRenamed({"code": "ah5_cd", "description": "ah5_desc"})


def category_profile_levels(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per article, fine and coarse category, and brand."""
    return profiles(Context(spark, folder))
