"""Recommender and propensity model jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators import conform as C
from offerloom.operators import features as MF
from offerloom.operators import profiles as P
from offerloom.operators import propensity as PM
from offerloom.operators import recommend as R
from offerloom.functions.dates import week_end
from offerloom.functions.ranking import materialize
from offerloom.plans.category import population
from offerloom.plans.context import EXPERIMENT, SEED, Context, scratch_path
from offerloom.sources import feeds

SID = "mbrshp_sid"
TRAIN_AS_OF = "2019-03-30"


class ModelInputs(Context):
    """Frames shared by the model jobs."""

    @cached_property
    def mlines_full(self) -> DataFrame:
        """Member lines with the current coarse, fine and top-level category."""
        return C.member_lines(self.t.basket_lines, self.t.baskets, self.t.item_master, ("ah1_desc", "ah4_cd", "ah5_cd"))

    @cached_property
    def cycle(self) -> DataFrame:
        return P.purchase_cycle(population(self), self.t.item_master)

    def matrix(self, as_of) -> DataFrame:
        """Interactions up to a day, written once: numbering, training and evaluation read them."""
        return materialize(R.interaction_matrix(self.mlines, self.t.members, as_of))

    @cached_property
    def weekly(self) -> DataFrame:
        return MF.weekly_activity(self.facts)

    @cached_property
    def snapshots(self) -> DataFrame:
        return PM.training_snapshots(self.t.past_assignments, self.t.members, self.weekly, self.t.baskets)

    @cached_property
    def snapshot_features(self) -> DataFrame:
        """Snapshots with trailing 4/12/26-week trips at the decision week and
        the derived predictors."""
        trailing = {f"trips_{n}": ("trips", 1 - 7 * n, 0) for n in (4, 12, 26)}
        f = PM.totals_around(self.snapshots, "decision_week", self.weekly, "week_end", trailing)
        # training data are read by several fits: materialise once
        return materialize(f.withColumns(PM.predictor_columns("decision_week")))

    @cached_property
    def visit_models(self):
        train, _ = PM.split_train_test(self.snapshot_features)
        return PM.train_visit_model(train, seed=SEED)

    @cached_property
    def visit_scores(self) -> DataFrame:
        return materialize(PM.score_visit(self.visit_models, self.snapshot_features))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Member x fine-category trips, sales and units for the top categories."""
    c = ModelInputs(spark, folder)
    return R.interaction_matrix(c.mlines, c.t.members, c.as_of)


def normalize_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction values normalised for purchase cycle, member and category size."""
    c = ModelInputs(spark, folder)
    return R.normalize_interactions(c.matrix(c.as_of), c.cycle)


def train_als(spark: SparkSession, folder: str, as_of: str = TRAIN_AS_OF) -> DataFrame:
    """Implicit ALS on trips; scores for every trained member and category."""
    c = ModelInputs(spark, folder)
    m = c.matrix(as_of).withColumn("value", F.col("trips").cast("double"))
    model, users, items = R.train_als(m, "value", seed=SEED)
    return R.score_all_pairs(model, users, items)


def tune_als(spark: SparkSession, folder: str, as_of: str = TRAIN_AS_OF, ranks=(5, 10), regs=(0.1,)) -> DataFrame:
    """Mean average precision at 10 on the following 91 days for each rank,
    regularisation and normalisation."""
    c = ModelInputs(spark, folder)
    matrix = c.matrix(as_of)
    raw = matrix.withColumn("value", F.col("trips").cast("double"))
    # every fit reads both
    norm = materialize(R.normalize_interactions(matrix, c.cycle))
    later = materialize(R.later_purchases(c.mlines, as_of))
    rows = []
    for norm_name, m in (("trips", raw), ("normalized", norm)):
        for rank in ranks:
            for reg in regs:
                model, users, items = R.train_als(m, "value", rank=rank, reg=reg, seed=SEED)
                scored = R.score_all_pairs(model, users, items)
                metric = R.ranking_metrics(scored, later).select(
                    F.lit(norm_name).alias("normalization"), F.lit(rank).alias("rank"), F.lit(reg).alias("reg_param"), "rmse", "map_10", "percentile_rank"
                )
                rows.append(metric)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def calibrate_scores(spark: SparkSession, folder: str, as_of: str = TRAIN_AS_OF) -> DataFrame:
    """ALS scores mapped to purchase probabilities by a logistic curve fitted
    to the hit rate of never-bought pairs in the following 91 days."""
    c = ModelInputs(spark, folder)
    m = c.matrix(as_of)
    model, users, items = R.train_als(m.withColumn("value", F.col("trips").cast("double")), "value", seed=SEED)
    scored = R.score_all_pairs(model, users, items)
    # read by both passes over the pairs, which stay dealt by member
    later = materialize(R.later_purchases(c.mlines, as_of).select(SID, "ah5_cd", F.col("actual").alias("later")))
    past, later = (R.spread_members(df).hint("shuffle_hash") for df in (m.select(SID, "ah5_cd"), later))
    nb = scored.join(past, [SID, "ah5_cd"], "left_anti").join(later, [SID, "ah5_cd"], "left").fillna({"later": 0})
    calibrated, _ = R.calibrate_scores(scored, nb, bins=20)
    return calibrated


def recommender_scores(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Train on normalised interactions, score every member and category,
    apply eligibility rules and hook/stretch labels, and write each member's
    top categories."""
    c = ModelInputs(spark, folder)
    t = c.t
    norm = materialize(R.normalize_interactions(c.matrix(c.as_of), c.cycle))
    model, users, items = R.train_als(norm, "value", seed=SEED)
    scored = R.score_all_pairs(model, users, items)
    slate = R.member_category_slate(c.mlines, t.item_master, c.as_of)
    scored = scored.join(slate.select(SID, "ah5_cd", "cat_trips", "all_trips"), [SID, "ah5_cd"], "left").fillna({"cat_trips": 0})
    excl = P.category_exclusions(t.category_rules, t.item_master)
    assort = C.store_assortment(t.basket_lines, t.baskets, t.item_master, c.as_of)
    month = int(str(c.as_of)[5:7])
    ruled = R.eligibility_rules(scored, excl, assort, t.members, month)
    sw = c.spine_weekly.withColumn("_wk", F.when(F.col("trips") > 0, 1).otherwise(0))
    p = c.at_week(sw.select(SID, "week_end", (F.sum("_wk").over(MF.trailing(52)) / 52.0).alias("p"))).select(SID, "p")
    labels = R.hook_or_stretch(slate, p).select(SID, "ah5_cd", "label")
    top = R.recommend(ruled, k).join(labels, [SID, "ah5_cd"], "left")
    out = out or scratch_path(spark, "recommendations")
    feeds.write_table(top, out, mode="overwrite")
    return spark.read.parquet(out)


def backtest_lift(spark: SparkSession, folder: str, experiment: int = EXPERIMENT, outcome_days: int = 28) -> DataFrame:
    """Lift of a past experiment split by whether the member's top category of
    the year before in-home was promoted by the cell's offers."""
    from offerloom.operators.offers import offer_catalog

    c = ModelInputs(spark, folder)
    t = c.t
    pa = t.past_assignments.dropDuplicates().filter(F.col("experiment_id") == experiment)
    inhome = pa.agg(F.min("inhome_date").alias("d")).first()["d"]
    top = R.recommend(
        R.member_category_slate(c.mlines, t.item_master, inhome.isoformat()).select(SID, "ah5_cd", (F.col("cat_trips") / (F.col("all_trips") + 1)).alias("score")), 1
    ).select(SID, "ah5_cd")
    cat = offer_catalog(t.offers, t.item_master, t.basket_lines).select("cpn_nbr", "ah5_cd").filter(F.col("ah5_cd").isNotNull())
    promoted = pa.filter(F.col("cpn_nbr").isNotNull()).select("cell_id", "cpn_nbr").distinct().join(F.broadcast(cat), "cpn_nbr").select("cell_id", "ah5_cd").distinct()
    b = C.distinct_baskets(t.baskets).filter(F.col(SID).isNotNull())
    d = F.to_date(F.lit(inhome.isoformat()))
    outcome = b.filter((F.col("purch_dt") >= d) & (F.col("purch_dt") < F.date_add(d, outcome_days))).groupBy(SID).agg(F.sum("tot_sales_amt").alias("outcome"))
    return R.backtest_lift(top, pa, outcome, promoted, experiment)


# ---------------------------------------------------------------- propensity


def coupon_event_features(spark: SparkSession, folder: str) -> DataFrame:
    """Paper-coupon label and prior non-food and coupon trips per member-week."""
    c = ModelInputs(spark, folder)
    flags = PM.coupon_line_flags(c.mlines_full)
    return PM.event_window_features(c.spine, c.facts, flags, label_end=c.end)


def derived_predictors(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency group, spend per trip and calendar predictors per member-week."""
    c = ModelInputs(spark, folder)
    return c.out(PM.derived_predictors(MF.rolling_totals(c.spine_weekly)))


def training_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Mailed members at the decision week of each past campaign."""
    c = ModelInputs(spark, folder)
    return c.snapshots.select("experiment_id", SID, "decision_week", "spend_52", "trips_52", "visit")


def visit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Two-stage forest visit model; probabilities of held-out members."""
    c = ModelInputs(spark, folder)
    _, test = PM.split_train_test(c.snapshot_features)
    return PM.score_visit(c.visit_models, test).select("experiment_id", SID, "probability")


def _spend_rows(c: ModelInputs):
    scored = c.visit_scores
    train, test = PM.split_train_test(scored)
    train = train.filter((F.col("probability") >= 0.05) & (F.col("probability") <= 0.95))
    return train, test


def predicted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Forest spend model on mid-range visit scores; held-out predictions."""
    c = ModelInputs(spark, folder)
    train, test = _spend_rows(c)
    model = PM.fit_spend(train, seed=SEED)
    return PM.score_spend(model, test).select("experiment_id", SID, "predicted_spend")


def holiday_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a campaign decided in a week will be in the mail over a public holiday."""
    baskets = Context(spark, folder).t.baskets
    return PM.holiday_weeks(baskets.select(week_end("purch_dt").alias("week_end")))


def tune_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC over a grid of forest settings."""
    c = ModelInputs(spark, folder)
    train, _ = PM.split_train_test(c.snapshot_features)
    grid = {"numTrees": [10, 30], "maxDepth": [3, 6], "featureSubsetStrategy": ["sqrt"], "minInstancesPerNode": [1, 10]}
    return PM.tune_propensity(train, grid, seed=SEED)


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, accuracy, precision, recall and calibration of the visit model."""
    c = ModelInputs(spark, folder)
    _, test = PM.split_train_test(c.snapshot_features)
    scored = PM.score_visit(c.visit_models, test).select("experiment_id", SID, "probability", "visit")
    return PM.model_metrics(scored)


def propensity_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the visit and spend models on all snapshots and score every spine
    member for the campaign week after the last data week."""
    c = ModelInputs(spark, folder)
    feats = c.snapshot_features
    models = PM.train_visit_model(feats, seed=SEED)
    scored = PM.score_visit(models, feats)
    spend = PM.fit_spend(scored.filter((F.col("probability") >= 0.05) & (F.col("probability") <= 0.95)), seed=SEED)
    rt = c.at_week(MF.rolling_totals(c.spine_weekly))
    now = rt.join(PM.derived_predictors(rt), [SID, "week_end"])
    p = PM.score_visit(models, now)
    res = PM.score_spend(spend, p).select(SID, "week_end", "probability", "predicted_spend")
    out = out or scratch_path(spark, "propensity")
    feeds.write_table(res, out, mode="overwrite")
    return spark.read.parquet(out)
