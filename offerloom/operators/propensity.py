"""Visit and spend propensity models on Spark ML.

Training snapshots are built in one pass over each member's days, for all
past campaigns at once; the models are Spark ML pipelines
(``StringIndexer`` + ``VectorAssembler`` + random forests) trained and
scored as distributed jobs.  Quality metrics are exact and distributed
(the AUC uses a running total over distinct scores, not a driver sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.dates import to_date_lit
from offerloom.functions.hashing import seeded_unit_hash
from offerloom.functions.ranking import running_total
from offerloom.operators import conform as C
from offerloom.operators.audit import exact_group_percentiles, pct_name

SID = "mbrshp_sid"
NUMERIC = ("spend_52", "trips_52", "spend_per_trip", "week_of_year", "month", "shopped_4", "trips_4", "trips_12", "trips_26")
CATEGORICAL = ("freq_group",)


def event_window_features(anchors: DataFrame, facts: DataFrame, items_lines: DataFrame, label_from: int = 35, label_to: int = 63, lookback: int = 182, label_end=None) -> DataFrame:
    """Label: a paper-coupon line ``label_from``..``label_to`` days after the
    anchor (null when the label window passes ``label_end``); features:
    distinct non-food in-store trips and other-coupon trips in the previous
    ``lookback`` days (anchor day included).

    Anchors and member-day events are unioned per member and evaluated with
    range frames on the day number, so each member's rows are bounded by its
    days of activity."""
    daily = items_lines.groupBy(SID, "purch_dt").agg(
        F.count_distinct(F.when(F.col("_nonfood") == 1, F.col("purch_hdr_id"))).alias("_nf"),
        F.count_distinct(F.when(F.col("_other_coupon") == 1, F.col("purch_hdr_id"))).alias("_oc"),
        F.max("_paper").alias("_pp"),
    )
    ev = daily.select(SID, F.col("purch_dt").alias("_d"), "_nf", "_oc", "_pp", F.lit(None).cast("date").alias("week_end"))
    marks = anchors.select(SID, F.col("week_end").alias("_d"), F.lit(0).cast("bigint").alias("_nf"), F.lit(0).cast("bigint").alias("_oc"), F.lit(0).alias("_pp"), "week_end")
    u = ev.unionByName(marks).repartition(SID)
    day = F.unix_date("_d")
    past = Window.partitionBy(SID).orderBy(day).rangeBetween(-(lookback - 1), 0)
    ahead = Window.partitionBy(SID).orderBy(day).rangeBetween(label_from, label_to)
    out = u.select(
        SID,
        "week_end",
        F.max("_pp").over(ahead).alias("_label"),
        F.sum("_nf").over(past).alias("nonfood_trips"),
        F.sum("_oc").over(past).alias("coupon_trips"),
    ).filter(F.col("week_end").isNotNull())
    label = F.coalesce(F.col("_label"), F.lit(0)).cast("int")
    if label_end is not None:
        label = F.when(F.date_add("week_end", label_to) <= to_date_lit(label_end), label)
    return out.select(SID, "week_end", label.alias("label"), F.col("nonfood_trips").cast("bigint"), F.col("coupon_trips").cast("bigint"))


def coupon_line_flags(mlines: DataFrame, food_groups=("GROCERY", "FRESH")) -> DataFrame:
    """Per member line: non-food in-store sale, other-coupon line, paper coupon."""
    nonfood = (
        (F.col("sales_ctgry_cd") == C.INSTORE)
        & (F.col("sales_qty") > 0)
        & F.col("ah1_desc").isNotNull()
        & ~F.col("ah1_desc").isin(*food_groups)
    )
    return mlines.select(
        SID,
        "purch_hdr_id",
        "purch_dt",
        F.when(nonfood, 1).otherwise(0).alias("_nonfood"),
        F.when(F.col("discount_type_cd").isin(C.DIGITAL, C.CLIPPED), 1).otherwise(0).alias("_other_coupon"),
        F.when(F.col("discount_type_cd") == C.PAPER, 1).otherwise(0).alias("_paper"),
    )


def predictor_columns(week: str = "week_end") -> dict[str, Column]:
    """Frequency group, padded spend per trip, calendar fields and recent
    shopping flag, from trailing totals at ``week``."""
    return {
        "freq_group": F.when(F.col("trips_26") == 0, "low").when(F.col("trips_12") >= 12, "high").otherwise("medium"),
        "spend_per_trip": F.when(F.col("trips_52") > 0, 1.1 * F.col("spend_52") / F.col("trips_52")),
        "week_of_year": F.weekofyear(week),
        "month": F.month(week),
        "shopped_4": F.when(F.col("trips_4") > 0, 1).otherwise(0),
    }


def derived_predictors(rolling: DataFrame) -> DataFrame:
    """The predictors of ``predictor_columns`` for each member and week."""
    return rolling.select(SID, "week_end", *[c.alias(name) for name, c in predictor_columns().items()])


def totals_around(anchors: DataFrame, date: str, events: DataFrame, day: str, totals: dict[str, tuple[str, int, int]]) -> DataFrame:
    """``anchors`` with sums over the same member's ``events`` near their ``date``.

    ``totals`` maps a new column to (event column, first day, last day), days
    counted from ``date`` and both included; without events it is 0.  Anchors
    and events are read in one pass over each member's days, so members with
    many campaigns don't repeat their events for each.
    """
    marked = anchors.withColumns({"_day": F.unix_date(date), "_anchor": F.lit(True)})
    values = sorted({c for c, _, _ in totals.values()})
    both = marked.unionByName(events.select(SID, F.unix_date(day).alias("_day"), *[F.col(c).alias(f"_{c}") for c in values]), allowMissingColumns=True)
    days = Window.partitionBy(SID).orderBy("_day")
    sums = {name: F.coalesce(F.sum(f"_{c}").over(days.rangeBetween(first, last)), F.lit(0)) for name, (c, first, last) in totals.items()}
    return both.withColumns(sums).where("_anchor").select(*anchors.columns, *totals)


def public_holidays(years: DataFrame) -> DataFrame:
    """Dates (``holiday``) of the public holidays of each ``year``.

    Fixed ones on a Saturday are moved to Friday, those on a Sunday to Monday,
    so the first of January may be observed in the year before.
    """
    day = lambda month, date: F.make_date("year", F.lit(month), F.lit(date))
    fixed = [day(1, 1), day(7, 4), day(11, 11), day(12, 25)]
    observed = [F.when(F.dayofweek(d) == 7, F.date_sub(d, 1)).when(F.dayofweek(d) == 1, F.date_add(d, 1)).otherwise(d) for d in fixed]
    nth = lambda month, weekday, n: F.date_add(F.next_day(F.date_sub(day(month, 1), 1), weekday), 7 * (n - 1))
    moving = [nth(1, "Mon", 3), nth(2, "Mon", 3), F.next_day(F.date_sub(day(6, 1), 8), "Mon"), nth(9, "Mon", 1), nth(10, "Mon", 2), nth(11, "Thu", 4)]
    return years.select(F.explode(F.array(*observed, *moving)).alias("holiday"))


def holiday_weeks(weeks: DataFrame, first_day: int = 35, last_day: int = 62) -> DataFrame:
    """Whether a public holiday lies in each week's mail window, from
    ``first_day`` to ``last_day`` after its ``week_end``; with their number and
    the earliest.

    Each holiday is dealt to the few weeks whose window holds it, so weeks and
    holidays meet by an equal key.
    """
    weeks = weeks.select("week_end").distinct()
    years = weeks.select(F.explode(F.sequence(F.year(F.date_add("week_end", first_day)), F.year(F.date_add("week_end", last_day)) + 1)).alias("year")).distinct()
    seen_from = F.explode(F.sequence(F.date_sub("holiday", last_day), F.date_sub("holiday", first_day)))
    seen = public_holidays(years).select("holiday", seen_from.alias("week_end"))
    found = weeks.join(seen, "week_end", "left").groupBy("week_end").agg(F.count("holiday").cast("int").alias("holidays"), F.min("holiday").alias("first_holiday"))
    return found.select("week_end", F.when(F.col("holidays") > 0, 1).otherwise(0).alias("holiday"), "holidays", "first_holiday")


def _decision_week(col: Column) -> Column:
    """Latest Saturday on or before the date."""
    return F.next_day(F.date_sub(col, 7), "Sat")


def training_snapshots(assignments: DataFrame, members: DataFrame, weekly: DataFrame, baskets: DataFrame, lead_days: int = 21, label_days: int = 21, trim=(0.05, 0.95)) -> DataFrame:
    """Active, mailed members at each past campaign's decision week with
    trailing-year trips and spend, the visit label, and spend trimmed to the
    campaign's exact percentile band."""
    camp = assignments.select("experiment_id", "inhome_date").distinct()
    camp = camp.withColumn("decision_week", _decision_week(F.date_sub("inhome_date", lead_days)))
    mailed = assignments.filter(F.col("mail_flag") == 1).select("experiment_id", F.col("member").alias(SID)).distinct()
    snap = mailed.join(F.broadcast(camp), "experiment_id")
    exp = members.select(SID, "mbrshp_exp_dt").dropDuplicates([SID])
    snap = snap.join(exp, SID).filter(F.col("mbrshp_exp_dt") >= F.col("decision_week"))
    feats = totals_around(snap, "decision_week", weekly, "week_end", {"spend_52": ("spend", -363, 0), "trips_52": ("trips", -363, 0)})
    b = C.distinct_baskets(baskets).filter(F.col(SID).isNotNull())
    daily = b.groupBy(SID, "purch_dt").agg(F.sum("tot_sales_amt").alias("sales")).withColumn("days", F.lit(1))
    after = {"future_spend": ("sales", 0, label_days - 1), "visit": ("days", 0, label_days - 1)}
    out = totals_around(feats, "inhome_date", daily, "purch_dt", after).withColumn("visit", F.least("visit", F.lit(1)))
    qs = exact_group_percentiles(out, "experiment_id", "spend_52", list(trim))
    out = out.join(F.broadcast(qs), "experiment_id")
    lo, hi = F.col(pct_name(trim[0])), F.col(pct_name(trim[1]))
    out = out.filter((F.col("spend_52") >= lo) & (F.col("spend_52") <= hi))
    return out.select("experiment_id", SID, "decision_week", "inhome_date", "spend_52", "trips_52", F.col("visit").cast("int"), "future_spend")


def split_train_test(df: DataFrame, test_share: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by a hash of the member id."""
    h = seeded_unit_hash(F.col(SID), seed)
    return df.filter(h >= test_share), df.filter(h < test_share)


def feature_pipeline(numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL) -> list:
    """Index strings (unseen labels kept) and assemble the feature vector."""
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    stages.append(VectorAssembler(inputCols=[*numeric, *[f"{c}_idx" for c in categorical]], outputCol="features", handleInvalid="keep"))
    return stages


def encode_features(df: DataFrame, numeric=NUMERIC, categorical=CATEGORICAL, test_share: float = 0.2, seed: int = 42):
    """Fit the feature stages on the training split; returns (model, train, test)."""
    filled = df.fillna(0, [c for c in numeric])
    train, test = split_train_test(filled, test_share, seed)
    model = Pipeline(stages=feature_pipeline(numeric, categorical)).fit(train)
    return model, model.transform(train), model.transform(test)


def _prob(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def train_visit_model(train: DataFrame, kind: str = "forest", trees: int = 50, depth: int = 6, seed: int = 42, tail_share: float = 0.1, band=(0.05, 0.95), numeric=NUMERIC, categorical=CATEGORICAL):
    """Visit classifier, then a second model trained on members whose first
    score is inside ``band`` plus a hash-drawn ``tail_share`` of each tail.
    Returns (first, second) fitted pipelines."""
    def classifier():
        if kind == "forest":
            return RandomForestClassifier(labelCol="visit", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
        return LogisticRegression(labelCol="visit", featuresCol="features", maxIter=50)

    data = train.fillna(0, list(numeric))
    first = Pipeline(stages=[*feature_pipeline(numeric, categorical), classifier()]).fit(data)
    scored = first.transform(data).withColumn("_p1", _prob())
    h = seeded_unit_hash(F.concat_ws("|", F.col(SID).cast("string"), F.col("experiment_id").cast("string")), seed)
    inside = (F.col("_p1") >= band[0]) & (F.col("_p1") <= band[1])
    sub = scored.filter(inside | (h < tail_share)).select(*data.columns)
    second = Pipeline(stages=[*feature_pipeline(numeric, categorical), classifier()]).fit(sub)
    return first, second


def score_visit(models, df: DataFrame, numeric=NUMERIC) -> DataFrame:
    """Visit probability from the second-stage model."""
    _, second = models
    out = second.transform(df.fillna(0, list(numeric)))
    return out.withColumn("probability", _prob()).drop("features", "rawPrediction", "prediction", *[c for c in out.columns if c.endswith("_idx")])


def fit_spend(train: DataFrame, target: str = "future_spend", kind: str = "forest", trees: int = 50, depth: int = 6, seed: int = 42, numeric=NUMERIC, categorical=CATEGORICAL) -> PipelineModel:
    """Spend regressor (forest or lasso)."""
    if kind == "forest":
        reg = RandomForestRegressor(labelCol=target, featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    else:
        reg = LinearRegression(labelCol=target, featuresCol="features", elasticNetParam=1.0, regParam=0.01)
    return Pipeline(stages=[*feature_pipeline(numeric, categorical), reg]).fit(train.fillna(0, list(numeric)))


def score_spend(model: PipelineModel, df: DataFrame, min_probability: float = 0.08, numeric=NUMERIC) -> DataFrame:
    """Predicted spend, 0 when the visit probability is at or below the floor."""
    out = model.transform(df.fillna(0, list(numeric)))
    return out.withColumn("predicted_spend", F.when(F.col("probability") <= min_probability, 0.0).otherwise(F.col("prediction")))


def member_folds(df: DataFrame, folds: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to ``folds`` - 1), the same for all rows of a member."""
    return df.withColumn("fold", F.floor(seeded_unit_hash(F.col(SID), seed) * folds).cast("int"))


def tune_propensity(train: DataFrame, grid: dict | None = None, folds: int = 3, seed: int = 42, numeric=NUMERIC, categorical=CATEGORICAL) -> DataFrame:
    """Mean validation AUC, and its deviation, for every combination of trees,
    depth, feature share and leaf size.

    A member's snapshots of several campaigns are much alike, so
    cross-validation keeps all rows of a member in one fold.
    """
    rf = RandomForestClassifier(labelCol="visit", featuresCol="features", seed=seed)
    grid = grid or {"numTrees": [20, 50], "maxDepth": [4, 8], "featureSubsetStrategy": ["sqrt", "0.5"], "minInstancesPerNode": [1, 20]}
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(rf.getParam(name), values)
    params = builder.build()
    validator = CrossValidator(
        estimator=Pipeline(stages=[*feature_pipeline(numeric, categorical), rf]),
        estimatorParamMaps=params,
        evaluator=BinaryClassificationEvaluator(labelCol="visit", rawPredictionCol="rawPrediction", metricName="areaUnderROC"),
        numFolds=folds,
        foldCol="fold",
        parallelism=2,
    )
    model = validator.fit(member_folds(train.fillna(0, list(numeric)), folds, seed))
    rows = [(*[str(pm[rf.getParam(n)]) for n in grid], float(auc), float(spread)) for pm, auc, spread in zip(params, model.avgMetrics, model.stdMetrics)]
    schema = ", ".join([f"{n} string" for n in grid] + ["validation_auc double", "auc_deviation double"])
    return train.sparkSession.createDataFrame(rows, schema)


def auc_with_ties(df: DataFrame, score: str = "probability", label: str = "visit") -> DataFrame:
    """Exact area under the ROC curve, ties counted half (one row)."""
    per = df.groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("_neg"),
    )
    run = running_total(per, [F.col("_s").asc()], "_neg", "_cum_neg")
    tot = per.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    part = run.select((F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_a"))
    return part.agg(F.sum("_a").alias("_a")).crossJoin(tot).select(F.try_divide(F.col("_a"), F.col("_P") * F.col("_N")).alias("auc"))


def model_metrics(scored: DataFrame, threshold: float = 0.5, score: str = "probability", label: str = "visit", buckets: int = 10) -> DataFrame:
    """AUC, accuracy, precision and recall at ``threshold``, and the observed
    rate per probability bucket, as (metric, value) rows."""
    pred = F.when(F.col(score) >= threshold, 1).otherwise(0)
    s = scored.withColumn("_pred", pred)
    cm = s.agg(
        F.avg(F.when(F.col("_pred") == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
        F.try_divide(F.sum(F.when((F.col("_pred") == 1) & (F.col(label) == 1), 1.0).otherwise(0.0)), F.sum(F.col("_pred").cast("double"))).alias("precision"),
        F.try_divide(F.sum(F.when((F.col("_pred") == 1) & (F.col(label) == 1), 1.0).otherwise(0.0)), F.sum(F.col(label).cast("double"))).alias("recall"),
    )
    auc = auc_with_ties(scored, score, label)
    base = auc.crossJoin(cm).unpivot([], ["auc", "accuracy", "precision", "recall"], "metric", "value")
    b = F.least(F.floor(F.col(score) * buckets), F.lit(buckets - 1)).cast("int")
    rates = scored.groupBy(b.alias("_b")).agg(F.avg(F.col(label).cast("double")).alias("value"))
    rates = rates.select(F.concat(F.lit("rate_"), F.col("_b").cast("string")).alias("metric"), "value")
    return base.unionByName(rates)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Median absolute error, MSE and R-squared as (metric, value) rows."""
    ev = scored.select(F.col(label).cast("double").alias("_y"), F.col(prediction).cast("double").alias("_p"))
    mean = ev.agg(F.avg("_y").alias("_m"))
    e = ev.crossJoin(F.broadcast(mean))
    agg = e.agg(
        F.percentile_approx(F.abs(F.col("_y") - F.col("_p")), 0.5, 100000).cast("double").alias("median_abs_error"),
        F.avg(F.pow(F.col("_y") - F.col("_p"), 2)).alias("mse"),
        (1 - F.sum(F.pow(F.col("_y") - F.col("_p"), 2)) / F.sum(F.pow(F.col("_y") - F.col("_m"), 2))).alias("r2"),
    )
    return agg.unpivot([], ["median_abs_error", "mse", "r2"], "metric", "value")


def feature_importances(model: PipelineModel, numeric=NUMERIC, categorical=CATEGORICAL) -> list[tuple[str, float]]:
    """(feature, importance) of the forest in a fitted pipeline (small)."""
    forest = model.stages[-1]
    names = [*numeric, *[f"{c}_idx" for c in categorical]]
    return list(zip(names, [float(x) for x in forest.featureImportances.toArray()]))


def expected_uplift(members: DataFrame, shop_rates: DataFrame | None = None, year_days: int = 364) -> DataFrame:
    """Expected extra trips and spend per member.

    Input columns: trips_52, spend_52, p (share of weeks with a trip), tenure.
    Members with under a year of tenure are annualised; extra trips =
    max(0, 1 - 3 x trips_52 / 52) x p; extra spend = extra trips x spend per
    trip, optionally scaled by the segment's treated/control shop rate."""
    t = F.col("tenure")
    scale = F.when(t.isNotNull() & (t > 0) & (t < year_days), year_days / t).otherwise(1.0)
    m = members.withColumn("_trips", F.col("trips_52") * scale).withColumn("_spend", F.col("spend_52") * scale)
    per_trip = F.when(F.col("_trips") > 0, F.col("_spend") / F.col("_trips")).otherwise(0.0)
    extra = F.greatest(F.lit(0.0), 1 - 3 * F.col("_trips") / 52.0) * F.col("p")
    out = m.withColumn("extra_trips", extra).withColumn("_per_trip", per_trip)
    if shop_rates is not None:
        out = out.join(F.broadcast(shop_rates.select("segment", F.col("rate_ratio"))), "segment", "left").withColumn(
            "_per_trip", F.col("_per_trip") * F.coalesce("rate_ratio", F.lit(1.0))
        )
    return out.select(SID, "extra_trips", (F.col("extra_trips") * F.col("_per_trip")).alias("extra_spend"))
