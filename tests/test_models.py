"""Held-out quality of the fitted models on the sf0.01 tables."""

from pyspark.sql import functions as F

from offerloom.operators import propensity as PM
from offerloom.operators import recommend as R
from offerloom.plans import models
from offerloom.plans.models import TRAIN_AS_OF, ModelInputs


def test_als_ranks_later_purchases_at_least_as_well_as_popularity(spark, sf01):
    c = ModelInputs(spark, sf01)
    scores = models.train_als(spark, sf01)
    later = R.later_purchases(c.mlines, TRAIN_AS_OF)
    als_map = R.ranking_metrics(scores, later).first()["map_10"]
    pop = c.matrix(TRAIN_AS_OF).groupBy("ah5_cd").agg(F.count(F.lit(1)).cast("double").alias("score"))
    pairs = scores.select("mbrshp_sid").distinct().crossJoin(pop)
    pop_map = R.ranking_metrics(pairs, later).first()["map_10"]
    assert als_map >= pop_map


def test_visit_model_beats_a_trips_baseline(spark, sf01):
    c = ModelInputs(spark, sf01)
    scored = models.visit_model(spark, sf01)
    labels = c.snapshot_features.select("experiment_id", "mbrshp_sid", "visit", "trips_52")
    j = scored.join(labels, ["experiment_id", "mbrshp_sid"])
    auc = PM.auc_with_ties(j).first()["auc"]
    baseline = PM.auc_with_ties(j.withColumn("probability", F.col("trips_52").cast("double"))).first()["auc"]
    assert auc >= 0.6 and auc > baseline


def test_predicted_spend_beats_the_training_mean(spark, sf01):
    c = ModelInputs(spark, sf01)
    pred = models.predicted_spend(spark, sf01)
    train, test = PM.split_train_test(c.visit_scores)
    mean = train.agg(F.avg("future_spend")).first()[0]
    t = pred.join(test.select("experiment_id", "mbrshp_sid", "future_spend"), ["experiment_id", "mbrshp_sid"])
    m = {r["metric"]: r["value"] for r in PM.regression_metrics(t, "future_spend", "predicted_spend").collect()}
    naive = t.agg(F.percentile(F.abs(F.col("future_spend") - F.lit(mean)), 0.5)).first()[0]
    assert m["r2"] > 0 and m["median_abs_error"] < naive


def test_normalised_interactions_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(1, "a", 4), (1, "b", 2), (2, "a", 3)], "mbrshp_sid long, ah5_cd string, trips long")
    found = R.normalize_interactions(rows.mapInArrow(counted, rows.schema), None).collect()
    assert len(found) == 3 and read.value == 3


def test_ranking_metrics_of_known_ranks(spark):
    scored = spark.createDataFrame([(1, "a", 0.9), (1, "b", 0.5), (1, "c", 0.1), (2, "a", 0.5)], "mbrshp_sid long, ah5_cd string, score double")
    actual = spark.createDataFrame([(1, "b", 1)], "mbrshp_sid long, ah5_cd string, actual int")
    found = R.ranking_metrics(scored, actual, 2).first()
    assert found["map_2"] == 0.5 and found["percentile_rank"] == 0.5
    assert abs(found["rmse"] - ((0.81 + 0.25 + 0.01 + 0.25) / 4) ** 0.5) < 1e-12


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "probability double, visit int")
    assert PM.auc_with_ties(df).first()["auc"] == (1.0 + 1.0 + 0.5 + 1.0) / 4


def test_slate_reads_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, 10, "a"), (1, 10, "a"), (1, 11, "a"), (1, 11, "b"), (2, 12, "b")]
    lines = spark.createDataFrame(rows, "mbrshp_sid long, purch_hdr_id long, ah5_cd string")
    lines = lines.selectExpr("*", "'03' AS sales_ctgry_cd", "1.0D AS sales_qty", "1 AS qty_in_units", "date'2019-06-01' AS purch_dt")
    items = spark.createDataFrame([("a",), ("b",), ("c",)], "ah5_cd string")
    slate = R.member_category_slate(lines.mapInArrow(counted, lines.schema), items)
    found = {(r["mbrshp_sid"], r["ah5_cd"]): (r["cat_trips"], r["all_trips"], r["pen"]) for r in slate.collect()}
    assert found == {(1, "a"): (2, 2, 0.5), (1, "b"): (1, 2, 1.0), (1, "c"): (0, 2, 0.0), (2, "a"): (0, 1, 0.5), (2, "b"): (1, 1, 1.0), (2, "c"): (0, 1, 0.0)}
    assert read.value == len(rows)
