"""A whole campaign over the small tables: layouts, delivery and measurement."""

import pytest
from offerloom.plans import campaign


def test_layouts_go_to_test_cells_in_turn(spark):
    cells = spark.createDataFrame([(c,) for c in (7, 5, 6, 8, 5)], "cell_id long")
    assert sorted(map(tuple, campaign.own_layouts(cells).collect())) == [(5, "L_CONTROL"), (6, "L_BOUGHT"), (7, "L_SCORED"), (8, "L_BOUGHT")]


def test_counterfactuals_come_from_the_measured_experiments_cells(spark, sf001, tmp_path):
    campaign.measurement_tables(spark, sf001, out=str(tmp_path))
    past = spark.read.parquet(f"{sf001}/past_assignments.parquet").filter("experiment_id = 9008").select("member", "cell_id").distinct()
    other = spark.read.parquet(f"{tmp_path}/counterfactual").select("member", "cell_id", "construct").distinct()
    assert other.join(past, ["member", "cell_id"], "left_anti").count() == 0
    assert other.select("member").distinct().count() == past.count()
    own = other.join(campaign.own_layouts(past), "cell_id").filter("construct = own")
    assert own.count() == 0
