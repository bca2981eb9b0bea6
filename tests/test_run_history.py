"""Statistics kept between runs, and what a run is compared with."""

import pytest
from pyspark.sql import functions as F

from offerloom.operators import quality as Q


@pytest.fixture
def run(spark, tmp_path):
    """Runs the suite over a table of so many rows and their amounts; returns {subject: passed}."""

    def go(name, rows, amount, **more):
        df = spark.range(rows).withColumn("amount", F.lit(float(amount)))
        statistics = Q.statistics_of(df, "sales", {"rows": F.count(F.lit(1)), "amount": F.sum("amount"), **more.pop("extra", {})})
        found = Q.run_checks(log_path=str(tmp_path / "log"), run=name, statistics=statistics, **more)
        return {r.subject: r.passed for r in found.collect()}

    return go


def test_a_shifted_run_fails_and_never_becomes_the_baseline(run, spark, tmp_path):
    assert run("2019-06-01", 100, 10) == {"sales.rows": 1, "sales.amount": 1}
    assert run("2019-06-08", 103, 10) == {"sales.rows": 1, "sales.amount": 1}
    assert run("2019-06-15", 103, 20) == {"sales.rows": 1, "sales.amount": 0}
    assert run("2019-06-22", 103, 20) == {"sales.rows": 1, "sales.amount": 0}  # compared with June 8 again
    assert run("2019-06-29", 107, 10) == {"sales.rows": 1, "sales.amount": 1}
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 10 and {r.run for r in log.filter("run_passed = 0").collect()} == {"2019-06-15", "2019-06-22"}
    assert {r.expected for r in log.filter("run = '2019-06-22' AND subject = 'sales.amount'").collect()} == {1030.0}


def test_a_repeated_run_is_not_its_own_baseline(run):
    run("1", 100, 10)
    run("2", 104, 10)
    assert run("2", 200, 10)["sales.rows"] == 0
    assert run("3", 104, 10)["sales.rows"] == 1  # the last try of run 2 failed, so run 1 counts
    assert run("4", 200, 10)["sales.rows"] == 0


def test_statistics_may_come_but_not_go(run):
    run("1", 10, 1)
    assert run("2", 10, 1, extra={"largest": F.max("amount")})["sales.largest"] == 1
    assert run("3", 10, 1)["sales.largest"] == 0


def test_other_checks_and_errors_count_for_the_run(run, spark):
    bad = spark.range(1).select(*Q.result("rule", "x", 1.0, 0.0, False))
    with pytest.raises(Q.CheckFailed):
        run("1", 100, 10, results=bad, raise_on_fail=True)
    assert run("2", 500, 10)["sales.rows"] == 1  # nothing passed before


def test_totals_against_a_source_table(spark):
    totals = lambda rows: Q.statistics_of(spark.range(rows), "t", {"rows": F.count(F.lit(1)), "zero": F.lit(0)})
    assert {r.subject: r.passed for r in Q.check_totals(totals(100), totals(90), {"t.rows": 0.2}).collect()} == {"t.rows": 1, "t.zero": 1}
    assert {r.subject: r.passed for r in Q.check_totals(totals(100), totals(90)).collect()} == {"t.rows": 0, "t.zero": 1}
