"""Each job with a bundled reference statement matches it on the sf0.01 tables."""

import pytest

from oracle_compare import compare_frames, duckdb_result
from offerloom.plans.catalog import jobs
from offerloom.plans.oracles import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf01, name):
    got = jobs()[name](spark, sf01).toPandas()
    want = duckdb_result(sf01, SQL[name])
    assert compare_frames(got, want) == []
