import hashlib
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import offerloom.llm
from offerloom.llm.line_duplicates import drop_repeated_lines

SQL = os.path.join(os.path.dirname(offerloom.llm.__file__), "line_duplicates.sql")


def kept(df):
    return {r.doc_id: r.text for r in drop_repeated_lines(df).collect()}


def test_shared_lines_stay_in_the_first_document_only(documents):
    rows = [(1, "A shared line\nown words here"), (2, "  a SHARED line\t\nshort\nmore own words"), (3, "short\nA shared line\nA shared line")]
    assert kept(documents(rows)) == {1: rows[0][1], 2: "short\nmore own words", 3: "short"}


def test_odd_rows(documents):
    line = "a line that documents share"
    rows = [(1, None), (2, ""), (3, line), (4, line), (4, line), (None, line), (5, "\n".join([line] * 20_000)), (6, "\n\n")]
    found = drop_repeated_lines(documents(rows).withColumn("dropped", F.lit("mine"))).collect()
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in found)
    assert got == [(0, line, 1, 0), (1, "", 1, 0), (2, "", 1, 0), (3, line, 1, 0), (4, "", 1, 1), (4, "", 1, 1), (5, "", 20_000, 20_000), (6, "\n\n", 3, 0)]
    assert all(r.dropped == "mine" for r in found)
    assert kept(documents([])) == {}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_result_equals_sql(spark, size):
    path = os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet")
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        want = {row[0]: row[1:] for row in db.sql(open(SQL).read()).fetchall()}
    found = drop_repeated_lines(spark.read.parquet(path)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == want
