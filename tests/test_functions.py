"""Shared expressions: weeks, card numbers, hashes, global ranks."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from offerloom.functions import clean_card_number, equal_count_groups, global_position, seeded_unit_hash, week_end
from offerloom.functions.ranking import running_total


def test_week_end_is_the_saturday_of_the_week(spark):
    days = [dt.date(2019, 6, 23) + dt.timedelta(days=i) for i in range(-3, 10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", week_end("d").alias("w")).collect()}
    for d in days:
        want = d + dt.timedelta(days=(5 - d.weekday()) % 7)
        assert got[d] == want and want.weekday() == 5


def test_card_numbers_are_trimmed_padded_or_nulled(spark):
    # made-up card numbers, including malformed ones
    rows = [(" 1234",), ("00000001234",), ("12a4",), ("",), (None,), ("123456789012",), ("40999999999 ",)]
    df = spark.createDataFrame(rows, "raw string")
    got = [r[0] for r in df.select(clean_card_number("raw")).collect()]
    assert got == ["00000001234", "00000001234", None, None, None, None, "40999999999"]


def test_seeded_hash_matches_python_sha256(spark):
    df = spark.createDataFrame([(i,) for i in (1, 42, 40999999999)], "x bigint")
    got = [r[0] for r in df.select(seeded_unit_hash(F.col("x"), 42)).collect()]
    want = [int(hashlib.sha256(f"42|{x}".encode()).hexdigest()[:8], 16) / 2**32 for x in (1, 42, 40999999999)]
    assert got == want


def test_global_position_equals_a_sort(spark):
    random.seed(7)
    rows = [(i, random.choice([0.0, 1.5, 2.0, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    got = {r["id"]: r["pos"] for r in global_position(df, [F.col("v").asc_nulls_first(), F.col("id")], "pos", partitions=7).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0.0, r[0]))
    assert got == {r[0]: i for i, r in enumerate(order)}


def test_running_total_equals_a_cumulative_sum(spark):
    rows = [(i, float(i % 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, v double")
    got = {r["id"]: r["run"] for r in running_total(df, [F.col("id")], "v", "run", partitions=5).collect()}
    acc = 0.0
    for i, v in rows:
        acc += v
        assert got[i] == acc


def test_equal_count_groups_put_larger_groups_first(spark):
    df = spark.range(23).withColumn("g", equal_count_groups(F.col("id"), 23, 5))
    sizes = [r["count"] for r in df.groupBy("g").count().orderBy("g").collect()]
    assert sizes == [5, 5, 5, 4, 4]
