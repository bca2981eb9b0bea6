"""Incremental merge of daily basket deliveries into the conformed basket table.

Deliveries land as Parquet files in a folder (one or more files per feed
date, possibly holding baskets of any earlier week).  A Structured Streaming
file source picks them up as they arrive; each micro-batch is merged into
the conformed table with ``foreachBatch``:

* the batch is reduced to one row per basket, keeping the earliest feed date;
* only the week partitions the batch touches are read back, merged and
  rewritten (dynamic partition overwrite), so a late delivery costs the size
  of the weeks it touches, not of the table;
* the merge is a commutative, idempotent reduction (min feed date, exact
  repeats once), so replaying a batch after a restart, processing a delivery
  twice, or processing deliveries out of order gives the same table.

The streaming checkpoint records which delivery files were processed, so a
stopped job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerloom.functions.dates import to_date_lit, week_end
from offerloom.functions.ranking import materialize
from offerloom.operators.conform import DATA_START
from offerloom.sources.feeds import path_exists

MERGED_DDL = (
    "purch_hdr_id bigint, mbrshp_sid bigint, site_nbr int, purch_dt date, tot_sales_amt double, "
    "feed_dt date, late_days int, week_end date"
)
KEY = "purch_hdr_id"
ATTRS = ("mbrshp_sid", "site_nbr", "purch_dt", "tot_sales_amt")


def _reduce(rows: DataFrame) -> DataFrame:
    """One row per basket: the earliest delivery's copy."""
    best = rows.groupBy(KEY).agg(
        F.min_by(F.struct(*ATTRS, "feed_dt"), F.struct("feed_dt", *ATTRS)).alias("_r")
    )
    out = best.select(KEY, *[F.col(f"_r.{c}").alias(c) for c in ATTRS], F.col("_r.feed_dt").alias("feed_dt"))
    return out.select(
        KEY,
        *ATTRS,
        "feed_dt",
        F.datediff("feed_dt", "purch_dt").cast("int").alias("late_days"),
        week_end("purch_dt").alias("week_end"),
    )


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge one batch of delivered basket rows into the table at ``table_path``."""
    new = _reduce(batch.filter(F.col("purch_dt") >= to_date_lit(DATA_START)).dropDuplicates())
    new = materialize(new)
    touched = new.select("week_end").distinct()
    if path_exists(spark, table_path):
        schema = T.StructType.fromDDL(MERGED_DDL)
        old = spark.read.schema(schema).parquet(table_path).join(F.broadcast(touched), "week_end", "left_semi")
        merged = _reduce(old.select(KEY, *ATTRS, "feed_dt").unionByName(new.select(KEY, *ATTRS, "feed_dt")))
    else:
        merged = new
    # materialise before overwriting the partitions it was read from
    merged = materialize(merged)
    (
        merged.select(*T.StructType.fromDDL(MERGED_DDL).names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("week_end")
        .parquet(table_path)
    )


def merge_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    table_path: str,
    checkpoint_path: str,
    delivery_schema: T.StructType,
    files_per_batch: int = 1,
):
    """Start the streaming merge; returns the ``StreamingQuery``.

    Uses an available-now trigger: every delivery present is processed in
    batches of ``files_per_batch`` files and the query stops; run it again
    when new deliveries arrive.
    """
    stream = (
        spark.readStream.schema(delivery_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(deliveries_path)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, _epoch: merge_batch(spark, df, table_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged basket table."""
    schema = T.StructType.fromDDL(MERGED_DDL)
    return spark.read.schema(schema).parquet(table_path).select(
        KEY, "mbrshp_sid", "site_nbr", "purch_dt", "week_end", "tot_sales_amt", "feed_dt", "late_days"
    )
