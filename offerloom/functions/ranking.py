"""Top-k per group and exact global ranks without a single-task window.

``top_k`` is the usual ``row_number() <= k`` over a partitioned window; Spark
plans it with a window group limit, so each group keeps at most k rows
before the final sort.

``global_position`` gives every row its 0-based position in a total order
over the whole table.  An unpartitioned window would pull the table into one
task; instead the table is range-partitioned on the order, numbered inside
each partition, materialised once (reliable checkpoint) so that the partition
layout is fixed, and shifted by the row counts of the preceding partitions.
The only data on the driver is one count per partition.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def top_k(df: DataFrame, by, order, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``; add 1-based ``rank_col``."""
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, by, order) -> DataFrame:
    """The first row of each ``by`` group in ``order``."""
    return top_k(df, by, order, 1, "_first_rank").drop("_first_rank")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder from ``spark.checkpoint.dir``.

    Only a session within one process may lack the setting; it gets a fresh
    temporary folder.  A cluster must name a folder that its machines share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master == "local" or sc.master.startswith("local["):
        folder = tempfile.mkdtemp(prefix="offerloom-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``materialize`` wrote, if its session still runs."""
    if spark.sparkContext._jsc is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once as Parquet under the shared
    checkpoint folder and reading it back.

    The plan runs once (a reliable RDD checkpoint of an uncached plan would
    run it twice), the result survives executor loss, and the re-read table
    carries file statistics for adaptive planning.  The table is deleted when
    the process ends.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/offerloom-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    atexit.register(_delete, spark, path)
    return spark.read.parquet(path)


def global_position(
    df: DataFrame, order: Sequence, pos_col: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add the 0-based position of each row in ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique key) so that the
    result is repeatable.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # such an id holds the partition above its lower 33 bits and the row's place in it below
    numbered = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumns({"_part": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND(2**33 - 1)}).drop("_id")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # one row per partition: a proven size bound for the broadcast
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def _cumsum_batches(value_col: str):
    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carried = 0.0
        for batch in batches:
            n = batch.num_rows
            vals = pc.fill_null(batch.column(value_col).cast(pa.float64()), 0.0)
            cum = pc.add(pc.cumulative_sum(vals), carried) if n else pa.array([], type=pa.float64())
            if n:
                carried = cum[n - 1].as_py()
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array([part] * n, type=pa.int32()), cum],
                names=list(batch.schema.names) + ["_part", "_cum"],
            )

    return run


def running_total(df: DataFrame, order: Sequence, value_col: str, out: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Running sum of ``value_col`` in ``order`` over the whole table
    (current row included), computed per range partition and shifted by the
    totals of the preceding partitions."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType(ranged.schema.fields + [T.StructField("_part", T.IntegerType()), T.StructField("_cum", T.DoubleType())])
    summed = materialize(ranged.mapInArrow(_cumsum_batches(value_col), schema))
    totals = summed.groupBy("_part").agg(F.sum(F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0.0)).alias("_offset"))
    return (
        summed.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_cum"))
        .drop("_part", "_cum", "_offset")
    )


def equal_count_groups(pos, n, groups: int) -> Column:
    """1-based group of 0-based position ``pos`` among ``n`` rows cut into
    ``groups`` equal-count groups (sizes differ by at most 1, larger first)."""
    pos = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(n) if isinstance(n, str) else F.lit(n) if not isinstance(n, Column) else n
    q = F.floor(n / groups)
    r = n - q * groups
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
