"""Feed readers and table writers.

Raw feeds arrive as delimited text (any separator, optional header, quoted
multi-line fields) or as Parquet.  ``read_feed`` reads every field as text
and applies the declared types with ``try_cast``, so a malformed value
becomes null instead of failing the job under ANSI mode; the data-quality
checks then report columns that cast to all nulls.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerloom.functions.dates import as_date, to_date_lit, week_end


def _try_cast(col: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.col(col)
    if isinstance(dtype, T.DateType):
        return F.coalesce(
            F.try_to_date(F.trim(F.col(col)), "yyyy-MM-dd"),
            F.try_to_date(F.trim(F.col(col)), "yyyyMMdd"),
        )
    return F.trim(F.col(col)).try_cast(dtype)


def read_feed(
    spark: SparkSession,
    paths,
    schema: T.StructType,
    fmt: str = "csv",
    sep: str = "|",
    header: bool = False,
    multiline: bool = False,
    where=None,
    dedupe: bool = True,
    partition_key: str | None = None,
) -> DataFrame:
    """Read a feed with its declared schema.

    Text feeds are read as strings and cast with ``try_cast``; Parquet feeds
    are cast column by column.  ``where`` filters after casting; ``dedupe``
    drops exact repeated rows.  With ``partition_key`` the table is hash
    partitioned on that key first, so the de-duplication and a later join on
    the key share one shuffle.
    """
    if isinstance(paths, str):
        paths = [paths]
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
        raw = (
            spark.read.schema(text_schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("multiLine", str(multiline).lower())
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(paths)
        )
        df = raw.select([_try_cast(f.name, f.dataType).alias(f.name) for f in schema])
    elif fmt == "parquet":
        raw = spark.read.parquet(*paths)
        df = raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    else:
        raise ValueError(f"unknown feed format {fmt!r}")
    if where is not None:
        df = df.filter(where)
    if partition_key:
        df = df.repartition(partition_key)
    if dedupe:
        df = df.dropDuplicates()
    return df


def write_table(
    df: DataFrame,
    path: str,
    formats=("parquet",),
    partition_by=None,
    mode: str = "errorifexists",
    single_file: bool = False,
    archive_date: _dt.date | None = None,
    csv_sep: str = "|",
    whole_table: bool = False,
) -> list[str]:
    """Write ``df`` as Parquet, delimited text, or both.

    The default mode refuses to overwrite an existing table; pass
    ``mode="overwrite"`` to force.  Partitioned writes use dynamic partition
    overwrite so only the partitions present in ``df`` are replaced, unless
    ``df`` is the ``whole_table``.
    ``single_file`` gives one output file (only for small results such
    as a mail file).  With ``archive_date`` a dated copy is written beside
    the table.  Returns the written paths.
    """
    if isinstance(formats, str):
        formats = (formats,)
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    out = df.repartition(1) if single_file else df  # a coalesce would put the joins before it in one task too
    targets = [path]
    if archive_date is not None:
        targets.append(f"{path.rstrip('/')}_{as_date(archive_date):%Y%m%d}")
    written = []
    for target in targets:
        for fmt in formats:
            dest = target if len(formats) == 1 else f"{target.rstrip('/')}/{fmt}"
            writer = out.write.mode(mode)
            if partition_by:
                writer = writer.option("partitionOverwriteMode", "static" if whole_table else "dynamic").partitionBy(*partition_by)
            if fmt == "parquet":
                writer.parquet(dest)
            elif fmt == "csv":
                writer.option("sep", csv_sep).option("header", "true").csv(dest)
            else:
                raise ValueError(f"unknown output format {fmt!r}")
            written.append(dest)
    return written


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark finds it in; an
    error of that file system is raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def require_new(spark: SparkSession, path: str) -> None:
    """Stop before any work when there is a table at ``path`` already."""
    if path_exists(spark, path):
        raise FileExistsError(path)


def latest_delivery(df: DataFrame, run_date, max_age_days: int = 7, date_col: str = "feed_dt") -> DataFrame:
    """One row: newest delivery date on or before ``run_date``, its age and freshness."""
    r = to_date_lit(run_date)
    latest = df.filter(F.col(date_col) <= r).agg(F.max(date_col).alias("latest"))
    age = F.datediff(r, F.col("latest"))
    return latest.select(
        "latest",
        age.cast("int").alias("age_days"),
        F.when(F.col("latest").isNotNull() & (age <= max_age_days), 1).otherwise(0).alias("fresh"),
    )


class StaleFeedError(RuntimeError):
    """Raised when a feed is missing or older than its allowed age."""


def require_fresh(status: DataFrame, name: str = "feed") -> None:
    """Stop the load when the ``latest_delivery`` status is not fresh."""
    row = status.first()
    if row is None or not row["fresh"]:
        raise StaleFeedError(f"{name}: no delivery fresh enough ({row})")


def latest_dated_files(spark: SparkSession, pattern: str, run_date, max_age_days: int = 7) -> list[str]:
    """Paths of the newest delivery among the files that match ``pattern``.

    A delivery is all files with the same date, written yyyyMMdd after ``_``,
    ``-`` or ``.`` in the name of the file or of a folder above it.  Those
    after ``run_date`` are ignored.  Stops when there is none, or when the
    newest is more than ``max_age_days`` old.  Only the listing is read.
    """
    dated = F.try_to_date(F.regexp_extract("path", r"[_.-](\d{8})(?=[/._]|$)", 1), "yyyyMMdd")
    listed = spark.read.format("binaryFile").load(pattern).select("path", dated.alias("date")).filter(F.col("date") <= to_date_lit(run_date))
    best = listed.groupBy("date").agg(F.collect_list("path").alias("paths")).orderBy(F.desc("date")).first()
    if best is None:
        raise StaleFeedError(f"no delivery matching {pattern}")
    age = (as_date(run_date) - best["date"]).days
    if age > max_age_days:
        raise StaleFeedError(f"the newest delivery matching {pattern} is {age} days old")
    return sorted(best["paths"])


#: What Spark calls a field without any text; not a text that a feed could hold.
NO_FIELD = "\x00null\x00"
#: How delimited feeds are written and read, so that every text survives: quotes are doubled, and only an unquoted empty field is null.
DELIMITED = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd"}


def read_delimited(spark: SparkSession, paths: Sequence[str], schema: T.StructType, key: str, sep: str = "|") -> DataFrame:
    """Records of delimited text files with a header, in the types of ``schema``.

    Texts may hold line breaks, separators and quotes, if quoted.  A record
    whose values don't fit their types, or that has too few or too many
    fields, is broken: ``broken`` is 1, ``raw`` holds the record's full text,
    and all columns but ``key`` are null.  Every record gives one row.  A file
    is read by one task, as a line break may lie within a record.
    """
    full = T.StructType([*schema.fields, T.StructField("raw", T.StringType())])
    reader = spark.read.schema(full).options(**DELIMITED, sep=sep, header="true", enforceSchema="false", multiLine="true", mode="PERMISSIVE", nullValue=NO_FIELD, emptyValue="")
    rows = reader.option("columnNameOfCorruptRecord", "raw").csv(list(paths))
    good = F.col("raw").isNull()
    columns = [F.col(c) if c == key else F.when(good, F.col(c)).alias(c) for c in schema.names]
    return rows.select(*columns, F.when(good, 0).otherwise(1).alias("broken"), "raw")


def read_snapshot(df: DataFrame, as_of, date_col: str = "purch_dt") -> DataFrame:
    """Rows of the week containing ``as_of``, or of the newest earlier week with rows.

    Adds ``week_end``.  The target week is one small aggregate, joined back
    as a broadcast scalar, so the filter stays a plain predicate on the scan.
    """
    a = to_date_lit(as_of)
    stamped = df.withColumn("week_end", week_end(date_col))
    target = stamped.filter(F.col(date_col) <= F.next_day(F.date_sub(a, 1), "Sat")).agg(
        F.max(F.when(F.col("week_end") == week_end(a), F.col("week_end"))).alias("_this"),
        F.max(F.when(F.col(date_col) <= a, F.col("week_end"))).alias("_prev"),
    ).select(F.coalesce("_this", "_prev").alias("_target"))
    return stamped.join(F.broadcast(target), F.col("week_end") == F.col("_target")).drop("_target")
