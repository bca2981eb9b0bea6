"""Joins that keep the number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize


class RowsChanged(RuntimeError):
    """Raised when a join changed the number of rows."""


def attach_source(df: DataFrame, source: DataFrame, keys: dict[str, str], columns: Sequence[str], fill: dict | None = None) -> DataFrame:
    """``df`` with ``columns`` of one ``source`` row for each key.

    ``keys`` maps key columns of ``df`` to those of ``source``.  Of several
    source rows with a key, that whose text has the smallest SHA-256 is taken,
    whole, so the choice depends on content only and a key with very many rows
    is reduced before the shuffle.  The text joins all columns of ``source``
    by ``||``, with ``__null__`` for nulls.  ``fill`` replaces nulls.  Stops
    when the number of rows changed.
    """
    text = F.concat_ws("||", *[F.coalesce(F.col(c).cast("string"), F.lit("__null__")) for c in source.columns])
    one = source.groupBy(*[F.col(theirs).alias(f"_{ours}") for ours, theirs in keys.items()])
    one = one.agg(F.min_by(F.struct(*columns), F.sha2(text, 256)).alias("_source"))
    same = [F.col(ours) == F.col(f"_{ours}") for ours in keys]
    out = df.join(one, same, "left").select(*df.columns, *[F.col(f"_source.{c}").alias(c) for c in columns])
    out = materialize(out.fillna(fill) if fill else out)
    before, after = df.count(), out.count()
    if before != after:
        raise RowsChanged(f"{before} rows became {after}")
    return out


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to as many tasks as shuffles have, whatever its size.

    Rows that are about to multiply, or that compress well, look too small to
    Spark, which would gather them in a few tasks.  It never merges partitions
    of a given number, but drops such a step after a grouping by the same key
    into as many; one partition more keeps it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1, key)
