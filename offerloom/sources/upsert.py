"""Upserts into history tables and unions of feeds with differing columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_with_audit(
    existing: DataFrame, incoming: DataFrame, keys, run_name: str
) -> tuple[DataFrame, DataFrame]:
    """Replace every existing row whose ``keys`` occur in ``incoming``.

    Returns ``(merged, removed)``: merged = distinct existing rows without the
    incoming keys plus all incoming rows; removed = the replaced rows with a
    ``run_name`` column, for the side log.  Rows of other keys are untouched.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    existing = existing.dropDuplicates()
    incoming = incoming.select(existing.columns).dropDuplicates()
    incoming_keys = incoming.select(keys).distinct()
    kept = existing.join(incoming_keys, keys, "left_anti")
    removed = existing.join(incoming_keys, keys, "left_semi").withColumn("run_name", F.lit(run_name))
    merged = kept.unionByName(incoming).dropDuplicates()
    return merged, removed


def union_feeds(dfs, shared_only: bool = False) -> DataFrame:
    """Union by column name; missing columns are null-filled, or with
    ``shared_only`` only the columns every input has are kept."""
    dfs = list(dfs)
    if shared_only:
        shared = [c for c in dfs[0].columns if all(c in d.columns for d in dfs[1:])]
        dfs = [d.select(shared) for d in dfs]
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
