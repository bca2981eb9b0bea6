"""Comparing rows within groups of any size, and joining groups that touch.

Rows that share a key are compared in one task.  A key held by very many rows
is cut into blocks, and every pair of blocks is one task, so no task holds
more than two blocks and no pair of rows is missed.  Tasks report links as
small trees (each row with the smallest id it reaches), never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.ranking import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def redealt(df: DataFrame) -> DataFrame:
    """``df`` without its known partitioning.

    A join then shuffles both of its sides, which lets adaptive execution
    split the partitions of a key that many rows share.
    """
    return df.coalesce(1_000_000)


def in_blocks(df: DataFrame, keys: Sequence[str], row_id: str, block_rows: int) -> DataFrame:
    """Rows of keys held by two rows or more, dealt to pairs of blocks.

    Adds ``block`` (the row's own) and ``low`` and ``high`` (the pair of
    blocks that a copy of the row goes to).  A key of up to ``block_rows``
    rows has the single pair (0, 0).
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows)
    return (
        df.join(redealt(sizes), list(keys))
        .withColumn("block", F.pmod(F.xxhash64(row_id), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_rows", "_other")
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], compare: Callable[[dict[str, np.ndarray]], tuple], schema: str
) -> DataFrame:
    """``compare`` applied to the rows of each key, many small keys to a task.

    Rows are sorted by key within partitions and cut where the key changes.
    ``compare`` takes the columns of one key as arrays and returns the columns
    of ``schema`` as arrays, so a key of two rows costs microseconds.
    """
    keys, names = list(keys), [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[dict[str, np.ndarray]] = []

        def done() -> tuple:
            return compare(kept[0] if len(kept) == 1 else {c: np.concatenate([k[c] for k in kept]) for c in kept[0]})

        for batch in batches:
            if not len(batch):
                continue
            columns = {c: batch[c].to_numpy() for c in batch.columns}
            new = np.zeros(len(batch), bool)
            new[0] = not kept or any(kept[-1][c][-1] != columns[c][0] for c in keys)
            for c in keys:
                new[1:] |= columns[c][1:] != columns[c][:-1]
            starts, found = np.flatnonzero(new), []
            for start, end in zip([0, *starts], [*starts, len(batch)]):
                if new[start] and kept and end > start:
                    found.append(done())
                    kept.clear()
                if end > start:
                    kept.append({c: v[start:end] for c, v in columns.items()})
            if found:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
        if kept:
            yield pd.DataFrame(dict(zip(names, done())))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def smallest_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one it reaches over the given links."""
    reached = np.arange(n)
    while len(left):
        least = np.minimum(reached[left], reached[right])
        before = reached.copy()
        np.minimum.at(reached, left, least)
        np.minimum.at(reached, right, least)
        reached = reached[reached]
        if (before == reached).all():
            break
    return reached


def _state(links: DataFrame) -> tuple:
    """Number of links and sum of their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node reachable.  Each round first ties every
    node's larger neighbours to its smallest one, then its smaller ones; the
    links shrink to one star for each component in a few rounds.  Links to
    oneself or to null are left out.
    """
    links = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        links = both.where("b > a").join(redealt(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = checkpointed(
            links.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*")
            .where("a <> b")
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
