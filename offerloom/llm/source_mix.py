"""Mixing sources to target weights by repeating and thinning documents.

Sizes are summed per source, which gives each source a target and a rate of
repetition; a document is then taken as often as the whole part of its
source's rate, and once more with a probability equal to the rest, drawn from
a hash of its id and text.  The draws of a source are compared with one limit,
set where the words below it come nearest to what its target still lacks, so
small sources meet their targets too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize
from offerloom.llm.rows import set_aside

#: Words as mixing counts them: runs without blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: Draws are whole numbers of so many bits; a source's words are summed for each draw.
DRAW_BITS = 14


def word_count(text: Column | str = "text") -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` and ``rate`` to rows of (``source``, ``source_size``, ``weight``).

    Targets share out the total size by weight.  None exceeds ``most_repeats``
    times its source's size; what a source can't take goes to the others by
    weight.  Sources are few, one row each, so one window may order them all:
    those that reach their limit first come first, and the level of the rest
    follows from running sums.
    """
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.where("weight > 0")
        .withColumn("most", F.col("source_size") * most_repeats)
        .withColumn("level", left / weights)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most_repeats))).otherwise(0.0))
        .drop("most", "level")
    )


def weights_in_turn(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources, in code point order with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def copies_to_take(docs: DataFrame, weights: DataFrame | None = None, most_repeats: float = 3.0, seed: int = 42) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    ``weights`` holds (``source``, ``weight``); without it sources weigh 1, 2
    and 3 in turn, and with it a source that it lacks is left out.  Equal
    seeds give equal copies in any rerun; rows equal in id and text share
    their draw.  A null text has size 0, a null source is a source, and of a
    source without words nothing is taken.  Columns named like the added ones
    are replaced.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("size", word_count())
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - DRAW_BITS)
    drawn = materialize(docs.groupBy("source", draw.alias("draw")).agg(F.sum("size").alias("words")))
    sizes = drawn.groupBy("source").agg(F.sum("words").alias("source_size"))
    if weights is None:
        sizes = weights_in_turn(sizes)
    else:
        weights = weights.select(F.col("source").alias("_source"), "weight")
        sizes = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = source_targets(sizes, most_repeats).select(F.col("source").alias("_source"), "source_size", "target", F.col("rate").alias("_rate"))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    up_to = F.sum("words").over(Window.partitionBy("_source").orderBy("draw"))
    lacking = (F.col("_rate") - F.floor("_rate")) * F.col("source_size")
    limits = drawn.join(plan, same_source).withColumn("_nearer", up_to - F.col("words") / 2 < lacking)
    limits = limits.groupBy("_source", "source_size", "target", "_rate").agg(F.max(F.when(F.col("_nearer"), F.col("draw"))).alias("_limit"))
    # written first, so that Spark knows its size and leaves the texts where they are if it is small
    return (
        docs.join(materialize(limits), same_source)
        .withColumn("copies", (F.floor("_rate") + F.coalesce(draw <= F.col("_limit"), F.lit(False)).cast("int")).cast("int"))
        .drop("_source", "_rate", "_limit")
    )


def mixed(docs: DataFrame, weights: DataFrame | None = None, most_repeats: float = 3.0, seed: int = 42) -> DataFrame:
    """``docs`` in their new proportions: each document repeated or left out."""
    docs, columns = set_aside(docs, ["doc_id", "text", "source"])
    taken = copies_to_take(docs, weights, most_repeats, seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns)
