"""Lines that repeat across documents, kept only where they occur first.

All work is done by DataFrame functions: lines are exploded and hashed, the
documents of each hash are aggregated before any shuffle, and the documents
are put together again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.groups import redealt
from offerloom.llm.rows import set_aside

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What lines are compared by: no blanks at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    A shared line stays in the document with the smallest ``doc_id`` that
    holds it, as often as it occurs there.  Lines whose key has fewer than
    ``min_chars`` characters always stay.  Adds ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line and comes back
    empty.  Rows without ``doc_id`` keep all lines and count for no other row;
    a row that repeats a document exactly loses what that document loses.
    Columns named like the added ones are replaced.
    """
    docs, columns = set_aside(docs.drop("n_lines", "n_dropped"), ["doc_id", "text"])
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    keys = F.transform(F.split("text", "\n"), line_key)
    # two 64-bit hashes, so that no two lines of any corpus meet by chance
    hashes = F.transform(keys, lambda k: F.struct(F.length(k).alias("chars"), F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2")))
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), hashes.alias("lines"))
    lines = named.select("doc_id", F.explode(F.array_distinct("lines")).alias("line")).where(f"line.chars >= {min_chars}")
    shared = (
        lines.groupBy("line.h1", "line.h2")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count(F.lit(1)).alias("n_docs"))
        .where(f"first_doc < last_doc AND n_docs >= {min_docs}")
    )
    dropped = (
        named.select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
        .where(f"line.chars >= {min_chars}")
        .select("doc_id", "text_hash", "position", "line.h1", "line.h2")
        .join(redealt(shared), ["h1", "h2"])
        .where("doc_id > first_doc")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )
    n_lines = F.size(F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    # the text is split once, and the lines that stay are taken by position
    joined = F.transform(F.array(F.split("text", "\n")), lambda split: F.array_join(F.transform(kept, lambda p: F.get(split, p)), "\n"))
    return (
        docs.withColumn("text_hash", F.xxhash64("text"))
        .join(dropped, ["doc_id", "text_hash"], "left")
        .withColumns(
            {
                "n_lines": n_lines,
                "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)),
                "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined[0]),
            }
        )
        .select(*columns, "n_lines", "n_dropped")
    )
