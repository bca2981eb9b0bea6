"""Ranked lexical search by a pipeline over the owners of terms.

Documents are read once into an inverted index: for each shard of documents
and each term that is asked for, the documents that hold it and how often.
Terms are then dealt to owners, rare ones first.  A bundle holds, for each
item, the shard's documents found so far with their scores.  It passes from
owner to owner: each stage brings the bundles of a shard together with the
owner's part of its index and adds what these terms contribute.  Scores are
whole numbers, so their sum doesn't depend on the order.  The last owner
leaves each shard's best documents, and the best of those are the result.

A shard has a bounded number of documents, so neither very frequent terms nor
many documents make a group larger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.functions.ranking import materialize
from offerloom.llm.rows import ROWS_AT_ONCE
from offerloom.llm.words import words

#: Most documents of a shard and most words but for its last batch.
SHARD_ROWS, SHARD_WORDS = 10_000, 5_000_000
#: Items searched for at once, with their characters, and owners of terms.
ITEMS_AT_ONCE, ITEM_CHARS, OWNERS = 500, 1_000_000, 3
#: ``term`` of the row that lists all documents of a shard, with their lengths as ``times``.
ALL = -1
INDEX = "shard long, term int, docs binary, times binary, n_docs long, n_terms long"
BUNDLE = "shard long, item int, docs binary, scores binary"


def _indexer(number: dict[bytes, int]):
    """Reads documents into an index of the terms that have a ``number``, one shard after the other."""
    names = [field.split()[0] for field in INDEX.split(", ")]

    def lists(shard: int, ids: list, lengths: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        doc = np.repeat(np.arange(len(found)), list(map(len, found)))
        pairs, times = np.unique(np.concatenate(found) * len(found) + doc, return_counts=True)
        term, doc = np.divmod(pairs, len(found))
        first = np.flatnonzero(np.diff(term, prepend=-1))
        rows = [(shard, ALL, np.array(ids, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(), np.count_nonzero(lengths), sum(lengths))]
        for start, end in zip(first, [*first[1:], len(term)]):
            n = times[start:end]
            rows.append((shard, int(term[start]), doc[start:end].astype(np.int32).tobytes(), n.astype(np.int32).tobytes(), len(n), int(n.sum())))
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, lengths, found = TaskContext.get().partitionId() << 32, [], [], []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids += part.column(0).to_pylist()
                for text in part.column(1).to_pylist():
                    of_text = words(text)
                    lengths.append(len(of_text))
                    found.append(np.array([number[w] for w in of_text if w in number], np.int64))
                if len(ids) >= SHARD_ROWS or sum(lengths) >= SHARD_WORDS:
                    yield lists(shard, ids, lengths, found)
                    shard, ids, lengths, found = shard + 1, [], [], []
        if ids:
            yield lists(shard, ids, lengths, found)

    return run


def term_weights(n_docs: int, held_by: dict[int, int]) -> dict[int, int]:
    """A term's weight by the number of documents that hold it: the fewer, the higher."""
    return {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in held_by.items()}


def contributions(times: np.ndarray, lengths: np.ndarray, weight: int, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the scores of documents: BM25 with k1 = 0.8 and b = 0.9 in whole numbers."""
    relative = 100 - 90 + 90 * lengths * n_docs // n_terms
    return weight * (1_000_000_000 * times // (1000 * times + 8 * relative))


def _stage(asked_by: dict[int, list[int]], weights: dict[int, int], n_docs: int, n_terms: int, top: int | None):
    """Adds one owner's terms to the bundles of a shard; with ``top`` the best documents are all that is left."""

    def add(bundles: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        held = {item: (docs, scores) for item, docs, scores in zip(bundles["item"], bundles["docs"], bundles["scores"])}
        ids, lengths = (np.frombuffer(column, np.int64) for column in held.pop(ALL))
        totals: dict[int, np.ndarray] = {}
        for item, (docs, scores) in held.items():
            totals[item] = np.zeros(len(ids), np.int64)
            totals[item][np.frombuffer(docs, np.int32)] = np.frombuffer(scores, np.int64)
        for term, docs, times in zip(index["term"], index["owned_docs"], index["owned_times"]):
            docs, times = np.frombuffer(docs, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            added = contributions(times, lengths[docs], weights[term], n_docs, n_terms)
            for item in asked_by[term]:
                totals.setdefault(item, np.zeros(len(ids), np.int64))[docs] += added
        shard, rows = bundles["shard"].iloc[0], []
        for item, scores in totals.items():
            docs = np.flatnonzero(scores)
            if top:
                docs = docs[np.lexsort((ids[docs], -scores[docs]))[:top]]
                rows += zip([item] * len(docs), ids[docs].tolist(), scores[docs].tolist())
            else:
                rows.append((shard, item, docs.astype(np.int32).tobytes(), scores[docs].tobytes()))
        if top:
            return pd.DataFrame(rows, columns=["item", "doc_id", "score"])
        return pd.DataFrame([*rows, (shard, ALL, ids.tobytes(), lengths.tobytes())], columns=["shard", "item", "docs", "scores"])

    return add


def _search_part(docs: DataFrame, items: list, top: int, owners: int) -> DataFrame:
    """(``item``, ``doc_id``, ``score``) of the best documents in each shard; ``item`` is the place in ``items``."""
    number: dict[bytes, int] = {}
    asked_by: dict[int, list[int]] = {}
    for item, texts in enumerate(items):
        for word in sorted({w for text in texts for w in words(text)}):
            asked_by.setdefault(number.setdefault(word, len(number)), []).append(item)
    index = materialize(docs.mapInArrow(_indexer(number), INDEX))

    counted = index.groupBy("term").agg(F.sum("n_docs").alias("df"), F.sum("n_terms").alias("n")).collect()  # one row a term asked for
    n_docs, n_terms = next(((r.df, r.n) for r in counted if r.term == ALL), (0, 0))
    held_by = {r.term: r.df for r in sorted(counted, key=lambda r: r.df) if r.term != ALL}
    weights = term_weights(n_docs, held_by)
    lists = np.cumsum([*held_by.values()])
    owner = [(term, int(k)) for term, k in zip(held_by, (lists - 1) * owners // max(1, sum(held_by.values())))]
    owned = index.join(F.broadcast(docs.sparkSession.createDataFrame(owner, "term int, owner int")), "term")

    bundles = index.where(F.col("term") == ALL).select("shard", F.col("term").alias("item"), "docs", F.col("times").alias("scores"))
    for k in range(owners):
        last = k == owners - 1
        stage = _stage(asked_by, weights, n_docs, n_terms, top if last else None)
        # new names tell the columns from those of the bundles, which come from the same table
        postings = owned.where(F.col("owner") == k).select("term", *(F.col(c).alias(f"owned_{c}") for c in ("shard", "docs", "times")))
        both = bundles.groupBy("shard").cogroup(postings.groupBy("owned_shard"))
        bundles = both.applyInPandas(stage, "item int, doc_id long, score long" if last else BUNDLE)
    return bundles


def search(docs: DataFrame, items: DataFrame, top: int = 10, owners: int = OWNERS) -> DataFrame:
    """The ``top`` documents for each of ``items``: (``item_id``, ``rank``, ``doc_id``, ``score``).

    Terms are words as ``words`` finds them, each counted once in an item.
    Documents with score 0 are left out; equal scores are ranked by ascending
    ``doc_id``.  Null texts have no terms.  Rows without ``doc_id`` or
    ``item_id`` take no part.  Documents that repeat a ``doc_id`` are ranked
    each by itself; items that repeat an ``item_id`` are one.  Other columns
    are not read.

    Items are searched for in parts of bounded size, and the documents are
    read once for each part.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.length(t))).alias("chars")).first()
    parts, found = max(1, -(-size.n // ITEMS_AT_ONCE), -(-(size.chars or 0) // ITEM_CHARS)), []
    for part in range(parts):
        of_part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()  # of bounded size
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(of_part)], f"item int, item_id {kind}")
        found.append(_search_part(docs, [r.texts for r in of_part], top, owners).join(F.broadcast(names), "item"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
