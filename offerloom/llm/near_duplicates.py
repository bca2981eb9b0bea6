"""Near-duplicate documents by weighted MinHash, banding and verification.

A document is the bag of its five-word shingles, each weighing as often as it
occurs.  Its signature keeps, for each of 125 registers, the shingle that
arrives first when every shingle sends arrivals at a rate equal to its weight
(ProbMinHash); two signatures agree in a register with the probability
Jaccard similarity of the two bags.  A shingle stops sending once its next
arrival would come after all registers are taken.

Texts with equal words are one text from the start.  Texts that agree in one
of 25 bands of five registers meet, and their signatures sort out chance
meetings.  What remains connected is compared exactly, and texts of similarity
0.8 or more are linked.  A pair at 0.8 fails to meet in one case in 20,000.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.groups import checkpointed, connected, in_blocks, map_groups, redealt, smallest_reached
from offerloom.llm.rows import add_computed, set_aside
from offerloom.llm.words import words

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
SIMILARITY = 0.8
#: Signatures of texts at 0.8 agree in fewer registers than this once in 30,000 times.
SIGNATURE_AGREEMENT = 0.65
#: Words hashed at once in a task, and rows compared at once.
WORDS_AT_ONCE, BLOCK_ROWS = 200_000, 500


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64 bits for each value (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, sorted by the first two.

    A text of fewer than five words is one shingle; one without words has none.
    """
    padded = [w + [b""] * (SHINGLE_WORDS - len(w)) if w else w for w in texts]
    lengths = np.array([len(w) for w in padded], dtype=np.int64)
    flat = np.array([x for w in padded for x in w], dtype=object)
    if not len(flat):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    word = pd.util.hash_array(flat, categorize=False)
    joined = np.zeros(len(word) - SHINGLE_WORDS + 1, np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + word[k : len(word) - SHINGLE_WORDS + 1 + k]
    text = np.repeat(np.arange(len(texts)), lengths)
    whole = text[: len(joined)] == text[SHINGLE_WORDS - 1 :]
    text, joined = text[: len(joined)][whole], _mixed(joined[whole])
    order = np.lexsort((joined, text))
    text, joined = text[order], joined[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (joined[1:] != joined[:-1])])
    return text[first], joined[first], np.diff(np.r_[first, len(text)])


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The first-arriving shingle of each register, as an array (texts, registers)."""
    first = np.full(n_texts * REGISTERS, np.inf)
    holder = np.zeros(n_texts * REGISTERS, np.uint64)
    arrival, round_ = np.zeros(len(text)), 0
    while len(text):
        round_ += 1
        draw = _mixed(shingle + np.uint64(round_ * 0x9E3779B97F4A7C15 % 2**64))
        arrival = arrival - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / weight
        slot = text * REGISTERS + (_mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, slot, arrival)
        won = first[slot] == arrival
        holder[slot[won]] = shingle[won]
        live = arrival < first.reshape(n_texts, REGISTERS).max(axis=1)[text]
        text, shingle, weight, arrival = text[live], shingle[live], weight[live], arrival[live]
    return holder.reshape(n_texts, REGISTERS)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two bags given as (sorted hashes, counts).

    For bags without repeats it is their number of common shingles over that
    of all shingles.
    """
    common, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    only_a, only_b = a[1].sum() - a[1][at_a].sum(), b[1].sum() - b[1][at_b].sum()
    counts, times = np.unique(np.stack([a[1][at_a], b[1][at_b]]), axis=1, return_counts=True)
    x, y = counts.astype(float)
    larger = np.maximum(x / x[:, None], y / y[:, None]) @ times
    return float((times / (larger + only_a / x + only_b / y)).sum())


def _sign(texts: list[str | None]) -> tuple[list, list, list]:
    """Hash of all words, shortened signature and band values of each text."""
    texts = [words(t) for t in texts]
    ends = np.cumsum([len(w) for w in texts]) // WORDS_AT_ONCE
    signed = []
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        signed.append(signatures(*shingles([texts[i] for i in part]), len(part)))
    signed = np.concatenate(signed)
    bands = _mixed(signed.reshape(-1, BANDS, BAND_ROWS) @ np.uint64([1, 3, 9, 27, 81]) + np.arange(BANDS, dtype=np.uint64))
    return (
        [hashlib.blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in texts],
        [row.tobytes() for row in signed.astype(np.uint8)],
        list(bands.view(np.int64)),
    )


def _meet(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links between texts of one band value whose signatures agree enough."""
    signed = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(-1, REGISTERS)
    left, right = [], []
    for i in range(len(signed) - 1):
        near = np.flatnonzero((signed[i + 1 :] == signed[i]).mean(axis=1) >= SIGNATURE_AGREEMENT) + i + 1
        left.append(np.full(len(near), i))
        right.append(near)
    return _tree(rows["doc_id"], np.concatenate(left or [[]]).astype(int), np.concatenate(right or [[]]).astype(int))


def _tree(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), int)
    place[order] = np.arange(len(ids))
    reached = smallest_reached(len(ids), place[left], place[right])
    linked = reached != np.arange(len(ids))
    return ids[order][linked], ids[order][reached[linked]]


def _verify(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links between texts of exact similarity 0.8 or more, most alike pairs first.

    Pairs that links already connect are not compared again, so a group of
    near copies costs about one comparison for each member.
    """
    n = len(rows["doc_id"])
    text, shingle, count = shingles([words(t) for t in rows["text"]])
    cut = np.searchsorted(text, np.arange(n + 1))
    bags = [(shingle[a:b], count[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    signed = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(-1, REGISTERS)
    pairs = []
    for i in range(n - 1):
        alike = (signed[i + 1 :] == signed[i]).mean(axis=1)
        near = np.flatnonzero(alike >= SIGNATURE_AGREEMENT)
        pairs.append(np.stack([alike[near], np.full(len(near), i), near + i + 1]).astype(np.float32))
    pairs = np.concatenate(pairs, axis=1) if pairs else np.empty((3, 0))
    group, left, right = np.arange(n), [], []
    for k in np.argsort(-pairs[0], kind="stable"):
        i, j = int(pairs[1, k]), int(pairs[2, k])
        if group[i] != group[j] and similarity(bags[i], bags[j]) >= SIMILARITY:
            group[group == group[j]] = group[i]
            left.append(i)
            right.append(j)
    return _tree(rows["doc_id"], np.array(left, int), np.array(right, int))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row (``doc_id``, ``class_id``) for each document.

    ``class_id`` is the smallest ``doc_id`` that the document reaches over
    links between texts with equal words or similarity 0.8 or more; a document
    like no other has its own.  Texts without words (null, empty, punctuation
    only) are like no other.  Rows without ``doc_id`` have no class; rows that
    repeat a ``doc_id`` are one document.  Other columns are not read.
    """
    signed = checkpointed(
        add_computed(docs, ["text"], lambda: _sign, "words_hash binary, registers binary, bands array<long>", keep=["doc_id"])
    )
    named = signed.where("doc_id IS NOT NULL AND words_hash IS NOT NULL")
    distinct = named.groupBy("words_hash").agg(F.min(F.struct("doc_id", "registers", "bands")).alias("first"))
    distinct = checkpointed(distinct.select("words_hash", "first.*"))
    registers = distinct.select("doc_id", "registers")

    postings = distinct.select("doc_id", F.explode("bands").alias("band")).distinct()
    meeting = in_blocks(postings, ["band"], "doc_id", BLOCK_ROWS).join(registers, "doc_id")
    met = map_groups(meeting.drop("block"), ["band", "low", "high"], _meet, "a long, b long")

    clusters = connected(met).withColumnRenamed("node", "doc_id")
    members = in_blocks(clusters, ["component"], "doc_id", BLOCK_ROWS).drop("block")
    texts = docs.select("doc_id", "text").join(clusters.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = members.join(registers, "doc_id").join(texts, "doc_id")
    links = map_groups(members, ["component", "low", "high"], _verify, "a long, b long")

    classes = connected(links).select(F.col("node").alias("doc_id"), F.col("component"))
    copies = distinct.join(classes, "doc_id", "left").select("words_hash", F.coalesce("component", "doc_id").alias("class_id"))
    return (
        signed.select("doc_id", "words_hash")
        .join(redealt(copies), "words_hash", "left")
        .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest ``doc_id``.

    Rows with equal ``doc_id`` and text count as one; texts that share a
    ``doc_id`` are judged each by itself.  Rows without ``doc_id`` stay.
    """
    docs, columns = set_aside(docs, ["doc_id", "text"])
    named = docs.where("doc_id IS NOT NULL").withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(named.select(F.col("_row").alias("doc_id"), "text")).distinct()
    members = named.select("doc_id", "_row").join(classes.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
    kept = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    copies = Window.partitionBy("_row").orderBy("doc_id")
    named = named.join(kept, "_row", "left_semi")
    named = named.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy", "_row")
    return named.unionByName(docs.where("doc_id IS NULL")).select(*columns)
