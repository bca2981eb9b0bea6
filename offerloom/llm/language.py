"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For each bit one binary classifier
over hashed n-grams tells the languages with a 1 there from those with a 0,
and the language whose codeword loses least against all answers wins, so that
a few wrong bits do no harm.  A close second makes the answer ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.rows import ROWS_AT_ONCE, add_computed

#: Bytes in an n-gram, and hashed n-grams kept apart for each length.
SIZES, BUCKETS = (2, 3, 4, 5), 1 << 15
NO_GRAM = len(SIZES) * BUCKETS
SAMPLE_PER_LANGUAGE = 5_000
UNKNOWN, AMBIGUOUS_BELOW = "und", 0.8
NO_LETTERS = re.compile(r"[\W\d_]+")


def n_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts by length, where each text's begin, and which texts have letters.

    What would reach into the next text is ``NO_GRAM``.
    """
    clean = [NO_LETTERS.sub(" ", t.lower()).strip() if t else "" for t in texts]
    parts = [f" {t} ".encode() for t in clean]
    data = np.frombuffer(b"".join(parts) + b" " * max(SIZES), np.uint8).astype(np.uint32)
    n, hashed, rolling = len(data) - max(SIZES), [], np.zeros(len(data), np.uint32)
    lengths = np.array([*map(len, parts)], np.int64)
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(n)  # bytes to the end of the text
    for size in range(max(SIZES)):
        rolling[: len(data) - size] = rolling[: len(data) - size] * np.uint32(0x01000193) + data[size:] + np.uint32(1)
        if size + 1 in SIZES:
            mixed = rolling[:n] * np.uint32(0x9E3779B1)
            gram = (mixed >> np.uint32(17)).astype(np.int64) + SIZES.index(size + 1) * BUCKETS
            hashed.append(np.where(left > size, gram, NO_GRAM))
    return np.array(hashed), ends - lengths, np.array([any(map(str.isalpha, t)) for t in clean])


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A row of +1 and -1 for each language; rows differ in many places.

    Up to six languages get every way to split them in two; more get the best
    of many random codes of 12 bits for each doubling of their number.
    """
    if languages <= 6:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, best = np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, 12 * int(np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = ((code.shape[1] - code @ code.T) / 2 + np.eye(languages) * code.shape[1]).min()
        best = max(best, (apart, code), key=lambda b: b[0])
    return best[1]


class LanguageModel:
    """Languages, their codewords, and n-gram weights of each bit's classifier."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.code = languages, codewords(len(languages))
        shares = np.concatenate(
            [(c := counts[:, k * BUCKETS : (k + 1) * BUCKETS] + 0.1) / c.sum(axis=1, keepdims=True) for k in range(len(SIZES))], axis=1
        ) if languages else counts
        ones, zeros = (self.code > 0).T.astype(float), (self.code < 0).T.astype(float)
        with_one = ones @ shares / ones.sum(axis=1, keepdims=True)
        with_zero = zeros @ shares / zeros.sum(axis=1, keepdims=True)
        # n-grams of different lengths overlap and say much the same, so each length has its share
        weights = ((np.log(with_one) - np.log(with_zero)) / len(SIZES)).astype(np.float32)
        self.weights = np.pad(weights, ((0, 0), (0, 1)))  # NO_GRAM says nothing

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, share of belief in it, and whether another is close, for each text."""
        grams, starts, lettered = n_grams(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        bits = np.array([np.add.reduceat(sum(w[g] for g in grams).astype(float), starts) for w in self.weights])
        losses = np.zeros((len(texts), len(self.languages)))
        for answers, column in zip(bits, self.code.T):
            losses += np.logaddexp(0, -answers[:, None] * column)
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        score = 1 / belief.sum(axis=1)
        found = [self.languages[k] if ok else UNKNOWN for k, ok in zip(losses.argmin(axis=1), lettered)]
        score = np.where(lettered, score, 0.0)
        return found, score.tolist(), (score < AMBIGUOUS_BELOW).tolist()


def fit_languages(docs: DataFrame, learn_from: Column | None = None, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` of rows with a ``lang`` for which ``learn_from`` holds.

    Of each language about ``sample_per_language`` rows are read, chosen by a
    hash of ``doc_id``; rarer languages are read in full.  Tasks count
    n-grams, and only sums for each language and n-gram reach the driver.
    """
    rows = docs.where(F.col("lang").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, len(SIZES) * BUCKETS)))
    rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_per_language / sizes[lang]))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) * F.lit(2.0**-53)
    sample = rows.where(draw < rates[F.col("lang")]).select("lang", "text")

    def count(batches):
        counts = np.zeros((len(languages), len(SIZES) * BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                langs, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                for k, lang in enumerate(languages):
                    grams, _, _ = n_grams([t for label, t in zip(langs, texts) if label == lang])
                    counts[k] += np.bincount(grams.ravel(), minlength=NO_GRAM + 1)[:NO_GRAM]
        lang, gram = counts.nonzero()
        names = ["lang", "gram", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(gram, pa.int32()), pa.array(counts[lang, gram])], names=names)

    found = sample.mapInArrow(count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), len(SIZES) * BUCKETS))
    counts[found["lang"], found["gram"]] = found["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letters is ``und`` with score 0.
    """
    return add_computed(docs, ["text"], lambda: model.predict, "lang_pred string, score double, ambiguous boolean")
