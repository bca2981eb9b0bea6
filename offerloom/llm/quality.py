"""Quality grades by ordinal regression on hashed text.

Ratings are ordered grades.  One weight for each hashed feature gives a text
its position on a single scale, and ordered thresholds on that scale separate
the grades (a cumulative-link model with logistic link).  The model yields
the expected grade and the probability of reaching any grade, by which
documents are chosen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.rows import add_computed, set_aside
from offerloom.llm.words import words

BUCKETS = 1 << 18
#: Shares of a text (1/2 to 1/256) that count as features for each kind of character.
LEVELS = 2.0 ** -np.arange(1, 9)
FEATURES = BUCKETS + 258 * len(LEVELS)
#: Kinds of characters: A-Z, a-z, 0-9, beyond ASCII, and each other one by itself.
KINDS = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 else 48 if 48 <= c <= 57 else min(c, 128) for c in range(256))
RATED_SAMPLE, SIGNIFICANT, PENALTY, STEPS = 10_000, 4.0, 1e-3, 400


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and number of each feature present: its words and its make-up.

    The make-up is the share of each kind of character, of words that repeat
    the one before, and of words that occur again, each at several levels.
    """
    found = [words(t) for t in texts]
    flat = np.array([w for text in found for w in text], dtype=object)
    text = np.repeat(np.arange(len(texts)), [len(w) for w in found])
    hashed = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    present = np.unique(text * BUCKETS + (hashed % np.uint64(BUCKETS)).astype(np.int64))
    shares = np.zeros((len(texts), 258))
    for k, t in enumerate(texts):
        if t:
            kinds = np.frombuffer(t.encode().translate(KINDS), np.uint8)
            shares[k, :256] = np.bincount(kinds, minlength=256) / len(kinds)
    n = np.maximum(1, np.bincount(text, minlength=len(texts)))
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])) if len(flat) else np.empty(0, int)
    shares[:, 256] = np.bincount(text[again], minlength=len(texts)) / n
    shares[:, 257] = 1 - np.bincount(present // BUCKETS, minlength=len(texts)) / n
    row, kind, level = np.nonzero(shares[:, :, None] >= LEVELS)
    return np.r_[present // BUCKETS, row], np.r_[present % BUCKETS, BUCKETS + kind * len(LEVELS) + level]


class QualityModel:
    """``weights`` of the features and the ordered ``thresholds`` between grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights.astype(np.float32), thresholds

    def reaches(self, texts: list[str | None]) -> np.ndarray:
        """Probability of reaching each grade above the lowest, as an array (texts, grades - 1)."""
        text, feature = features(texts)
        position = np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - position[:, None], -50, 50)))

    def grade(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and probability of the highest one."""
        reached = self.reaches(texts)
        return reached.sum(axis=1), reached[:, -1] if reached.shape[1] else np.ones(len(texts))


def _fit(text: np.ndarray, feature: np.ndarray, grades: np.ndarray) -> QualityModel:
    """Maximum likelihood with a quadratic penalty, over features that tell grades apart."""
    top, n = int(grades.max(initial=0)), len(grades)
    weights, known = np.zeros(FEATURES), np.zeros(FEATURES, bool)
    for k in range(1, top + 1):
        high = grades >= k
        there = np.bincount(feature, minlength=FEATURES)
        good = np.bincount(feature, high[text], FEATURES)
        share = high.mean()
        known |= np.abs(good - there * share) > SIGNIFICANT * np.sqrt(np.maximum(there, 5) * share * (1 - share) + 1)
    used = known[feature]
    text, (kept, feature) = text[used], np.unique(feature[used], return_inverse=True)
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(1e-3, 1 - 1e-3)
    # thresholds are a first one and positive steps, so they stay in order
    start = np.log(1 / reached - 1)
    point = np.r_[np.zeros(len(kept)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))]
    mean, square = np.zeros_like(point), np.zeros_like(point)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, STEPS + 1 if top else 1):
        w, steps = point[: len(kept)], np.exp(point[len(kept) + 1 :])
        limits = np.r_[-np.inf, point[len(kept)] + np.r_[0, np.cumsum(steps)], np.inf]
        position = np.bincount(text, w[feature], n)
        above, below = sigmoid(limits[grades + 1] - position), sigmoid(limits[grades] - position)
        likely = np.maximum(above - below, 1e-9)
        upper, lower = above * (1 - above) / likely, below * (1 - below) / likely
        by_limit = np.bincount(grades + 1, -upper, top + 2) + np.bincount(grades, lower, top + 2)
        tail = np.cumsum(by_limit[1 : top + 1][::-1])[::-1]
        slope = np.r_[np.bincount(feature, (upper - lower)[text], len(kept)), tail[0], tail[1:] * steps] / n
        slope[: len(kept)] += PENALTY * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        point = point - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[kept] = point[: len(kept)]
    return QualityModel(weights, point[len(kept)] + np.r_[0, np.cumsum(np.exp(point[len(kept) + 1 :]))] if top else np.empty(0))


def fit_quality(rated: DataFrame, rated_sample: int = RATED_SAMPLE) -> QualityModel:
    """Learn from rows of (``text``, ``grade``), grades counting up from 0.

    About ``rated_sample`` rows are used, chosen by a hash of their text; rows
    without a grade are left out.  Without grades above 0 every text reaches
    the highest grade.
    """
    rated = rated.where("grade >= 0")
    share = min(1.0, rated_sample / max(1, rated.count()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 11) * F.lit(2.0**-53)

    def run(texts):
        text, feature = features(texts)
        order = np.argsort(text, kind="stable")
        return [np.split(feature[order].astype(np.int32), np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])]

    sample = add_computed(rated.where(draw < share), ["text"], lambda: run, "features array<int>", keep=["grade"]).toPandas()
    sizes = [len(f) for f in sample["features"]]
    text = np.repeat(np.arange(len(sample)), sizes)
    return _fit(text, np.concatenate([*sample["features"], np.empty(0, int)]).astype(int), sample["grade"].to_numpy(int))


def grade_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``p_highest``; a null text is an empty one."""
    return add_computed(docs, ["text"], lambda: model.grade, "expected_grade double, p_highest double")


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``docs`` that reach the highest grade with a probability of at least ``least``."""
    docs, columns = set_aside(docs, ["text"])
    return grade_documents(docs, model).where(F.col("p_highest") >= least).select(*columns)
