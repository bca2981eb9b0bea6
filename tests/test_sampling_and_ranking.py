"""Balanced samples, score ranks and exposure rules against plain Python."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from offerloom.operators import experiments as E
from offerloom.operators import offers as O
from offerloom.operators import strategies as S


def draw(*parts):
    return int(hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:8], 16) / 2**32


def members(n=437, seed=3):
    rng = random.Random(seed)
    return [(m, float(rng.choice([0, 10, rng.randint(0, 9000)])), rng.choice([None, rng.randint(0, 600)]), rng.choice([None, rng.randint(0, 900)])) for m in range(1000, 1000 + n)]


def expected_keys(rows):
    n, out = len(rows), {}
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    sizes = [n // 10 + (k < n % 10) for k in range(10)]
    decile = [k + 1 for k, size in enumerate(sizes) for _ in range(size)]
    cap = sorted(r[1] for r in rows)[math.ceil(0.99 * n) - 1]
    for d, (m, spend, days, tenure) in zip(decile, ranked):
        out[m] = (d if (tenure or 0) >= 150 else 0, math.ceil(min(spend, cap)) - min(days or 0, 365) / 365)
    return out


def test_balance_keys_and_serpentine_deal(spark):
    rows = members()
    df = spark.createDataFrame(rows, "mbrshp_sid long, spend_52 double, days_since_trip int, tenure int")
    keys = E.balance_keys(df)
    want = expected_keys(rows)
    assert {r.mbrshp_sid: (r.stratum, round(r.value, 9)) for r in keys.collect()} == {m: (s, round(v, 9)) for m, (s, v) in want.items()}
    order = sorted(want, key=lambda m: (want[m][0], -want[m][1], draw(42, m)))
    chosen = sorted(range(1, 101), key=lambda g: draw(42, g))[:20]
    dealt = {}
    for i, m in enumerate(order):
        cycle, r = divmod(i, 100)
        group = r + 1 if cycle % 2 == 0 else 100 - r
        dealt[m] = (group, int(group in chosen))
    assert {r.mbrshp_sid: (r.grp, r.selected) for r in E.serpentine_sample(keys).collect()} == dealt


def test_score_ranks_allow_two_offers_of_a_category(spark):
    rng = random.Random(5)
    rows = [(m, f"o{k}", rng.choice("abc"), rng.randint(-2, 9) / 10, rng.randint(0, 3)) for m in range(40) for k in range(12)]
    cand = spark.createDataFrame(rows, "mbrshp_sid long, cpn_nbr string, category string, score double, trips long")
    trips = {}
    for _, offer, _, score, t in rows:
        if t > 0 and score > 0:
            trips.setdefault(offer, []).append(t)
    mean = {o: sum(t) / len(t) for o, t in trips.items()}
    want = []
    for m in range(40):
        mine = [r for r in rows if r[0] == m and r[3] > 0]
        best = max((r[3] for r in mine), default=0)
        digest = lambda r: hashlib.sha256(f"42|{r[1]}|{r[0]}".encode()).hexdigest()
        kept = []
        for r in sorted((r for r in mine if r[3] >= 0.5 * best), key=lambda r: (-r[3], -r[4], -mean.get(r[1], 0), digest(r))):
            if sum(k[2] == r[2] for k in kept) < 2:
                kept.append(r)
        want += [(m, k + 1, r[1]) for k, r in enumerate(kept[:5])]
    assert sorted(tuple(r) for r in S.rank_by_score(cand).select("mbrshp_sid", "rank", "cpn_nbr").collect()) == want


def test_recent_exposure_of_the_same_class_drops_a_candidate(spark):
    offers = spark.createDataFrame([("a", "article", 1), ("b", "article", 1), ("c", "article", 2), ("d", "basket", 1)], "cpn_nbr string, cpn_type string, cpn_class_id long")
    past = [(1, "a", "mail", "2019-06-01", 1), (1, "a", "app", "2018-01-01", 1), (1, "c", "mail", "2019-06-01", 0), (2, "d", "email", "2019-05-05", 1)]
    history = spark.createDataFrame(past, "member long, cpn_nbr string, channel string, day string, mail_flag int").withColumn("inhome_date", F.to_date("day"))
    cand = spark.createDataFrame([(m, o) for m in (1, 2) for o in "abcd"], "mbrshp_sid long, cpn_nbr string")
    got = {(r.mbrshp_sid, r.cpn_nbr): (r.days_mail, r.days_email, r.days_app, r.keep) for r in O.exposure_fatigue(cand, history, offers).collect()}
    recent, never = (63, None, 579, 0), (None, None, None, 1)
    assert got == {(1, "a"): recent, (1, "b"): recent, (1, "c"): never, (1, "d"): never, (2, "a"): never, (2, "b"): never, (2, "c"): never, (2, "d"): (None, 90, None, 0)}


def test_waterfall_keeps_the_first_place_of_an_offer(spark):
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "mbrshp_sid long, rank int, cpn_nbr string")
    second = spark.createDataFrame([(1, 1, "b"), (1, 2, "c"), (2, 1, "a")], "mbrshp_sid long, rank int, cpn_nbr string")
    slots = S.waterfall([("x", first), ("y", second)], 3)
    assert sorted(map(tuple, slots.collect())) == [(1, 1, "a", "x"), (1, 2, "b", "x"), (1, 3, "c", "y"), (2, 1, "a", "y")]
