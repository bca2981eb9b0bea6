"""The offer bank against the jobs that give its parts."""

import pandas as pd
import pytest

from offerloom.plans import offers


def test_offer_bank_sums_up_its_parts(spark, sf001, tmp_path):
    got = offers.offer_preparation(spark, sf001).toPandas().set_index("cpn_nbr").sort_index()
    part = {name: getattr(offers, name)(spark, sf001).toPandas() for name in ("offer_catalog", "exclude_offers", "offer_affinity", "offer_usage", "prune_substitutes")}
    bank = spark.read.parquet(f"{sf001}/offers.parquet").toPandas().drop_duplicates("cpn_nbr").set_index("cpn_nbr").sort_index()
    assert list(got.index) == list(bank.index) and (got.cpn_type == bank.cpn_type).all()

    def summed(frame, column, how="sum"):
        return frame.groupby("cpn_nbr")[column].agg(how).reindex(got.index).fillna(0)

    catalog = part["offer_catalog"]
    assert (got.products == summed(catalog[catalog.known == 1], "known")).all()
    assert (got.members == summed(part["offer_affinity"], "mbrshp_sid", "count")).all() and (got.trips == summed(part["offer_affinity"], "trips")).all()
    assert got.adjusted_trips.to_numpy() == pytest.approx(summed(part["offer_affinity"], "adjusted_trips").to_numpy())
    assert (got.purchases == summed(part["offer_usage"], "purchases")).all() and (got.redemptions == summed(part["offer_usage"], "redemptions")).all()
    kept = part["exclude_offers"].set_index("cpn_nbr").reindex(got.index)
    assert (got.kept == kept.kept).all() and got.reason.fillna("").eq(kept.reason.fillna("")).all()
    best = part["prune_substitutes"].set_index("cpn_nbr").best_ah5.reindex(got.index)
    assert best.fillna("").eq(got.best_ah5.fillna("")).all()
    fallback = got[got.fallback == 1]
    assert (fallback.kept == 1).all() and not fallback.best_ah5.dropna().duplicated().any()
    assert pd.api.types.is_integer_dtype(got.fallback)
