"""A folder of Parquet tables addressed by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Lazy access to ``<folder>/<name>.parquet`` tables.

    Each property reads the table once per ``TableSet``; the DataFrames are
    lazy, so Catalyst prunes columns and pushes filters into every scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def names(self) -> list[str]:
        return [
            "item_master",
            "offers",
            "category_rules",
            "members",
            "member_history",
            "baskets",
            "basket_lines",
            "payments",
            "awards",
            "email_events",
            "coupon_clips",
            "past_assignments",
        ]
