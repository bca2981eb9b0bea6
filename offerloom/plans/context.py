"""Shared inputs of the end-to-end jobs.

A ``Context`` wraps a folder of feed tables and builds the derived frames
that many jobs share (basket facts, member lines, the member-week spine).
Everything stays lazy; Spark reuses identical exchanges inside one plan.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.dates import as_date
from offerloom.functions.ranking import ensure_checkpoint_dir, materialize
from offerloom.operators import conform as C
from offerloom.operators import features as MF
from offerloom.sources.tables import TableSet

# Default report parameters: output weeks of the feature table and the as-of day.
START = "2018-07-07"
END = "2019-06-29"
AS_OF = "2019-06-29"
EXPERIMENT = 9008
SEED = 42


class Context:
    """Tables of one data set plus shared derived frames."""

    #: Distinct lines with their basket and current categories, once a job has written them.
    shared_lines: DataFrame | None = None

    def __init__(self, spark: SparkSession, folder: str, start=START, end=END, as_of=AS_OF):
        self.spark = spark
        self.t = TableSet(spark, folder)
        self.start = start
        self.end = end
        self.as_of = as_of

    def with_shared_facts(self) -> Context:
        """Write basket facts, spine and weekly totals once, for jobs that use them many times."""
        self.facts = materialize(self.facts)
        self.spine = materialize(self.spine)
        self.spine_weekly = materialize(self.spine_weekly)
        return self

    @property
    def first_week(self) -> _dt.date:
        return as_date(self.start) - _dt.timedelta(days=364)

    @cached_property
    def facts(self) -> DataFrame:
        return C.basket_facts(self.t.basket_lines, self.t.baskets)

    @cached_property
    def mlines(self) -> DataFrame:
        """Member lines with the current coarse and fine category."""
        return C.member_lines(self.t.basket_lines, self.t.baskets, self.t.item_master)

    def spine_for(self, start=None, end=None, as_of=None) -> DataFrame:
        return C.member_week_spine(
            self.t.baskets,
            self.t.members,
            start or self.start,
            end or self.end,
            as_of or self.as_of,
        )

    @cached_property
    def spine(self) -> DataFrame:
        return self.spine_for()

    @cached_property
    def spine_weekly(self) -> DataFrame:
        return MF.spine_activity(self.spine, self.facts)

    def out(self, df: DataFrame) -> DataFrame:
        return MF.output_weeks(df, self.start)

    def at_week(self, df: DataFrame, week=None) -> DataFrame:
        return df.filter(F.col("week_end") == F.to_date(F.lit(str(week or self.end))))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/offerloom-output/{name}-{uuid.uuid4().hex[:12]}"
