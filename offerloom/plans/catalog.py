"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerloom.plans import campaign, category, conformed, loads, member, models, offers, quality

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (conformed, loads, member, category, offers, campaign, models, quality)


def jobs() -> dict[str, Job]:
    """Public job functions of the plan modules, keyed by name."""
    out: dict[str, Job] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__ and not name.startswith("_"):
                if name in ("population", "profiles", "own_layouts", "fitted_layouts", "member_keys", "trip_share", "design_cells", "daily_line_sales", "load_if_fresh", "upsert_assignment_history", "ranked_picks", "require_schema", "load_delimited_feed", "with_reason"):
                    continue
                out[name] = fn
    return out
