"""Fiscal-week expressions.

Business weeks run Sunday to Saturday and are named by their Saturday.
All helpers are plain Catalyst expressions, so they stay inside
whole-stage codegen and need no calendar join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end(date_col) -> Column:
    """Saturday that ends the Sunday-to-Saturday week containing the date."""
    return F.next_day(F.date_sub(_col(date_col), 1), "Sat")


def week_start(date_col) -> Column:
    """Sunday that starts the week containing the date."""
    return F.date_sub(week_end(date_col), 6)


def day_number(date_col) -> Column:
    """Days since 1970-01-01; an integer ordering key for range frames."""
    return F.unix_date(_col(date_col))


def to_date_lit(value) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def as_date(value) -> _dt.date:
    """Parse a parameter given as ``date`` or ISO text."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))
