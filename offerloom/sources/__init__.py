"""Reading, validating and writing feeds and tables."""

from offerloom.sources.tables import TableSet
from offerloom.sources.feeds import read_feed, write_table, latest_delivery, read_snapshot
from offerloom.sources.upsert import upsert_with_audit, union_feeds

__all__ = [
    "TableSet",
    "read_feed",
    "write_table",
    "latest_delivery",
    "read_snapshot",
    "upsert_with_audit",
    "union_feeds",
]
