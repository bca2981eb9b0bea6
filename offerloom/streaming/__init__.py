"""Incremental, restartable processing of feed deliveries."""

from offerloom.streaming.deliveries import merge_batch, merge_deliveries, read_merged

__all__ = ["merge_batch", "merge_deliveries", "read_merged"]
