"""Reusable plan shapes: ordered per-key scans that stay parallel under skew."""

from eventide.plans.ordered import BUCKET, CHUNK, KeyedScan, global_prefix_max

__all__ = ["BUCKET", "CHUNK", "KeyedScan", "global_prefix_max"]
