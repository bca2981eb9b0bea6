"""Repeatable pseudo-random draws from SHA-256.

Every sample, split and tie-break in the package is derived from the
SHA-256 of a delimited text key, optionally prefixed with a seed.  The
result does not depend on partitioning, row order or the engine, and the
same values can be computed in any SQL engine that has ``sha256``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def sha_hex(*parts, sep: str = "|") -> Column:
    """Hex SHA-256 of the parts (cast to text) joined by ``sep``."""
    return F.sha2(F.concat_ws(sep, *[_text(p) for p in parts]), 256)


def hex_prefix_uint(hex_col: Column, digits: int = 8) -> Column:
    """The first ``digits`` hex digits read as an unsigned integer (bigint)."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("bigint")


def unit_hash(*parts, sep: str = "|") -> Column:
    """A draw in [0, 1): first 8 hex digits of ``sha_hex(parts)`` over 2^32."""
    return hex_prefix_uint(sha_hex(*parts, sep=sep)) / F.lit(4294967296.0)


def seeded_unit_hash(value, seed: int = 42) -> Column:
    """h(x): draw in [0, 1) from SHA-256 of ``'<seed>|'`` followed by x."""
    return hex_prefix_uint(F.sha2(F.concat(F.lit(f"{seed}|"), _text(value)), 256)) / F.lit(
        4294967296.0
    )


def seeded_hex(value, seed: int = 42) -> Column:
    """Hex SHA-256 of ``'<seed>|'`` followed by x; a repeatable sort key."""
    return F.sha2(F.concat(F.lit(f"{seed}|"), _text(value)), 256)
