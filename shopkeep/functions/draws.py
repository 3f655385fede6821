"""Repeatable random draws.

``uniform(seed, tag, key)`` is the first 32 bits of ``md5("seed:tag:key")`` divided by
2^32, a value in [0, 1).  It depends only on the row's key, never on partitioning or
task order, so a generated table is the same however the job is split, and a re-run
after a lost executor recomputes exactly the same values.  Each column uses its own
tag so draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _text(key) -> Column:
    col = key if isinstance(key, Column) else F.col(key)
    return col.cast("string")


def hash_bits(seed: int, tag: str, *keys) -> Column:
    """The first 8 hex digits of md5('seed:tag:key...') as an unsigned 32-bit integer."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [_text(k) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, *keys) -> Column:
    """A uniform draw in [0, 1) fixed by (seed, tag, keys)."""
    return hash_bits(seed, tag, *keys) / F.lit(TWO_32)


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """A uniform integer in lo..hi inclusive."""
    span = hi - lo + 1
    return (F.lit(lo) + F.floor(uniform(seed, tag, *keys) * F.lit(span))).cast("int")


def uniform_index(seed: int, tag: str, n: Column | int, *keys) -> Column:
    """A uniform integer in 1..n, n being a column or a number."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return (F.floor(uniform(seed, tag, *keys) * n_col) + F.lit(1)).cast("bigint")


def pick(seed: int, tag: str, labels: list, *keys) -> Column:
    """One of ``labels`` (which may contain None), each with equal chance."""
    idx = uniform_index(seed, tag, len(labels), *keys).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in labels]), idx)


def uniform_money(seed: int, tag: str, lo_cents: int, hi_cents: int, *keys) -> Column:
    """A uniform amount lo..hi (given in cents), as decimal(10,2)."""
    cents = uniform_int(seed, tag, lo_cents, hi_cents, *keys).cast("decimal(12,0)")
    return (cents / F.lit(100)).cast("decimal(10,2)")


def instant_within(seed: int, tag: str, start: Column, seconds: int, *keys) -> Column:
    """``start`` shifted forward by a uniform number of whole seconds in [0, seconds).

    The shift is added in microseconds, so a start with a fraction of a second keeps it.
    """
    offset = F.floor(uniform(seed, tag, *keys) * F.lit(seconds)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(start) + offset * F.lit(1_000_000))
