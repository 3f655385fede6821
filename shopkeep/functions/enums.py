"""Enum helpers: validity tests and declaration-order sort keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_label(col: Column, labels: list[str]) -> Column:
    """True when the value equals a label exactly (case and white space matter)."""
    return col.isin(*labels)


def as_enum(col: Column, labels: list[str], name: str = "value") -> Column:
    """The value itself when NULL or a label; otherwise the query fails with an error
    naming the bad value (a strict cast to an enum type)."""
    return F.when(col.isNull() | col.isin(*labels), col).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {name}: "), col)))


def enum_position(col: Column, labels: list[str]) -> Column:
    """1-based declaration position of the value; NULL for values outside the enum."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), col)
    return F.when(pos > 0, pos.cast("int"))


def enum_sort_keys(col: Column, labels: list[str]) -> list[Column]:
    """Sort keys: labels in declaration order first, then other values by code point."""
    pos = enum_position(col, labels)
    return [pos.asc_nulls_last(), col.asc_nulls_last()]
