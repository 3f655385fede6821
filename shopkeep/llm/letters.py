"""Case of letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters as they are."""
    # Lower-casing all letters is faster, and the same if no other letter of the text has a small form.
    # Characters unknown to the pattern library may have one.
    others = text.rlike(r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^A-Z]]")
    return F.when(others, F.translate(text, _CAPITALS, _SMALL)).otherwise(F.lower(text))
