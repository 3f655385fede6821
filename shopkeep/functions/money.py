"""Exact money arithmetic.

Money is ``decimal(10,2)`` and never floating point.  Sums are widened to
``decimal(20,2)``; means and percentages are rounded half away from zero using integer
arithmetic on cents, so no intermediate decimal rounding can shift the last place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"
WIDE_INT = "decimal(38,0)"


def line_amount(quantity="quantity", unit_price="unit_price") -> Column:
    """quantity × unit_price, exact; NULL when the price is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q.cast("decimal(10,0)") * p


def cents(amount: Column) -> Column:
    """An amount with two places as a whole number of cents."""
    return (amount * F.lit(100)).cast(WIDE_INT)


def div_round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number, exactly.

    Both sides are whole numbers (decimal(38,0) or integers).  NULL when den is 0 or
    NULL.  The decimal quotient is only a first guess: its floor is corrected with the
    exact remainder, so no intermediate rounding can move the result.
    """
    n = num.cast(WIDE_INT)
    d = F.nullif(den.cast(WIDE_INT), F.lit(0).cast(WIDE_INT))
    abs_n, abs_d = F.abs(n), F.abs(d)
    guess = F.floor(abs_n / abs_d).cast(WIDE_INT)
    over = (abs_n - guess * abs_d) < 0
    whole = F.when(over, guess - F.lit(1)).otherwise(guess).cast(WIDE_INT)
    rest = abs_n - whole * abs_d
    bump = F.when(rest * F.lit(2) >= abs_d, F.lit(1)).otherwise(F.lit(0)).cast(WIDE_INT)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1)).cast(WIDE_INT)
    return F.when(d.isNull() | n.isNull(), F.lit(None).cast(WIDE_INT)).otherwise(
        (sign * (whole + bump)).cast(WIDE_INT))


def hundredths_to_decimal(hundredths: Column, type_: str = SUM_TYPE) -> Column:
    """A whole number of hundredths as a decimal with two places."""
    return (hundredths.cast(WIDE_INT) / F.lit(100)).cast(type_)


def mean_2dp(total_cents: Column, n: Column, type_: str = SUM_TYPE) -> Column:
    """(total_cents / 100) / n rounded half away from zero to 2 places."""
    return hundredths_to_decimal(div_round_half_away(total_cents, n), type_)


def change_pct(current: Column, previous: Column) -> Column:
    """(current − previous) / previous × 100, half away from zero to 2 places.

    NULL when previous is NULL or 0, or current is NULL.
    """
    num = (cents(current) - cents(previous)) * F.lit(10000)
    return hundredths_to_decimal(div_round_half_away(num, cents(previous)))
