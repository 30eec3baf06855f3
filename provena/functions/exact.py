"""Exact money arithmetic and rounding half away from zero.

Doubles are summed as decimals, so the order of addition cannot change a total, and rounding
is decimal HALF_UP (away from zero) on the exact value rather than on a binary approximation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money: up to 16 integer digits and 12 decimals per value; products keep 6 or more.
MONEY = "decimal(28,12)"
COUNT = "decimal(20,0)"
RATIO_MONEY = "decimal(20,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A double amount as an exact decimal (its shortest decimal representation)."""
    return _col(c).cast(MONEY)


def amount_times_qty(price: str | Column, qty: str | Column) -> Column:
    """Exact ``price * qty``; NULL when either is NULL."""
    return money(price) * _col(qty).cast(COUNT)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals and return a double.

    Doubles are first read as decimals, so 1.005 rounds to 1.01 as written.
    """
    x = _col(c)
    return F.round(x.cast("decimal(38,12)") if places >= 0 else x, places).cast("double")


def exact_mean_rounded(c: str | Column, places: int) -> Column:
    """Aggregate: exact mean of a double column (summed as decimals), rounded, as a double."""
    total = F.sum(money(c))
    n = F.count(_col(c)).cast(COUNT)
    return F.round(F.try_divide(total, n), places).cast("double")


def pct(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``100 * numerator / denominator`` exactly, rounded; NULL for a zero or NULL denominator."""
    num = _col(numerator).cast(COUNT) * F.lit(100)
    den = _col(denominator).cast(COUNT)
    return F.round(F.try_divide(num, F.nullif(den, F.lit(0).cast(COUNT))), places).cast("double")


def pct_change(before: str | Column, after: str | Column, places: int) -> Column:
    """``100 * (after - before) / before`` on amounts of up to 4 decimals, rounded; NULL when before is 0.

    The narrow amounts leave the quotient 14 decimals or more, so it is not cut before it is rounded.
    """
    b, a = (_col(c).cast(RATIO_MONEY) for c in (before, after))
    return F.round(F.try_divide((a - b) * F.lit(100), F.nullif(b, F.lit(0).cast(RATIO_MONEY))), places).cast("double")
