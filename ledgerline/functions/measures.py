"""Exact ratios, percentages and growth rates.

Averages, rates and growth figures are reported rounded to two places, halves
away from zero, from the *exact* quotient. Spark's decimal division keeps only
six fractional digits and its ``avg`` rounds again, which can move a result by
a penny on exact halves. These builders instead divide whole numbers (money in
pence) with integral division and round once:

    round(n / d, k) = sign(n * d) * ((2 * 10^k * |n| + |d|) div (2 * |d|)) / 10^k

The result is cast to double only at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``round(numerator / denominator, places)`` for whole-number operands, as double.

    NULL when either operand is NULL or the denominator is 0.
    """
    n = numerator.cast(_WIDE)
    d = F.nullif(denominator.cast(_WIDE), F.lit(0).cast(_WIDE))
    scale = 10**places
    magnitude = (F.abs(n) * (2 * scale) + F.abs(d)).cast(_WIDE) / (F.abs(d) * 2)
    whole = F.floor(magnitude)
    # floor of the decimal quotient can be off by one when the quotient is
    # rounded up to an integer; fix it with an exact integer comparison.
    whole = F.when(whole * (F.abs(d) * 2) > F.abs(n) * (2 * scale) + F.abs(d), whole - 1).otherwise(whole)
    signed = F.signum(n) * F.signum(d) * whole.cast("double")
    return signed / F.lit(float(scale))


def money_average(total: Column | str, count: Column | str) -> Column:
    """Average of money amounts from their exact decimal(·,2) sum and count, to 2 places."""
    pence = _col(total) * 100
    return rounded_quotient(pence, _col(count), 0) / F.lit(100.0)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` to 2 places; NULL when ``whole`` is 0 or NULL."""
    return rounded_quotient(_col(part) * 100, _col(whole), 2)


def money_percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` for two money amounts (2 decimals), to 2 places."""
    return rounded_quotient(_col(part) * 10000, _col(whole) * 100, 2)


def growth_percentage(current: Column | str, previous: Column | str, money: bool = False) -> Column:
    """``100 * (current - previous) / previous`` to 2 places; NULL if previous is NULL or 0."""
    cur, prev = _col(current), _col(previous)
    if money:
        return rounded_quotient((cur - prev) * 10000, prev * 100, 2)
    return rounded_quotient((cur - prev) * 100, prev, 2)
