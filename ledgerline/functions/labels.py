"""Business labels and calendar keys derived from typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten merchant categories a transaction may carry.
MERCHANT_CATEGORIES = (
    "groceries",
    "eating_out",
    "transport",
    "entertainment",
    "shopping",
    "travel",
    "utilities",
    "healthcare",
    "subscriptions",
    "cash_withdrawal",
)

# The three account types, in the column order of the fraud heat-map.
ACCOUNT_TYPES = ("current", "savings", "premium")

# Value segments in report order.
SEGMENT_ORDER = ("high_value", "mid_value", "low_value")

# Credit bands with the lowest score of each band, best first.
CREDIT_BAND_FLOORS = (("excellent", 750), ("good", 670), ("fair", 580))

# Annual-income bands with the exclusive upper bound of each band.
INCOME_BAND_CEILINGS = (
    ("negative", 0),
    ("under_20k", 20000),
    ("20k_40k", 40000),
    ("40k_60k", 60000),
    ("60k_80k", 80000),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_band(score: Column | str) -> Column:
    """'excellent' from 750, 'good' from 670, 'fair' from 580, else 'poor' (NULL included)."""
    s = _col(score)
    expr = None
    for label, floor in CREDIT_BAND_FLOORS:
        expr = F.when(s >= floor, label) if expr is None else expr.when(s >= floor, label)
    return expr.otherwise("poor")


def value_segment(decile: Column | str) -> Column:
    """Deciles 1-2 'high_value', 3-7 'mid_value', 8-10 'low_value'."""
    d = _col(decile)
    return F.when(d <= 2, "high_value").when(d <= 7, "mid_value").otherwise("low_value")


def segment_position(segment: Column | str) -> Column:
    """1 for high_value, 2 for mid_value, 3 for low_value, NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEGMENT_ORDER]), _col(segment))
    return F.when(pos > 0, pos)


def income_band(income: Column | str) -> Column:
    """Band of an annual income; 'unknown' when NULL."""
    x = _col(income)
    expr = F.when(x.isNull(), "unknown")
    for label, ceiling in INCOME_BAND_CEILINGS:
        expr = expr.when(x < ceiling, label)
    return expr.otherwise("80k_plus")


def year_month(day: Column | str) -> Column:
    """Calendar month 'YYYY-MM' of a date; NULL for NULL."""
    return F.date_format(_col(day), "yyyy-MM")


def month_index(ym: Column | str) -> Column:
    """Months since year 0 of a 'YYYY-MM' key, for calendar-month arithmetic."""
    c = _col(ym)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1


def equal_count_tile(position: Column | str, total: Column | str, tiles: int) -> Column:
    """Tile 1..tiles of a 1-based position among ``total`` ordered rows.

    Consecutive groups whose sizes differ by at most one, the larger groups
    first: the same numbering as SQL ``ntile``.
    """
    r = _col(position).cast("long")
    n = _col(total).cast("long")
    q = F.floor(n / tiles).cast("long")
    m = (n - q * tiles).cast("long")
    big = m * (q + 1)
    in_big = F.floor((r - 1) / (q + 1)).cast("long") + 1
    in_small = m + F.floor((r - 1 - big) / F.nullif(q, F.lit(0))).cast("long") + 1
    return F.when(r <= big, in_big).otherwise(in_small)


def format_metric(value: Column | str, kind: str) -> Column:
    """Display text of a headline figure.

    ``money``: whole pounds with thousands separators and a pound sign;
    ``count``: whole number with separators; ``percent``: two places and '%'.
    """
    x = _col(value)
    if kind == "money":
        return F.concat(F.lit("\u00a3"), F.format_number(x.cast("double"), 0))
    if kind == "count":
        return F.format_number(x.cast("double"), 0)
    if kind == "percent":
        return F.concat(F.format_number(x.cast("double"), 2), F.lit("%"))
    raise ValueError(f"unknown metric kind {kind!r}")
