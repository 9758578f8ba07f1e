"""Exact money arithmetic as Spark column expressions.

Money is ``decimal(18,2)``. Raw feeds carry binary floats with noise such as
``46.540000000000006``; casting to decimal rounds half away from zero to cents, so sums
are exact in any partition order. Ratios and means are computed in decimal and rounded
half away from zero (``F.round`` on a decimal uses HALF_UP), never through doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 6)
RATE4 = DecimalType(10, 4)
PCT = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast to ``decimal(18,2)``, rounding half away from zero."""
    return _col(c).cast(MONEY)


def rate(c) -> Column:
    """Cast to ``decimal(9,6)``, rounding half away from zero."""
    return _col(c).cast(RATE)


def round_money(c) -> Column:
    """Round a decimal product or sum to cents and type it as money."""
    return F.round(_col(c), 2).cast(MONEY)


def sum_money(c) -> Column:
    """Exact sum as money; NULLs skipped, NULL when every term is NULL."""
    return F.sum(_col(c)).cast(MONEY)


def ratio(num, den, places: int = 2, scale: int = 1, out: DecimalType = PCT) -> Column:
    """``num / den * scale`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Both operands are held at money precision so that Spark keeps at least 20 decimal
    places in the quotient, far more than the rounding needs.
    """
    n = _col(num).cast(DecimalType(18, 2)) if scale == 1 else (_col(num).cast(DecimalType(18, 2)) * F.lit(scale))
    d = _col(den).cast(DecimalType(18, 2))
    return F.when(d != 0, F.round(n / d, places)).cast(out)


def pct(num, den, places: int = 2) -> Column:
    """Percentage ``num / den * 100`` rounded half away from zero to ``places``."""
    return ratio(num, den, places=places, scale=100)


def mean_rounded(c, places: int = 2, out: DecimalType = PCT, in_type: DecimalType = MONEY) -> Column:
    """Plain mean of the non-NULL values, rounded half away from zero; NULL if none.

    Written as an exact decimal sum over a count, as an aggregate expression.
    """
    s = F.sum(_col(c)).cast(DecimalType(in_type.precision + 10, in_type.scale))
    n = F.count(_col(c)).cast(DecimalType(20, 0))
    return F.when(n > 0, F.round(s / n, places)).cast(out)


def count_rows_pct(part, whole, places: int = 2) -> Column:
    """Percentage of two counts, rounded half away from zero; NULL when ``whole`` is 0."""
    p = _col(part).cast(DecimalType(20, 0)) * F.lit(100)
    w = _col(whole).cast(DecimalType(20, 0))
    return F.when(w != 0, F.round(p / w, places)).cast(PCT)
