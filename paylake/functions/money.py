"""Exact money arithmetic.

Money is ``decimal(18,2)``; sums are ``decimal(28,2)``.  Means and ratios are
rounded half up from exact integer arithmetic on cents, because a decimal
division rounds to six places first and a double loses cents; both would
change the last digit of a rounded mean over enough rows.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
TAX_RATE = "1.21"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_half_up(num, den, scale: int = 2, dtype: str = MONEY) -> Column:
    """``num / den`` rounded half up (away from zero) to ``scale`` places.

    Both sides must be exact (integers or decimals of scale <= 2 scaled to
    integers by the caller); the result is null when ``den`` is 0 or null.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    # floor((2|n|·10^s + |d|) / 2|d|), as an exact division of a multiple.
    twice = (F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d)).cast("decimal(38,0)")
    step = (F.abs(d) * 2).cast("decimal(38,0)")
    quotient = ((twice - F.pmod(twice, step)) / step).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = signed.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(d != 0, scaled.cast(dtype))


def cents(c) -> Column:
    """A money value as whole cents (exact)."""
    return (_col(c) * 100).cast("decimal(38,0)")


def mean_half_up(total, count, dtype: str = MONEY) -> Column:
    """Mean of money values from their exact sum and count, rounded to cents."""
    return div_half_up(cents(total), F.lit(100) * _col(count), 2, dtype)


def round_cents(c, dtype: str = MONEY) -> Column:
    """Round a decimal half up to cents."""
    return F.round(_col(c), 2).cast(dtype)


def tax_inclusive(price, rate: str = TAX_RATE) -> Column:
    """Price times the tax rate, computed exactly and rounded half up to cents.

    ``decimal(18,2) * decimal(3,2)`` keeps all four decimals, so the only
    rounding is the final one (0.50 gives 0.61, 10.00 gives 12.10).
    """
    product = _col(price).cast(MONEY) * F.lit(rate).cast("decimal(10,4)")
    return F.round(product, 2).cast(MONEY)


def register_tax_function(spark: SparkSession, name: str = "calculate_tax",
                          rate: str = TAX_RATE) -> None:
    """A named SQL function for the tax-inclusive price; Spark inlines it."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(price DECIMAL(18,2)) "
        f"RETURNS DECIMAL(18,2) "
        f"RETURN CAST(ROUND(price * CAST({rate} AS DECIMAL(10,4)), 2) AS DECIMAL(18,2))")
