"""Column expressions that read the raw text fields.

All rules are built-in Spark expressions, so they run inside whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import MONEY

#: A plain decimal: optional sign, digits, at most one '.', nothing else.
PLAIN_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A whole number with an optional sign.
WHOLE_NUMBER_RE = r"^[+-]?[0-9]+$"
#: Digits only.
DIGITS_RE = r"^[0-9]+$"
#: The one accepted time layout; anything else is not a time.
TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c, dtype: str = MONEY) -> Column:
    """Trimmed text read as a plain decimal rounded half up to cents, else null."""
    t = F.trim(_col(c))
    exact = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(PLAIN_DECIMAL_RE), F.round(exact, 2).try_cast(dtype))


def amount(c="amount") -> Column:
    """A transaction amount: a plain decimal in cents, anything else 0."""
    return F.coalesce(plain_decimal(c), F.lit(0).cast(MONEY))


def whole_number(c, signed: bool = True) -> Column:
    """Trimmed text read as a 64-bit whole number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_RE if signed else DIGITS_RE), t.try_cast("bigint"))


def number(c) -> Column:
    """Trimmed text read as a floating-point number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_RE), t.try_cast("double"))


def event_time(c="timestamp") -> Column:
    """Text of the exact form ``YYYY-MM-DD HH:MM:SS`` read as that time, else null."""
    t = _col(c)
    return F.when(t.rlike(TIME_RE), F.try_to_timestamp(t, F.lit(TIME_FORMAT)))


def event_day(c="timestamp") -> Column:
    return F.to_date(event_time(c))


def declined_flag(c="declined") -> Column:
    """Trimmed '0' or '1' as 0 or 1; anything else null."""
    t = F.trim(_col(c))
    return F.when(t == "0", F.lit(0)).when(t == "1", F.lit(1))


def is_approved(c="declined") -> Column:
    return F.coalesce(F.trim(_col(c)) == "0", F.lit(False))


def is_declined(c="declined") -> Column:
    return F.coalesce(F.trim(_col(c)) == "1", F.lit(False))


def basket_pieces(c="product_ids") -> Column:
    """The basket text split on ',' with each piece trimmed; null stays null."""
    return F.transform(F.split(_col(c), ",", -1), lambda x: F.trim(x))


def basket_numbers(c="product_ids") -> Column:
    """Basket pieces read as whole numbers; a bad piece is a null element."""
    return F.transform(F.split(_col(c), ",", -1), lambda x: whole_number(x))


def basket_items(c="product_ids") -> Column:
    """Only the readable items of a basket, repeats and order kept."""
    return F.filter(basket_numbers(c), lambda x: x.isNotNull())
