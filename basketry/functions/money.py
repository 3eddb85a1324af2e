"""Exact money arithmetic.

Double sums depend on the order rows arrive in, which varies with
partitioning.  Money is therefore summed as a wide decimal and turned back
into a double at the end, so every run and every cluster size gives the same
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 8)


def as_money(c: Column) -> Column:
    return c.try_cast(MONEY)


def _total(exact: Column, plain: Column) -> Column:
    """Exact sum, or the double sum when a value (1e30, infinity, NaN) does not fit the decimal type.

    Such a value shows in the total instead of dropping out of it.
    """
    too_wide = F.bool_or(plain.isNotNull() & exact.isNull())
    return F.when(too_wide, F.sum(plain)).otherwise(F.sum(exact).cast(T.DoubleType()))


def money_sum(c: Column) -> Column:
    """Sum of a money column; null when every value is null."""
    return _total(as_money(c), to_double(c))


def money_avg(c: Column) -> Column:
    """Mean of the non-null values, computed from the exact sum."""
    exact = (F.sum(as_money(c)) / F.count(c)).cast(T.DoubleType())
    return F.when(F.bool_or(c.isNotNull() & as_money(c).isNull()), F.avg(to_double(c))).otherwise(exact)


def revenue_sum(price: Column, quantity: Column) -> Column:
    """Sum of price * quantity over the rows that have both."""
    return _total(money_product(price, quantity), to_double(price) * to_double(quantity))


def money_product(price: Column, quantity: Column) -> Column:
    """price * quantity as an exact decimal (null when either is null)."""
    return price.try_cast(MONEY) * quantity.cast(T.LongType()).cast(T.DecimalType(20, 0))


def to_double(c: Column) -> Column:
    return c.cast(T.DoubleType())
