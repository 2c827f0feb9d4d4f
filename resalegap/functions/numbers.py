"""Exact rounding of quotients, half away from zero.

Means and percentages are reported rounded half away from zero.  Dividing
decimals first would round the quotient at an intermediate scale, and a
double cannot hold every quotient, so the quotient is rounded with integer
arithmetic and an exact remainder instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round(numer: Column, denom: Column) -> Column:
    """numer / denom rounded half away from zero to an integer; null if denom is 0 or null."""
    n = numer.cast("bigint")
    d = denom.cast("bigint")
    num = F.abs(n) * 2 + F.abs(d)
    den = F.abs(d) * 2
    q = F.call_function("div", num, den)
    return F.when(d != 0, q * (F.signum(n) * F.signum(d)).cast("bigint"))


def tenths_to_decimal(tenths: Column) -> Column:
    """An integer number of tenths as decimal(14,1)."""
    return (tenths.cast("decimal(20,0)") / 10).cast("decimal(14,1)")


def mean_round(values: Column) -> Column:
    """Aggregate: exact mean of integer values, rounded half away from zero."""
    return div_round(F.sum(values), F.count(values))


def mean_round_tenths(values: Column) -> Column:
    """Aggregate: exact mean of decimal(14,1) values, rounded to one decimal."""
    tenths = F.sum((values * 10).cast("bigint"))
    return tenths_to_decimal(div_round(tenths, F.count(values)))
