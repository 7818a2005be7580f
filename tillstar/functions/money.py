"""Exact decimal money expressions.

Prices are ``decimal(10,2)``, basket quantities ``decimal(10,3)`` and
percents ``decimal(4,2)``.  Every amount is computed in decimals so that a
discounted line is exact to the ninth decimal; nothing goes through floating
point.  Casts that could overflow use ``try_cast`` so that a bad row yields
NULL (and a reject reason) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,9)"
LINE_GROSS = "decimal(10,2)"
SUM_MONEY = "decimal(38,9)"

_ONE_HUNDREDTH = Decimal("0.01")


def gross_exact(price: Column, quantity: Column) -> Column:
    """Price times quantity, unrounded."""
    return price * quantity


def gross_cents(price: Column, quantity: Column) -> Column:
    """Price times quantity rounded half up to cents; NULL if over decimal(10,2)."""
    return F.round(price * quantity, 2).try_cast(LINE_GROSS)


def fits_line_gross(price: Column, quantity: Column) -> Column:
    """False when a priced line does not fit ``decimal(10,2)``; NULL if unpriced."""
    rounded = F.round(price * quantity, 2)
    return F.when(rounded.isNull(), F.lit(None)).otherwise(
        rounded.try_cast(LINE_GROSS).isNotNull()
    )


def discounted(price: Column, quantity: Column, percent: Column) -> Column:
    """Price x quantity x (1 - percent/100), exact, as ``decimal(24,9)``.

    Written as ``price * qty * (100 - pct) * 0.01`` so that every step is an
    exact decimal product; NULL when any input is NULL or the result does not
    fit.
    """
    return (price * quantity * (F.lit(100) - percent) * F.lit(_ONE_HUNDREDTH)).try_cast(MONEY)


def percent_of(amount: Column, percent: Column) -> Column:
    """``amount * percent / 100``, exact."""
    return amount * percent * F.lit(_ONE_HUNDREDTH)


def less_percent(amount: Column, percent: Column) -> Column:
    """``amount - amount * percent / 100``, exact, as ``decimal(24,9)``."""
    return (amount - percent_of(amount, percent)).try_cast(MONEY)


def net_or_gross(net: Column, gross: Column) -> Column:
    """A line's takings: the discounted amount when there is one, else gross."""
    return F.coalesce(net.cast(MONEY), gross.cast(MONEY))


def round_quantity(quantity: Column) -> Column:
    """Quantity rounded half away from zero to a whole number of units."""
    return F.round(quantity, 0).try_cast("bigint")
