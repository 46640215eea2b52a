"""Money expressions.

Prices are whole units and `discount` is the percent paid, so a sale's value in hundredths of
a unit is `price * discount`. The store rounds three ways and each is kept:
  * a cart line is truncated toward zero once per line,
  * a developer's income is truncated once per game,
  * reports keep the exact hundredths and divide by 100 at the end.
Spark's integral `div` truncates toward zero, which is what the store's integer division does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(price: Column, discount: Column) -> Column:
    """Value of one sale in hundredths of a unit."""
    return price * discount


def truncated_units(hundredths: Column) -> Column:
    """Hundredths to whole units, truncated toward zero (so -750 gives -7)."""
    return F.call_function("div", hundredths, F.lit(100))


def line_price(price: Column, discount: Column) -> Column:
    """A cart line: the discounted price truncated toward zero (75% of 19 gives 14)."""
    return truncated_units(cents(price, discount))


def units(hundredths: Column) -> Column:
    """Exact hundredths to a DOUBLE amount of units, for reports."""
    return hundredths.cast("double") / F.lit(100.0)


def price_change_pct(discount: Column) -> Column:
    """The change shown next to a price: 75 paid shows as -25, 150 as 50."""
    return discount - F.lit(100)
