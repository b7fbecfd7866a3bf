"""Money arithmetic.

Prices are ``DECIMAL(12,2)``. Products and sums stay decimal, so they are exact;
rounding happens once, on the decimal, half away from zero, and only the rounded
figure is turned into a ``DOUBLE`` for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount: Column | str, places: int = 2) -> Column:
    """Round an exact decimal amount half away from zero and return it as DOUBLE."""
    return F.round(_col(amount), places).cast("double")


def whole_pounds(amount: Column | str) -> Column:
    """Round an exact decimal amount to a whole number, halves away from zero."""
    return money(amount, 0)
