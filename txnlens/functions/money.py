"""Monetary sums that don't depend on row order.

Amounts are summed as cents stored in doubles. Integers add exactly in a double, so totals are
exact and deterministic up to 90 trillion currency units, at a fraction of the cost of decimals and
without their overflow. Fractional cents are preserved until the total is rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, signum, when

# Differences below this many cents are floating-point noise, as in 3 * 0.1.
_ROUNDING_TOLERANCE = 1e-6


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents for summing."""
    cents = amount.cast("double") * 100
    rounded = rint(cents)
    return when(F.abs(cents - rounded) < _ROUNDING_TOLERANCE, rounded).otherwise(cents)


def from_cents(cents: Column) -> Column:
    """Convert cents to currency units, rounding half cents away from zero; null becomes 0."""
    rounded = rint(cents + signum(cents) * _ROUNDING_TOLERANCE)
    # Adding zero turns -0.0 into 0.0.
    return coalesce(rounded / 100 + 0.0, lit(0.0))


def sum_cents(amount_col: str) -> Column:
    """Sum a column in cents, for further aggregation or conversion with ``from_cents``."""
    return F.sum(to_cents(col(amount_col)))
