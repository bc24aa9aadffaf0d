"""Numeric column helpers."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-12


def added(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the terms, or null if any term is null."""
    return reduce(add, terms)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0 to remove floating-point noise."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def quantile_position(size: Column, q: float) -> Column:
    """Return ``ceil(q * size)``, the 1-based rank of a quantile, avoiding floating-point error in ``q``."""
    fraction = Fraction(str(q))
    return F.ceil(size.cast("long") * fraction.numerator / fraction.denominator)


def discrete_quantile(sorted_values: Column, q: float) -> Column:
    """Return the nearest-rank quantile of an array sorted in ascending order, or null if it is empty."""
    return F.get(
        sorted_values, (quantile_position(F.size(sorted_values), q) - 1).cast("int")
    )
