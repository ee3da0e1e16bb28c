"""Array statistics and list reshaping as native higher-order expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.text import as_col


def _numbers(c) -> Column:
    """Non-null, non-NaN elements as doubles."""
    a = F.transform(as_col(c), lambda x: x.cast("double"))
    return F.filter(a, lambda x: x.isNotNull() & ~F.isnan(x))


def array_mean(c) -> Column:
    """Arithmetic mean; null for an empty array rather than NaN."""
    a = _numbers(c)
    total = F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    return F.when(F.size(a) > 0, total / F.size(a))


def array_maximum(c) -> Column:
    """Greatest element, skipping NaN; null for an empty array."""
    return F.array_max(_numbers(c))


def array_minimum(c) -> Column:
    """Least element, skipping NaN; null for an empty array."""
    return F.array_min(_numbers(c))


def total(c) -> Column:
    """Sum of whole numbers; 0 for an empty array."""
    return F.aggregate(as_col(c), F.lit(0).cast("long"), lambda s, x: s + x)


def weighted_mean(c, value: str, weight: str) -> Column:
    """Mean of the field ``value`` of an array of structs, each counting
    ``weight`` times; null for an empty array."""
    n = total(as_col(c)[weight])
    return F.when(n > 0, F.aggregate(as_col(c), F.lit(0.0), lambda s, x: s + x[value].cast("double") * x[weight]) / n)


def contains_value(c, value) -> Column:
    """Membership that is false, never null, for a null array or needle."""
    v = F.lit(value) if not isinstance(value, Column) else value
    return F.coalesce(F.array_contains(as_col(c), v), F.lit(False))


def join_values(c, sep: str = ",") -> Column:
    """Join elements, printing a null element as ``null``; null stays null."""
    return F.array_join(as_col(c).cast("array<string>"), sep, "null")
