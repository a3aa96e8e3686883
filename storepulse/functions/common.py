"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row. Use only as a top-level column.

    Predicate pushdown inlines a plain expression into every filter pushed past it. A generator
    acts as a pushdown barrier, which prevents an expensive expression from being recomputed.
    """
    return F.explode(F.array(value))


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, returning null for null input.

    Spark orders NaN above infinity, so the comparison also rejects NaN.
    """
    return F.abs(value) < float("inf")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, or return 0 if none do."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))
