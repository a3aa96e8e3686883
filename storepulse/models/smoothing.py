"""Hierarchical smoothing that shrinks the means of small groups towards their parent groups."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def smoothed_mean(
    prior: Column, levels: Sequence[tuple[Sequence[str], float]]
) -> Column:
    """Estimate a smoothed mean per row from pre-aggregated ``total`` and ``cases`` columns.

    ``levels`` lists (grouping columns, prior weight) pairs from coarsest to finest. Each level uses
    the previous estimate as its prior, with the weight as a pseudo-count, so a group with no
    observations falls back to it. Each level is a window partitioned by group, so the coarsest
    group must have a bounded number of rows.
    """
    estimate = prior
    for group_cols, weight in levels:
        total, count = (
            F.zeroifnull(F.sum(name).over(Window.partitionBy(*group_cols))).cast(
                "double"
            )
            for name in ("total", "cases")
        )
        estimate = (total + weight * estimate) / (count + weight)
    return estimate
