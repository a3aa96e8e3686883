"""Skew-aware window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task. That is the cheapest plan for most
keys, but does not scale to hot keys. :func:`apply_in_key_order` runs the same transformation with a
standard window for regular keys and a sliced window for hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storepulse.functions.clock import MINUTE, time_bucket
from storepulse.operators.skew import (
    Step,
    estimate_skew,
    is_large,
    repartition_by,
    repartition_if_large,
)

type Shift = Callable[[str], Column]

# Session config key for the time slice length. Shorter slices spread a key over more tasks.
SLICE_SECONDS_CONF = "spark.storepulse.sliceSeconds"
DEFAULT_SLICE_SECONDS = 10 * MINUTE

MAX_EVEN_SLICES = 4096


class MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges its partial results for earlier and later rows."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


LAST_NON_NULL = MergeableAggregate(
    lambda value: F.last(value, ignorenulls=True),
    lambda earlier, later: F.coalesce(later, earlier),
)
TOTAL = MergeableAggregate(
    F.sum, lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later)
)


@dataclass(frozen=True)
class KeyedWindow:
    """An ordered window that processes all rows of a key in one task."""

    keys: Sequence[str]
    order: Sequence[str]

    def within_slice(self) -> WindowSpec:
        """Return the ordered window spec over the rows that are processed together in one task."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def with_previous(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add per-key ``lag`` columns. ``columns`` maps output names to source columns."""
        return self._with_neighbour(rows, F.lag, columns)

    def with_next(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Add per-key ``lead`` columns. ``columns`` maps output names to source columns."""
        return self._with_neighbour(rows, F.lead, columns)

    def with_preceding(
        self, rows: DataFrame, agg: MergeableAggregate, **values: Column
    ) -> DataFrame:
        """Add a per-key running aggregate of each named value, excluding the current row."""
        preceding_rows = self.within_slice().rowsBetween(Window.unboundedPreceding, -1)
        running_aggregates = {
            name: agg.aggregate(value).over(preceding_rows)
            for name, value in values.items()
        }
        return rows.withColumns(
            {
                name: agg.merge(F.lit(None), result)
                for name, result in running_aggregates.items()
            }
        )

    def _with_neighbour(
        self, rows: DataFrame, offset_fn: Shift, columns: dict[str, str]
    ) -> DataFrame:
        window = self.within_slice()
        return rows.withColumns(
            {name: offset_fn(column).over(window) for name, column in columns.items()}
        )


@dataclass(frozen=True)
class SlicedWindow(KeyedWindow):
    """An ordered window that distributes each key's rows across multiple tasks.

    ``slice`` names a non-null column that is non-decreasing in ``order``, such as a ten-minute time
    bucket. Rows are partitioned by key and slice. A second window propagates values between slices
    using only their boundary rows. Each of these shuffles has at least ``tasks`` partitions.
    """

    slice: str = "slice"
    tasks: int = 1

    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, self.slice).orderBy(*self.order)

    def lane(self, is_boundary: Column) -> Column:
        """Return a partition key: null for boundary rows, to colocate them, otherwise the slice."""
        return F.when(~is_boundary, F.col(self.slice))

    def within_lane(self, lane: Column | str) -> WindowSpec:
        """Return the ordered window spec partitioned by key and :meth:`lane`."""
        return Window.partitionBy(*self.keys, lane).orderBy(*self.order)

    def spread(self, rows: DataFrame, column: str) -> DataFrame:
        """Repartition ``rows`` by key and ``column``, which holds the slice or lane."""
        return repartition_by(rows, *self.keys, column, tasks=self.tasks)

    def with_preceding(
        self, rows: DataFrame, agg: MergeableAggregate, **values: Column
    ) -> DataFrame:
        slice_window = self.within_slice()
        whole_slice = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        is_first = F.col("_leads_slice")
        preceding_slices = self.within_lane(self.lane(is_first)).rowsBetween(
            Window.unboundedPreceding, -1
        )

        # Store each slice's aggregate on its first row, replace it with the aggregate of all
        # preceding slices, then merge that into the running aggregate of each row in the slice.
        slice_aggregates = {
            name: agg.aggregate(value).over(whole_slice)
            for name, value in values.items()
        }
        first_row_values = {name: F.when(is_first, F.col(name)) for name in values}
        prefix_aggregates = {
            name: agg.aggregate(F.col(name)).over(preceding_slices) for name in values
        }
        running_aggregates = {
            name: agg.merge(
                F.first(name).over(whole_slice),
                agg.aggregate(value).over(preceding_rows),
            )
            for name, value in values.items()
        }
        with_prefixes = (
            rows.withColumns(
                {
                    "_leads_slice": F.row_number().over(slice_window) == 1,
                    **slice_aggregates,
                }
            )
            .withColumns(first_row_values)
            .withColumns(prefix_aggregates)
            .drop("_leads_slice")
        )
        return self.spread(with_prefixes, self.slice).withColumns(running_aggregates)

    def _with_neighbour(
        self, rows: DataFrame, offset_fn: Shift, columns: dict[str, str]
    ) -> DataFrame:
        slice_window = self.within_slice()
        is_first = F.lag(self.slice).over(slice_window).isNull()
        is_last = F.lead(self.slice).over(slice_window).isNull()
        slice_columns = {
            name: offset_fn(column).over(slice_window)
            for name, column in columns.items()
        }
        slice_columns["_lane"] = self.lane(is_first | is_last)
        slice_columns["_neighbour_is_near"] = (
            offset_fn(self.slice).over(slice_window).isNotNull()
        )

        lane_window = self.within_lane("_lane")
        resolved_columns = {
            name: F.when(F.col("_neighbour_is_near"), F.col(name)).otherwise(
                offset_fn(column).over(lane_window)
            )
            for name, column in columns.items()
        }
        by_lane = self.spread(rows.withColumns(slice_columns), "_lane")
        return by_lane.withColumns(resolved_columns).drop("_lane", "_neighbour_is_near")


def apply_in_key_order(
    rows: DataFrame,
    window: KeyedWindow,
    transform: Callable[[DataFrame, KeyedWindow], DataFrame],
    add_slices: Step,
    prepare: Step | None = None,
) -> DataFrame:
    """Apply ``transform`` to each key's ordered rows, after ``prepare`` (e.g. deduplication).

    Regular keys are shuffled once, by key, and every window and aggregation in both steps reuses
    that partitioning. Only hot keys go through ``add_slices`` and use a :class:`SlicedWindow`.
    On both paths, the number of tasks scales with the input size.
    """
    secondary_keys = window.order if prepare else ()
    prepare = prepare or (lambda df: df)
    skew = estimate_skew(rows, window.keys, secondary_keys)
    regular_result = transform(prepare(skew.ordinary(rows, window.keys)), window)
    if skew.is_busy is None:
        return regular_result
    sliced_window = SlicedWindow(window.keys, window.order, tasks=skew.busy_tasks)
    hot_key_rows = add_slices(prepare(skew.busy(rows, window.keys, secondary_keys)))
    by_slice = repartition_if_large(
        hot_key_rows, *window.keys, sliced_window.slice, tasks=sliced_window.tasks
    )
    return regular_result.unionByName(
        transform(by_slice, sliced_window).drop(sliced_window.slice)
    )


def with_time_slices(rows: DataFrame, column: str = "timestamp_utc") -> DataFrame:
    """Add a ``slice`` column that buckets rows by time.

    With one row per key and timestamp, time alone bounds both the size and the number of slices.
    Large inputs are also split at their quantiles to distribute bursts within one time bucket.
    """
    slice_seconds = int(
        rows.sparkSession.conf.get(SLICE_SECONDS_CONF, str(DEFAULT_SLICE_SECONDS))
    )
    bucket = time_bucket(column, slice_seconds)
    if not is_large(rows):
        return rows.withColumn("slice", bucket)
    quantile_sliced = with_even_slices(
        rows.withColumn("_micros", F.unix_micros(column)), "_micros"
    )
    return quantile_sliced.withColumn("slice", bucket + F.col("slice")).drop("_micros")


def with_even_slices(rows: DataFrame, column: str) -> DataFrame:
    """Add ``slice`` from a numeric column's quantiles, giving each task a few equal-sized slices.

    The quantiles are approximate, so slice sizes are too.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = compute_quantile_boundaries(
        rows, column, min(4 * num_partitions, MAX_EVEN_SLICES)
    )
    return with_slices(rows, column, boundaries)


def compute_quantile_boundaries(
    rows: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return up to ``num_buckets - 1`` boundaries that split a numeric column roughly evenly."""
    if num_buckets < 2:
        return []
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return sorted(
        set(rows.approxQuantile(column, probabilities, min(0.01, 0.5 / num_buckets)))
    )


def with_slices(rows: DataFrame, column: str, boundaries: Sequence[float]) -> DataFrame:
    """Add ``slice``, the number of ascending ``boundaries`` at or below the value of ``column``."""
    if not boundaries:
        return rows.withColumn("slice", F.lit(0))
    splits = [-float("inf"), *boundaries, float("inf")]
    sliced = Bucketizer(splits=splits, inputCol=column, outputCol="slice").transform(
        rows
    )
    return sliced.withColumn("slice", F.col("slice").cast("int"))
