"""Detect hot keys, which have too many rows for one task, and handle skew in groupings and joins.

Hot key detection only affects how rows are distributed across tasks. Every row is processed either
way, so results never depend on it.

Use :func:`lookup_join` for a single join, :func:`apply_per_key` for several aggregations on one
key, and :func:`apply_per_key_with_lookup` for both. For window functions, see
:mod:`storepulse.operators.ordered`.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import jvm

type Step = Callable[[DataFrame], DataFrame]

# Config key for the row count above which a key is hot.
HOT_KEY_ROWS = "spark.storepulse.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Config key for the minimum input size at which saving a shuffle justifies hot key detection.
LARGE_INPUT_BYTES = "spark.storepulse.largeInputBytes"
DEFAULT_LARGE_INPUT_BYTES = 2**30

# Config key for the target average number of rows per task after a shuffle by key.
ROWS_PER_TASK = "spark.storepulse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Skip counting rows when file sizes suggest that the input needs at most this many tasks.
FEW_TASKS = 4

# Only the hottest keys are handled separately. Any other key has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Exact per-key counts would shuffle about as much data as the job itself. They are estimated
# instead, from a sample in which a key at the hot key threshold appears about this many times.
HOT_KEY_SAMPLE_COUNT = 100

# Spark estimates sizes from compressed files. Rows are about this many times larger in memory.
DECODED_SIZE_FACTOR = 8
BYTES_PER_FIELD = 8


class SkewProfile(NamedTuple):
    """A predicate for the hot keys, if any, and the task counts for ordinary and hot keys.

    ``finer_tasks`` is the number of tasks that the secondary columns can split the hot keys into.
    """

    is_busy: Column | None
    ordinary_tasks: int
    busy_tasks: int
    finer_tasks: int

    def ordinary(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows with ordinary keys, repartitioned by key."""
        ordinary_df = df if self.is_busy is None else df.filter(~self.is_busy)
        if self.ordinary_tasks > 1:
            return repartition_by(ordinary_df, *keys, tasks=self.ordinary_tasks)
        return ordinary_df.repartition(*keys)

    def busy(
        self, df: DataFrame, keys: Sequence[str], finer: Sequence[str]
    ) -> DataFrame:
        """Return the rows with hot keys, repartitioned by key and ``finer`` columns if large."""
        return repartition_if_large(
            df.filter(self.is_busy), *keys, *finer, tasks=self.finer_tasks
        )


def fits_broadcast(df: DataFrame, bulk: int = 1) -> bool:
    """Whether ``rows``, once decoded, are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate decides the clear cases. It takes every array and map to have one element; for
    rows with long ones, ``bulk`` says how many times over they count. Rows that come near the
    threshold, or out of a generator, are measured by a job, whose input is then small.
    """
    threshold = jvm.get_broadcast_threshold(df.sparkSession)
    estimate = jvm.estimate_size_bytes(df)
    if estimate * bulk > threshold:
        return False
    if estimate * bulk * DECODED_SIZE_FACTOR <= threshold and not jvm.has_generator(df):
        return True
    row_bytes = F.octet_length(F.struct("*").cast("string")) + BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def is_large(df: DataFrame) -> bool:
    """Check if ``df`` is large enough to justify an extra pass to profile its distribution."""
    threshold = int(
        df.sparkSession.conf.get(LARGE_INPUT_BYTES, str(DEFAULT_LARGE_INPUT_BYTES))
    )
    return jvm.estimate_size_bytes(df) >= threshold


def may_need_many_tasks(df: DataFrame) -> bool:
    """Check if the source files of ``df`` are too large to leave the task count to Spark."""
    row_threshold = FEW_TASKS * _rows_per_task(df.sparkSession)
    return jvm.estimate_size_bytes(df) > row_threshold * BYTES_PER_FIELD


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks ``df`` needs. Runs a count job unless its source files are small."""
    if not may_need_many_tasks(df):
        return 1
    return ceil(df.count() / _rows_per_task(df.sparkSession))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse if its files are too small to use every core."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_small = jvm.estimate_size_bytes(df) < cores * jvm.get_max_partition_bytes(spark)
    return df.repartition(cores) if is_small else df


def repartition_by(df: DataFrame, *columns: str, tasks: int = 1) -> DataFrame:
    """Repartition by ``columns`` into at least ``tasks`` partitions that AQE will not coalesce.

    AQE coalesces partitions by compressed size. That underestimates the work for rows that
    compress very well, such as rows sharing a key, or that are about to be exploded.
    """
    spark = df.sparkSession
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    default_partitions = int(
        configured_partitions or spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(default_partitions, tasks), *columns)


def repartition_if_large(df: DataFrame, *columns: str, tasks: int) -> DataFrame:
    """Apply :func:`repartition_by` if ``tasks`` exceeds one; otherwise return ``df`` unchanged."""
    return repartition_by(df, *columns, tasks=tasks) if tasks > 1 else df


def estimate_skew(
    df: DataFrame, keys: Sequence[str], finer: Sequence[str] = ()
) -> SkewProfile:
    """Find up to ``MAX_HOT_KEYS`` hot keys in ``df`` and estimate task counts for shuffles by key.

    ``finer`` lists secondary columns that distinguish rows within a key, such as a timestamp. Hot
    keys are not repartitioned by them if a single value would overload a task; Spark then counts
    the duplicates map-side. This takes a single pass and reads only the given columns.
    """
    spark, columns = df.sparkSession, [*keys, *finer]
    samples_per_task = _rows_per_task(spark) * _sample_fraction(spark)
    # A grouping id has one bit set for each column excluded from the grouping set.
    key_level = 2 ** len(finer) - 1
    total_level = 2 ** len(columns) - 1
    level = F.col("_level")
    threshold = F.when(level == total_level, 0).when(
        level == key_level, _hot_key_sample_threshold(spark)
    )
    groups = (
        df.select(*columns)
        .sample(_sample_fraction(spark), seed=0)
        .groupingSets([[], list(keys), *([columns] if finer else [])], *columns)
        .agg(F.grouping_id().alias("_level"), F.count("*").alias("_seen"))
        .filter(F.col("_seen") > threshold.otherwise(samples_per_task))
        .select("_level", "_seen", F.xxhash64(*keys).alias("_digest"))
        .orderBy(F.desc("_seen"), "_digest")
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    hot_counts = {
        key_hash: count
        for grouping_id, count, key_hash in groups
        if grouping_id == key_level
    }
    total = sum(count for grouping_id, count, _ in groups if grouping_id == total_level)
    can_split = finer and all(
        grouping_id in (key_level, total_level) for grouping_id, _, _ in groups
    )

    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    is_hot = (
        F.expr(f"{hash_sql} IN ({', '.join(f'{value}L' for value in hot_counts)})")
        if hot_counts
        else None
    )
    hot_tasks = ceil(sum(hot_counts.values()) / samples_per_task)
    ordinary_tasks = ceil((total - sum(hot_counts.values())) / samples_per_task)
    return SkewProfile(is_hot, ordinary_tasks, hot_tasks, hot_tasks if can_split else 1)


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the never-null predicate from :func:`estimate_skew`, or None if no key is hot."""
    return estimate_skew(df, keys).is_busy


def split_by_skew(
    df: DataFrame, keys: Sequence[str], ordinary: Step, busy: Step
) -> DataFrame:
    """Apply ``ordinary`` to rows with ordinary keys and ``busy`` to rows with hot keys.

    Ordinary rows are already partitioned by key, so aggregations and windows that include ``keys``
    need no further shuffle. Hot key rows keep their input partitioning.
    """
    profile = estimate_skew(df, keys)
    result = ordinary(profile.ordinary(df, keys))
    return (
        result
        if profile.is_busy is None
        else result.unionByName(busy(df.filter(profile.is_busy)))
    )


def apply_per_key(df: DataFrame, keys: Sequence[str], transform: Step) -> DataFrame:
    """Apply ``transform`` to ``df``. All its groupings and windows must include ``keys``.

    A skew-safe transform aggregates in stages, for example by timestamp and then by day, with a
    shuffle at each stage. For large inputs, all stages share one shuffle for the ordinary keys.
    """
    if not (is_large(df) or may_need_many_tasks(df)):
        return transform(df)
    return split_by_skew(df, keys, ordinary=transform, busy=transform)


def apply_per_key_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    bulk: int = 1,
    finer: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`apply_per_key`, for a ``transform(df, lookup)`` that also joins on ``key``.

    ``lookup`` must have a bounded size per key. It is broadcast if it :func:`fits_broadcast`. If
    not, or if ``df`` is large, ordinary rows are shuffled by key once for the join and all other
    stages, and the lookup rows for the few hot keys are broadcast. If ``transform`` starts with a
    high-cardinality grouping, pass its other grouping columns as ``finer`` so that task size is
    also bounded for hot keys.
    """
    return apply_per_key_with_lookups(df, [lookup], key, transform, bulk, finer)


def apply_per_key_with_lookups(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    transform: Callable[..., DataFrame],
    bulk: int = 1,
    finer: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`apply_per_key_with_lookup`, for ``transform(df, *lookups)``.

    All joins share the same shuffle.
    """
    can_broadcast = all(fits_broadcast(lookup, bulk) for lookup in lookups)
    if can_broadcast and not may_need_many_tasks(df):
        return transform(df, *map(F.broadcast, lookups))

    profile = estimate_skew(df, [key], finer)

    def copartition_lookup(lookup: DataFrame) -> DataFrame:
        # Match the partition count of the other side, or Spark would shuffle it again.
        return repartition_if_large(lookup, key, tasks=profile.ordinary_tasks).hint(
            "merge"
        )

    full_lookups = map(F.broadcast if can_broadcast else copartition_lookup, lookups)
    result = transform(profile.ordinary(df, [key]), *full_lookups)
    if profile.is_busy is None:
        return result
    # The hot key predicate compares hashes, so the lookup key must have the same type as in df.
    cast_key = F.col(key).try_cast(df.schema[key].dataType)
    hot_lookups = (
        F.broadcast(lookup.withColumn(key, cast_key).filter(profile.is_busy))
        for lookup in lookups
    )
    return result.unionByName(transform(profile.busy(df, [key], finer), *hot_lookups))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    bulk: int = 1,
    salt_by: Sequence[str] = (),
    tasks: int = 1,
) -> DataFrame:
    """Equi-join a possibly skewed ``df`` to a ``lookup`` with few rows per key.

    A ``lookup`` that :func:`fits_broadcast` is broadcast. Otherwise both sides are shuffled, with
    the hot keys of ``df`` salted and their lookup rows replicated for every salt. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. For very large inputs, pass the number of
    ``tasks`` needed; see :func:`estimate_task_count`.

    The salt is a hash of the ``salt_by`` columns (all columns by default), so it is deterministic
    across task retries. Exact duplicates therefore share a salt; aggregate or drop them first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps the rows of one side only, so it cannot be {how!r}"
        )
    if fits_broadcast(lookup, bulk):
        return df.join(F.broadcast(lookup), list(keys), how)

    salt_by = salt_by or df.columns
    hot_keys = F.broadcast(_hot_key_salt_counts(df, keys, salt_by))
    is_hot = F.struct(*keys) == F.col("_busy_key")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, is_hot, "left").select(
        *df.columns, F.pmod(F.hash(*salt_by), num_salts).alias("_salt")
    )
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    salted, replicated = (
        repartition_if_large(side, *keys, "_salt", tasks=tasks)
        for side in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hot_key_salt_counts(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Return each hot key (``_busy_key``) with its number of salts (``_salts``).

    Both sides of a join must see the same result, so sampling is hash-based rather than random.
    """
    spark = df.sparkSession
    sample_df = df.filter(
        F.abs(F.xxhash64(*salt_by) / 2.0**63) <= _sample_fraction(spark)
    )
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _find_hot_keys(sample_df, keys).select(
        F.struct(*keys).alias("_busy_key"),
        F.least(F.ceil("_load"), F.lit(max_salts)).cast("int").alias("_salts"),
    )


def _find_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, including null, with count-to-threshold ratios."""
    threshold = _hot_key_sample_threshold(sample_df.sparkSession)
    return (
        sample_df.groupBy(*keys)
        .agg((F.count("*") / threshold).alias("_load"))
        .filter("_load > 1")
        .orderBy(F.desc("_load"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, HOT_KEY_SAMPLE_COUNT / _hot_key_row_threshold(spark))


def _hot_key_sample_threshold(spark: SparkSession) -> int:
    return min(_hot_key_row_threshold(spark), HOT_KEY_SAMPLE_COUNT)


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def _hot_key_row_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
