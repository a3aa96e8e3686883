"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006: each
document gets an exponentially distributed key divided by its quality weight. Within each source,
documents are selected in key order until their cumulative size reaches the budget.

To avoid sorting a whole source, keys are grouped into range buckets and the cumulative size is
computed over the sorted buckets. Only the bucket where the budget runs out is split again, down to
a single key. This gives one cutoff per source, which each document is compared against in place.
The only single-partition step handles one row per source. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.frames import union_by_name
from storepulse.llm.columns import document_key, text_or_empty
from storepulse.operators.skew import lookup_join
from storepulse.session import staged, staging, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_RUN = r"[!#$%&*|]+"

# Null, zero and negative quality weights are raised to this, so those documents are sampled last.
LEAST_WEIGHT = 1e-12

# Number of buckets per key range. A billion documents need about five iterations.
BANDS = 256


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` has ``source`` and ``weight`` columns; null is treated as a regular source. Weights
    for duplicate sources are summed, and sources without a positive weight are excluded. The total
    target size is ``budget`` times the corpus size. Each source is capped at ``max_epochs`` times
    its own size, with the excess redistributed to the others by weight. ``quality`` is the
    per-document sampling weight and defaults to :func:`prose_weight`.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 2
    quality: Column | None = None
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Build :class:`MixConfig` weights by repeating ``cycle`` over sorted sources, nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.array(*(F.lit(float(value)) for value in cycle)), index % len(cycle)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def word_count() -> Column:
    """Return the document size as the number of words delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def prose_weight() -> Column:
    """Return a heuristic quality weight: 1 for plain prose, 0.5 at one symbol run per 100 bytes."""
    text = text_or_empty()
    return 1 / (
        1 + 100 * (F.regexp_count(text, F.lit(SYMBOL_RUN)) / (F.octet_length(text) + 1))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix.

    Returns ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and
    ``copies``. Documents are never split, so a source misses its target by at most half a document.
    Null text has size 0. Sampling keys are derived from the ID, text and seed, so results are
    deterministic. Rows with the same ID and text share a key and are selected or skipped together.
    """
    keyed = written(docs.select(*_sampling_columns(config)), "mix-draws")
    return _with_copies(keyed, _compute_cutoffs(keyed, config)).select(
        "doc.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by the number of copies that :func:`plan_mix` assigns it."""
    with staged(docs.select(*_sampling_columns(config))) as keyed:
        cutoffs = _compute_cutoffs(keyed, config)
    mix_plan = _with_copies(
        docs.select(*_sampling_columns(config), F.struct("*").alias("row")), cutoffs
    )
    return mix_plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Build the sampling columns. ``key`` is the log of the exponential key, preserving order."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), document_key()), 12)
    uniform = (bits + 0.5) / 2.0**52
    quality = (prose_weight() if config.quality is None else config.quality).cast(
        "double"
    )
    positive_weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(LEAST_WEIGHT))
    key = F.log(-F.log(uniform) / F.least(positive_weight, F.lit(1 / LEAST_WEIGHT)))
    return [
        document_key().alias("doc"),
        _source_join_key(),
        word_count().alias("size"),
        key.alias("key"),
    ]


def _with_copies(keyed: DataFrame, cutoffs: DataFrame) -> DataFrame:
    is_sampled = F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False))
    joined = lookup_join(keyed, cutoffs, ["origin"], salt_by=["doc"])
    return joined.withColumn("copies", F.col("epochs") + is_sampled.cast("int"))


def _compute_cutoffs(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the ``last_key`` to get an extra copy, if any."""
    with staging() as stage:
        targets = stage(_compute_targets(keyed, config))
        ranges, candidates, selected = (
            targets,
            keyed.select("origin", "key", "size"),
            [],
        )
        while not selected or not ranges.isEmpty():
            bounds = ranges.filter("left > 0").select("origin", "left", "low", "high")
            in_range = lookup_join(candidates, bounds, ["origin"]).filter(
                "key BETWEEN low AND high"
            )
            # The first range spans a whole source. Later ones are small, so stage them for reuse.
            in_range = stage(in_range) if selected else in_range
            buckets = stage(_buckets_within_budget(in_range))
            # Include a single-key bucket unless that moves the total further from the budget.
            selected.append(
                buckets.filter("size <= left OR low = high AND size <= 2 * left")
            )
            ranges = buckets.filter("size > left AND low < high")
            candidates = in_range.select(*candidates.columns)
        last_keys = (
            union_by_name(*selected)
            .groupBy("origin")
            .agg(F.max("high").alias("last_key"))
        )
        return written(
            targets.join(last_keys, "origin", "left").hint("rebalance"), "mix-cutoffs"
        )


def _buckets_within_budget(keyed: DataFrame) -> DataFrame:
    """Return the key buckets that start within budget, with the budget ``left`` before each."""
    bucket = F.floor(
        F.try_divide(F.col("key") - F.col("low"), F.col("high") - F.col("low")) * BANDS
    )
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.groupBy("origin", "left", bucket.alias("band"))
        .agg(F.sum("size").alias("size"), *_key_range())
        .withColumn(
            "left", F.col("left") - F.zeroifnull(F.sum("size").over(preceding_rows))
        )
        .filter("left > 0")
    )


def _key_range() -> list[Column]:
    return [F.min("key").alias("low"), F.max("key").alias("high")]


def _compute_targets(keyed: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` size, split into full ``epochs`` and a remainder ``left``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Capping each
    prefix of that order gives a level (size per unit weight) for the remaining sources, and the
    highest of these levels determines the final allocation.
    """
    sources = keyed.groupBy("origin").agg(
        F.sum("size").alias("source_size"), *_key_range()
    )
    positive_weights = config.weights.filter("weight > 0").select(
        _source_join_key(), F.col("weight").cast("double")
    )
    weights = positive_weights.groupBy("origin").agg(F.sum("weight").alias("weight"))

    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_epochs
    window = Window.orderBy((cap / weight).asc_nulls_last(), "origin")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def compute_remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - F.coalesce(
            F.sum(used).over(preceding_rows), F.lit(0)
        )

    level = F.try_divide(
        compute_remaining(size * config.budget, cap), compute_remaining(weight, weight)
    )
    share = F.coalesce(weight * F.max("level").over(all_rows), F.lit(0.0))
    epochs = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    return (
        sources.join(weights, "origin", "left")
        .withColumn("level", F.when(weight.isNotNull(), level))
        .withColumn("target", F.least(share, cap))
        .withColumn("epochs", epochs)
        .withColumn("left", F.col("target") - F.col("epochs") * size)
        .drop("weight", "level")
    )
