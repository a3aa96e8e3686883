"""Detect benchmark passages in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles at fixed offsets. A matching document must
contain all of them, so with shingles ordered by frequency, the prefix filter needs only the rarest
one (Chaudhuri, Ganti and Kaushik, ICDE 2006). That shingle is the join key against the documents,
and its offset gives the window's candidate start position. Length and positional filters prune the
candidates (Xiao et al., WWW 2008), and the rest are verified by exact match.

The corpus is scanned once, and shingles are prefiltered against the benchmark during the scan. Uses
only built-in Spark functions.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.common import evaluate_once
from storepulse.llm.columns import document_key, text_or_empty
from storepulse.operators.skew import lookup_join
from storepulse.session import staging, written

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

# Maximum number of 64-bit rows in the bitmap filter, regardless of benchmark size.
BITMAP_FILTER_ROWS = 2**21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, shingle_size: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    A window is ``window_size`` consecutive words of a ``benchmark`` item (``item_id``, ``text``),
    or the whole item if it is shorter. Matching ignores ASCII punctuation and case. ``hit_words``
    holds the sorted, zero-based positions of words covered by any matching window, and ``item_ids``
    holds the sorted, distinct IDs of the items those windows come from.

    Null and empty texts have no words or windows. Items with a null ID still match but are omitted
    from ``item_ids``. Duplicate rows in ``docs`` are preserved; duplicates in ``benchmark`` have no
    effect. Results do not depend on ``shingle_size``.
    """
    lengths, hits = _compute_lengths_and_hits(
        docs, benchmark, window_size, shingle_size
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return lengths.join(hits, "doc", "left").select(
        "doc.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, shingle_size: int = 3
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    _, hits = _compute_lengths_and_hits(docs, benchmark, window_size, shingle_size)
    keyed = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return keyed.join(hits.select("doc"), "doc", "left_anti").select("row.*")


def _compute_lengths_and_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    if min(window_size, shingle_size) < 1:
        raise ValueError("Windows and shingles need at least one word")
    with staging() as stage:
        items = benchmark.select("item_id", _tokenize()).filter(F.size("words") > 0)
        passage = F.explode(_ngrams(F.col("words"), window_size)).alias("passage")
        passages = stage(items.select("item_id", passage).distinct())
        windows = stage(
            _shingle_passages(passages.select("passage").distinct(), shingle_size)
        )
        window_shingles = windows.select(
            "window", F.posexplode("shingles").alias("offset", "shingle")
        )

        widths = (
            windows.select(F.least("length", F.lit(shingle_size))).distinct().collect()
        )
        postings = stage(
            _build_postings(
                docs, window_shingles, sorted(width for (width,) in widths) or [1]
            )
        )
        prefixes = stage(
            _select_rarest_shingles(window_shingles, postings).join(
                windows.drop("passage"), "window"
            )
        )
        matches = stage(
            _verify_candidates(
                _find_candidates(postings, prefixes), postings, shingle_size
            )
        )

        window_items = stage(
            passages.join(windows, "passage").select("window", "item_id")
        )
        lengths = postings.filter("is_first").select(
            "doc", F.col("n_words").cast("long")
        )
        return written(lengths, "lengths"), written(
            _aggregate_hits(matches, window_items), "contamination"
        )


def _tokenize() -> Column:
    """Split text into words, lowercasing ASCII and replacing separators in one regex-free pass."""
    replacements = ascii_lowercase + " " * len(SEPARATORS)
    normalized = F.translate(
        text_or_empty(), ascii_uppercase + SEPARATORS, replacements
    )
    return evaluate_once(F.array_remove(F.split(normalized, " "), "")).alias("words")


def _ngrams(words: Column, n: int) -> Column:
    """Return space-joined word n-grams, or a single shorter one if there are under ``n`` words."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n), " ")
    )


def _shingle_passages(passages: DataFrame, shingle_size: int) -> DataFrame:
    """Shingle each passage and assign a ``window`` ID, which is stable only once materialized."""
    tokenized = passages.withColumn("words", F.split("passage", " "))
    return tokenized.select(
        F.monotonically_increasing_id().alias("window"),
        "passage",
        F.size("words").alias("length"),
        _ngrams(F.col("words"), shingle_size).alias("shingles"),
    )


def _build_postings(
    docs: DataFrame, window_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document shingles that may be in ``window_shingles``, with their ``position``.

    Shingles are filtered by a bitmap of benchmark shingle hashes. It has no false negatives, and
    false positives drop out in later joins. Every row of ``docs`` also keeps one posting flagged
    ``is_first``.
    """
    digest = F.xxhash64("shingle")
    slot = F.pmod(F.shiftright(digest, 6), F.lit(BITMAP_FILTER_ROWS)).alias("slot")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    bitmap_filter = window_shingles.groupBy(slot).agg(F.bit_or(mask).alias("bits"))

    n_words = F.size("words")
    fields = [f"word_{index}" for index in range(widths[-1])]
    shifted = [
        F.slice("words", i + 1, n_words).alias(name) for i, name in enumerate(fields)
    ]
    concat_parts = [
        part for name in fields for part in (F.lit(" "), F.col("next")[name])
    ]
    shingles = F.array(*(F.concat(*concat_parts[1 : 2 * width]) for width in widths))
    return (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", _tokenize())
        .select("doc", n_words.alias("n_words"), F.arrays_zip(*shifted).alias("runs"))
        .select("doc", "n_words", F.posexplode_outer("runs").alias("position", "next"))
        .select(
            "doc",
            "n_words",
            "position",
            F.posexplode(shingles).alias("width", "shingle"),
        )
        .withColumn(
            "is_first", (F.coalesce("position", F.lit(0)) == 0) & (F.col("width") == 0)
        )
        .withColumn("slot", slot)
        .join(F.broadcast(bitmap_filter), "slot", "left")
        .filter(F.col("is_first") | (F.col("bits").bitwiseAND(mask) != 0))
        .select("doc", "n_words", "position", "shingle", "is_first")
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, postings: DataFrame
) -> DataFrame:
    """Select each window's rarest ``shingle`` in the corpus; drop the window if it never occurs."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    joined = lookup_join(window_shingles, frequencies, ["shingle"], "left").fillna(
        0, ["frequency"]
    )
    rarest = F.min(F.struct("frequency", "shingle", "offset")).alias("rarest")
    prefixes = joined.groupBy("window").agg(rarest).filter("rarest.frequency > 0")
    return prefixes.select("window", "rarest.shingle", "rarest.offset")


def _find_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return start positions where a window's prefix matches and the window fits the document."""
    start = F.col("position") - F.col("offset")
    in_bounds = start.between(0, F.col("n_words") - F.col("length"))
    joined = lookup_join(postings, prefixes, ["shingle"], bulk=4)
    return joined.filter(in_bounds).select(
        "doc", start.alias("start"), "window", "length", "shingles"
    )


def _verify_candidates(
    candidates: DataFrame, postings: DataFrame, shingle_size: int
) -> DataFrame:
    """Keep candidates where shingles covering the whole window match at the expected positions."""
    last_offset = F.size("shingles") - 1
    offsets = F.array_union(
        F.sequence(F.lit(0), last_offset, F.lit(shingle_size)), F.array(last_offset)
    )
    key_cols = ["doc", "start", "window", "length"]
    exploded = candidates.select(
        "*", F.size(offsets).alias("needed"), F.explode(offsets).alias("offset")
    )
    expected = exploded.select(
        *key_cols,
        "needed",
        (F.col("start") + F.col("offset")).alias("position"),
        F.get("shingles", "offset").alias("shingle"),
    )
    return (
        expected.join(postings, ["doc", "position", "shingle"], "left_semi")
        .groupBy(*key_cols, "needed")
        .agg(F.size(F.collect_set("position")).alias("present"))
        .filter("present = needed")
        .select(*key_cols)
    )


def _aggregate_hits(matches: DataFrame, window_items: DataFrame) -> DataFrame:
    """Collect the matched word positions and item IDs for each document.

    Array sizes are bounded by the document length and the number of benchmark items.
    """
    spans = F.collect_set(F.struct("start", "length"))
    positions = F.transform(
        spans, lambda span: F.sequence(span.start, span.start + span["length"] - 1)
    )
    return (
        lookup_join(matches, window_items, ["window"])
        .groupBy("doc")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(positions))).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
