"""Exact substring deduplication of a corpus using sharded suffix arrays.

Lee et al., "Deduplicating training data makes language models better", ACL 2022. A *window* is a
substring of the minimum length. Comparing all pairs of shards would take quadratic time, so text is
partitioned by content to co-locate equal windows:

1. A window's *anchor* is the minimum hash of its quarter-length substrings (Schleimer, Wilkerson
   and Aiken, "Winnowing", 2003). Consecutive windows with the same anchor form a *segment*. Equal
   windows have equal anchors, so a segment whose anchor occurs only once contains no repeats.
2. Segments are counted and deduplicated, then assigned to shards by anchor.
3. Each shard builds a suffix array, in which equal windows are adjacent, and its LCP array.
4. A skewed anchor, with too much text for one shard, is *spread* over many. Each of these emits its
   distinct windows as a sorted run, and the runs are merged by binary search, one range partition
   (*part*) at a time.

Outside a shard, segments and windows are compared by 128-bit digests instead of their bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.common import sum_where
from storepulse.llm.batches import to_text_buffer
from storepulse.llm.columns import document_key, text_bytes
from storepulse.llm.suffix_arrays import (
    build_lcp_array,
    flag_cross_run_duplicates,
    build_suffix_array,
)
from storepulse.operators.skew import lookup_join, repartition_by
from storepulse.session import staging, written

WINDOWS_AT_ONCE = 2**16
DIGEST = "S16"

# Each merge handles a digest range holding at most this many shards' worth of windows.
MAX_SHARDS_PER_PART = 16

SEGMENTS = (
    "doc struct<doc_id: long, text_hash: long>, start int, length int, "
    "anchor long, recurs boolean, digest binary"
)
SHARD_TEXTS = "shard long, digest binary, copies long, is_spread boolean, text binary"
REPEATS = "digest binary, first int, last int"
FINDINGS = f"{REPEATS}, part long, run binary"
RESULT = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"

# An entry in a sorted run: window digest, segment digest and start offset within the segment.
RUN_ENTRY = np.dtype([("window", DIGEST), ("segment", "V16"), ("start", "<i4")])


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**17
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each input row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts
    anywhere else in the input, in the same row or another, overlaps included. All occurrences are
    removed, so duplicate rows lose every window. Substrings never cross document boundaries.

    ``removed`` lists the maximal spans as ``start`` and exclusive ``end``. ``kept`` is binary,
    since a span may begin or end inside a character. Null text is treated as empty. ``shard_bytes``
    is the amount of text per suffix array. It does not affect results, but a suffix array is built
    fastest if it fits in the CPU cache.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    with staging() as stage:
        candidates = stage(_find_shared_segments(texts, min_bytes, shard_bytes, stage))
        repeats = stage(
            _find_repeated_windows(texts, candidates, min_bytes, shard_bytes, stage)
        )
        start = F.col("start")
        span = F.array(start + F.col("first"), start + F.col("last") + min_bytes)
        occurrences = lookup_join(
            candidates.select("doc", "start", "digest"), repeats, ["digest"]
        )
        spans_by_doc = occurrences.groupBy("doc").agg(
            F.flatten(F.collect_set(span)).alias("spans")
        )
        spans = written(spans_by_doc, "repeated-spans")

    return texts.join(spans, "doc", "left").mapInArrow(_remove_spans, RESULT)


def _find_shared_segments(
    texts: DataFrame, width: int, shard_bytes: int, stage
) -> DataFrame:
    """Find segments whose anchor occurs more than once; ``is_spread`` flags skewed anchors."""
    segments = stage(texts.mapInArrow(partial(_find_segments, width=width), SEGMENTS))
    anchors = segments.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.max("recurs")).alias("is_shared"),
        (F.sum("length") > shard_bytes).alias("is_spread"),
    )
    shared_anchors = stage(anchors.filter("is_shared").drop("is_shared"))
    return lookup_join(segments.drop("recurs"), shared_anchors, ["anchor"])


def _find_repeated_windows(
    texts: DataFrame, candidates: DataFrame, width: int, shard_bytes: int, stage
) -> DataFrame:
    """Return ``first`` and ``last`` starts of contiguous repeated windows per segment digest."""
    canonical = F.min(F.struct("doc", "start", "length", "anchor", "is_spread")).alias(
        "example"
    )
    segment_counts = candidates.groupBy("digest").agg(
        F.count("*").alias("copies"), canonical
    )
    deduped = stage(segment_counts.select("digest", "copies", "example.*"))
    is_skewed = F.col("is_spread")
    totals = deduped.agg(
        sum_where(~is_skewed, "length"), sum_where(is_skewed, "length")
    ).first()
    regular_shards, skew_shards = (ceil((total or 1) / shard_bytes) for total in totals)
    # Fewer parts keep the sorted runs long, but every task should get one.
    num_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(ceil(skew_shards / MAX_SHARDS_PER_PART), min(skew_shards, num_tasks))

    skew_shard_id = regular_shards + F.pmod(F.xxhash64("digest"), skew_shards)
    shard_id = F.when(is_skewed, skew_shard_id).otherwise(
        F.pmod(F.xxhash64("anchor"), regular_shards)
    )
    segment = F.struct(
        shard_id.alias("shard"), "digest", "copies", "is_spread", "start", "length"
    )
    segments_by_doc = deduped.groupBy("doc").agg(
        F.collect_list(segment).alias("segments")
    )
    shard_texts = texts.join(segments_by_doc, "doc").mapInArrow(
        _fetch_segments, SHARD_TEXTS
    )

    def search(segments: pa.Table) -> pa.Table:
        return _search_shard(segments, width, parts)

    results = stage(
        repartition_by(shard_texts, "shard")
        .groupBy("shard")
        .applyInArrow(search, FINDINGS)
    )
    runs = results.filter("run IS NOT NULL").select("part", "run")
    cross_shard = (
        repartition_by(runs, "part").groupBy("part").applyInArrow(_merge_runs, REPEATS)
    )
    within_shard = results.filter("run IS NULL").select(*cross_shard.columns)
    return (
        within_shard.union(cross_shard)
        .groupBy("digest", F.floor(F.col("first") / width))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(*cross_shard.columns)
    )


def compute_window_anchors(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it is the hash of the window's leading substring.

    Rolling hashes, then their sliding minima, are built by doubling the bytes covered at each step.
    """
    random_ints = np.random.default_rng(0).integers(
        2**64, size=256 + 32, dtype=np.uint64
    )
    hashes = random_ints[:256][data]
    factors = iter(random_ints[256:] | 1)
    ngram_size, covered = max(width // 4, 1), 1
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes = hashes[:-step] * next(factors) + hashes[step:]
        covered = covered + step
    min_hashes = hashes
    while covered < width:
        step = min(covered - ngram_size + 1, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64), min_hashes == hashes[: len(min_hashes)]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        xxhash.xxh3_128_digest(view[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]


def _find_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_text_buffer(batch["text"])
        doc_bounds = np.union1d(offsets, offsets - width + 1)
        for low in range(0, len(data) - width + 1, WINDOWS_AT_ONCE):
            anchors, is_leading = compute_window_anchors(
                data[low : low + WINDOWS_AT_ONCE + width - 1], width
            )
            high = low + len(anchors)
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_boundary[
                doc_bounds[slice(*np.searchsorted(doc_bounds, [low, high]))] - low
            ] = True
            bounds = np.flatnonzero(is_boundary)
            # An anchor recurs within a segment if it persists once its substring leaves the window.
            recurs = np.logical_or.reduceat(is_leading & ~is_boundary[1:], bounds[:-1])

            starts = low + bounds[:-1]
            ends = low + bounds[1:] + width - 1
            rows = np.searchsorted(offsets, starts, "right") - 1
            within_doc = ends <= offsets[rows + 1]
            starts = starts[within_doc]
            ends = ends[within_doc]
            rows = rows[within_doc]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors[starts - low],
                    "recurs": recurs[within_doc],
                    "digest": pa.array(_hash_spans(data, starts, ends), pa.binary()),
                }
            )


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_text_buffer(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        starts = (
            offsets[batch["segments"].value_parent_indices()]
            + segments["start"].to_numpy()
        )
        ends = starts + segments["length"].to_numpy()
        for chunk_start in range(0, len(segments), 4096):
            chunk = slice(chunk_start, chunk_start + 4096)
            texts = [
                data[start:end].tobytes()
                for start, end in zip(starts[chunk], ends[chunk])
            ]
            metadata = segments[chunk].drop_columns(["start", "length"])
            yield metadata.append_column("text", pa.array(texts, pa.binary()))


def _search_shard(segments: pa.Table, width: int, parts: int) -> pa.Table:
    """Return a shard's repeats and its sorted run of skewed-anchor windows, split into parts."""
    digests = to_text_buffer(segments["digest"].combine_chunks()).data.view("V16")
    # Duplicate input rows emit the same segments again; ``copies`` already counts them.
    digests, unique_indices = np.unique(digests, return_index=True)
    segments = segments.take(unique_indices)
    data, offsets = to_text_buffer(segments["text"].combine_chunks())
    suffixes = build_suffix_array(data)
    groups = np.cumsum(build_lcp_array(data, suffixes, width) < width)

    rows = np.repeat(np.arange(len(segments)), np.diff(offsets))[suffixes]
    is_window = suffixes + width <= offsets[1:][rows]
    suffixes = suffixes[is_window]
    groups = groups[is_window]
    rows = rows[is_window]
    is_repeated = np.bincount(groups, segments["copies"].to_numpy()[rows])[groups] > 1
    starts = suffixes - offsets[rows]
    repeats = _windows_to_ranges(digests, rows[is_repeated], starts[is_repeated])

    in_run = (np.diff(groups, prepend=-1) > 0) & segments["is_spread"].to_numpy()[rows]
    run = np.empty(in_run.sum(), RUN_ENTRY)
    run["window"] = _hash_spans(data, suffixes[in_run], suffixes[in_run] + width)
    run["segment"], run["start"] = digests[rows[in_run]], starts[in_run]
    return pa.concat_tables(
        [repeats, _partition_run(run, parts)], promote_options="default"
    )


def _partition_run(run: np.ndarray, parts: int) -> pa.Table:
    """Sort ``run`` and range-partition it by digest, using the same boundaries in every shard."""
    run = run[np.argsort(run["window"])]
    prefixes = run["window"].copy().view(">u8")[::2]
    part_ids, starts = np.unique(
        (prefixes >> 1) // (2**63 // parts + 1), return_index=True
    )
    chunks = [run[start:end].tobytes() for start, end in pairwise([*starts, len(run)])]
    return pa.table(
        {"part": part_ids.astype(np.int64), "run": pa.array(chunks, pa.binary())}
    )


def _merge_runs(part: pa.Table) -> pa.Table:
    runs = [np.frombuffer(run, RUN_ENTRY) for run in part["run"].to_pylist()]
    repeats = np.concatenate(runs)[
        flag_cross_run_duplicates([run["window"] for run in runs])
    ]
    return _windows_to_ranges(
        *np.unique(repeats["segment"], return_inverse=True), repeats["start"]
    )


def _windows_to_ranges(
    digests: np.ndarray, rows: np.ndarray, starts: np.ndarray
) -> pa.Table:
    """Collapse consecutive window starts into per-segment ranges. ``rows`` indexes ``digests``."""
    packed_keys = np.sort(rows << 32 | starts)
    first_keys = packed_keys[np.diff(packed_keys, prepend=-2) > 1]
    last_keys = packed_keys[np.diff(packed_keys, append=2**62) > 1]
    return pa.table(
        {
            "digest": pa.array(digests[first_keys >> 32].tolist(), pa.binary()),
            "first": first_keys.astype(np.int32),
            "last": last_keys.astype(np.int32),
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), [[] for _ in range(len(batch))]
        sizes = pa.array(map(len, texts), pa.int64())
        for row in np.flatnonzero(batch["spans"].is_valid()):
            removed[row] = _merge_spans(
                batch["spans"][row].values.to_numpy().reshape(-1, 2)
            )
            gaps = pairwise([(0, 0), *removed[row], (None, None)])
            texts[row] = b"".join(
                texts[row][left[1] : right[0]] for left, right in gaps
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("doc_id"),
                "n_bytes": sizes,
                "removed": pa.array(removed, spans_type),
                "kept": pa.array(texts, pa.binary()),
            }
        )


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    starts, ends = np.sort(spans, axis=0).T
    has_gap = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    return list(
        zip(starts[has_gap[:-1]].tolist(), ends[has_gap[1:]].tolist(), strict=True)
    )
