"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", STOC 2002).

Exact Hamming distances are computed between tiles of fingerprints using XOR and popcount. The
distance between two fingerprints is at least the difference of their popcounts, so tile pairs whose
popcounts differ by more than the radius are pruned. The same bound holds for differences summed
over fingerprint segments, and prunes far more: all but 1 in 70 pairs with 4 segments, and all but 1
in 3 million with 16. Larger corpora therefore use more segments, which does not affect results.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.columns import document_id, document_key, text_bytes
from storepulse.operators.components import label_connected_components
from storepulse.operators.skew import lookup_join, repartition_by
from storepulse.session import staged, staging, written

FINGERPRINT_BITS = 64
HASH_SEED = 42

SHINGLES_PER_CHUNK = 2**16
EDGES_PER_CHUNK = 2**20

# Each tile is replicated to its neighbouring cells, so extra segments eventually cost too much.
MAX_SEGMENTS = 16
MAX_NEIGHBOR_CELLS = 300


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` (a signed long) for each row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer words than a
    shingle is treated as one shingle. Null or blank text has the fingerprint zero.
    """
    return docs.select(document_id(), _fingerprint(shingle_words))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Compute :func:`fingerprints` for ``docs`` and group them with :func:`group_fingerprints`."""
    hashes = written(fingerprints(docs, shingle_words), "fingerprints")
    return group_fingerprints(hashes, radius, tile_rows)


def group_fingerprints(
    hashes: DataFrame, radius: int = 2, tile_rows: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest id in the connected component. Duplicate rows are preserved. Rows with a null id are
    connected like any other; ``component_id`` is null if all ids in the component are null.
    Identical fingerprints are deduplicated before comparison.
    """
    hashes = hashes.select("doc_id", "fingerprint")
    min_id = F.min("doc_id").alias("doc_id")
    with staging() as stage:
        deduped = stage(
            hashes.groupBy("fingerprint").agg(min_id, F.count("*").alias("rows"))
        )
        labels = _label_connected_fingerprints(
            deduped.select("fingerprint"), radius, tile_rows
        )
        labelled = stage(deduped.join(labels, "fingerprint"))
        component_ids = labelled.groupBy("label").agg(min_id)
        near_matches = lookup_join(
            labelled.select("fingerprint", "label"), component_ids, ["label"]
        )
        exact_matches = deduped.filter("rows > 1").drop("rows")
        matches = (
            near_matches.drop("label").unionByName(exact_matches).groupBy("fingerprint")
        )
        groups = written(
            matches.agg(F.min("doc_id").alias("component_id")), "near-duplicates"
        )
    return lookup_join(hashes, groups, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row of ``docs`` per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by the smallest text hash.
    Unrelated texts are all kept, even if their ids are equal or null. Only the keys of duplicates
    are joined to ``docs``, so no text is shuffled as long as those keys fit a broadcast.
    """
    sort_key = F.struct(
        document_id().isNull().alias("lacks_id"), document_key().alias("doc")
    )
    with staged(
        docs.select(sort_key.alias("doc_id"), _fingerprint(shingle_words))
    ) as hashes:
        is_canonical = (F.col("doc_id") == F.col("component_id")).alias("stays")
        key_counts = (
            group_fingerprints(hashes, radius).groupBy("doc_id", is_canonical).count()
        )
        duplicates = written(key_counts.filter("count > 1 OR NOT stays"), "copies")

    keyed = docs.select(sort_key.alias("doc_id"), F.struct("*").alias("row"))
    deduped = keyed.join(duplicates, "doc_id", "left_anti")
    tied_keys = duplicates.filter("stays")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped = deduped.union(
            keyed.join(tied_keys, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(first_row)
        )
    return deduped.select("row.*")


def _fingerprint(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text_bytes()).alias("fingerprint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, skip, None) for skip in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _label_connected_fingerprints(
    distinct_hashes: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Assign a component ``label`` to each ``fingerprint`` with a neighbour within ``radius``.

    A *cell* holds the fingerprints with the same per-segment popcounts, in tiles of about
    ``tile_rows``. Each tile is compared with itself and all later tiles within the radius.
    """
    num_segments = _choose_segment_count(distinct_hashes.count(), radius, tile_rows)
    with_cell = distinct_hashes.withColumn(
        "cell", _cell(F.col("fingerprint"), num_segments, radius)
    )
    offsets = F.array(
        *(
            F.lit(offset).cast("long")
            for offset in _neighbor_cell_offsets(num_segments, radius)
        )
    )
    with staging() as stage:
        cells = stage(
            with_cell.groupBy("cell").agg(
                F.ceil(F.count("*") / tile_rows).alias("tiles")
            )
        )
        tiles = stage(
            lookup_join(with_cell, cells, ["cell"])
            .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
            .agg(F.collect_list("fingerprint").alias("hosts"))
        )
        cell_probes = tiles.select("*", F.explode(offsets).alias("step")).select(
            (F.col("cell") + F.col("step")).alias("cell"),
            F.when(F.col("step") == 0, F.col("tile")).otherwise(0).alias("first"),
            F.col("hosts").alias("visitors"),
        )
        tile_probes = lookup_join(cell_probes, cells, ["cell"]).select(
            "cell",
            F.explode(F.sequence("first", F.col("tiles") - 1)).alias("tile"),
            "visitors",
        )
        pairs = repartition_by(tile_probes, "cell", "tile").join(
            tiles.hint("merge"), ["cell", "tile"]
        )
        compare = partial(_compare_tiles, radius=radius)
        edges = pairs.select("visitors", "hosts").mapInArrow(compare, "a long, b long")
        return label_connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )


def _segment_bounds(num_segments: int) -> list[tuple[int, int]]:
    return list(
        pairwise(FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1))
    )


def _place_values(num_segments: int, radius: int) -> list[int]:
    """Return each segment's place value in a cell id. Digit overflow only adds tile comparisons."""
    base = FINGERPRINT_BITS // num_segments + 2 + min(radius, 4)
    return [base**i for i in range(num_segments)]


def _cell(fingerprint: Column, num_segments: int, radius: int) -> Column:
    popcounts = (
        F.bit_count(
            F.shiftrightunsigned(
                F.shiftleft(fingerprint, low), FINGERPRINT_BITS - (high - low)
            )
        )
        for low, high in _segment_bounds(num_segments)
    )
    values = _place_values(num_segments, radius)
    return sum(
        count.cast("long") * value
        for count, value in zip(popcounts, values, strict=True)
    )


def _neighbor_cell_offsets(num_segments: int, radius: int) -> list[int]:
    """Return non-negative id offsets to cells whose popcounts are within L1 distance ``radius``."""
    deltas = [
        sign * value
        for value in _place_values(num_segments, radius)
        for sign in (1, -1)
    ]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _choose_segment_count(num_distinct: int, radius: int, tile_rows: int) -> int:
    """Return the largest segment count at which a typical cell still fills a quarter of a tile."""

    def is_efficient(num_segments: int) -> bool:
        widths = (high - low for low, high in _segment_bounds(num_segments))
        same_cell_prob = prod(comb(2 * width, width) / 4**width for width in widths)
        enough_rows = num_distinct * same_cell_prob >= tile_rows / 4
        return (
            enough_rows
            and len(_neighbor_cell_offsets(num_segments, radius)) <= MAX_NEIGHBOR_CELLS
        )

    num_segments = 1
    while num_segments < MAX_SEGMENTS and is_efficient(num_segments + 1):
        num_segments += 1
    return num_segments


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Match fingerprints within ``radius`` per tile pair; yield edges spanning their components."""
    edges, num_buffered = [], 0
    for batch in batches:
        for pair in zip(*batch.columns, strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            edges.append(
                np.stack([left[matches // len(right)], right[matches % len(right)]])
            )
            num_buffered += len(matches) + 1
            if num_buffered > EDGES_PER_CHUNK:
                yield _to_star_edges(np.hstack(edges))
                edges, num_buffered = [], 0
    if edges:
        yield _to_star_edges(np.hstack(edges))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star graph, so dense components do not emit every pair."""
    nodes, endpoints = np.unique(edges.view(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[is_leaf]], "b": nodes[is_leaf]})
