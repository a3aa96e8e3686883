import random

import pytest
import xxhash

from storepulse.llm import queries, simhash
from tests.building import assert_rows, table, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [
        w
        for w in lowercased.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if w
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * c.count("1") > len(hash_bits)] for c in zip(*hash_bits)),
        2,
    )


def reference_clusters(fingerprints: list[tuple], radius: int) -> list[tuple]:
    clusters = {value: {value} for _, value in fingerprints}
    for a in clusters:
        for b in clusters:
            if (a ^ b).bit_count() <= radius and clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in clusters[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_fingerprints(rows: list[tuple]) -> list[tuple]:
    return [(row[0], (row[1] + 2**63) % 2**64 - 2**63, *row[2:]) for row in rows]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    expected = reference_clusters(
        [(r["doc_id"], reference_fingerprint(r["text"])) for r in rows], 2
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected_hex)


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    rows = make_edge_case_rows() + [
        (1, "One TWO"),
        (2, "one\n\ttwo "),
        (3, "É b c"),
        (4, "é b c"),
    ]
    expected = reference_clusters(
        [(row[0], reference_fingerprint(row[1])) for row in rows], 2
    )
    assert {(903, 0, 901), (2, reference_fingerprint("one two"), 1)} <= set(expected)
    assert_rows(
        simhash.find_near_duplicate_groups(documents(spark, rows)),
        to_signed_fingerprints(expected),
    )


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 4), (3, 16)])
def test_chains_and_dense_groups_link_across_cells_and_tiles(
    spark, as_if_large, radius, tile_rows
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    values += [
        flip_random_bits(value, radius + extra) for value in values for extra in (0, 1)
    ]
    values += [flip_random_bits(values[5], rng.randint(0, 2)) for _ in range(200)]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], radius))
    rng.shuffle(values)
    fingerprints_df = table(
        spark,
        "doc_id long, fingerprint long",
        to_signed_fingerprints(list(enumerate(values))),
    )
    expected = to_signed_fingerprints(
        reference_clusters(list(enumerate(values)), radius)
    )
    assert_rows(
        simhash.group_fingerprints(fingerprints_df, radius, tile_rows), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = (-(2**63), 901, 904, 905, 906, 907, 908, 908, None)
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_deduplication_handles_duplicate_and_null_ids(spark, as_if_large):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (1, a),
        (2, a),
        (2, b),
        (None, b),
        (None, c),
        (None, c),
        (3, d, "en"),
        (3, d, "fr"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(1, a), (2, b), (None, c), (3, d)]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_tuples(simhash.find_near_duplicate_groups(documents(spark, []))) == []
    )
