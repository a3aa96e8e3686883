import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storepulse.llm import queries, repeated_spans, suffix_arrays
from tests.building import assert_rows, table, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_span_removal(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [hash(text[i : i + width]) for i in range(len(text) - width + 1)]

    counts = Counter(
        window_hash for text in texts for window_hash in hash_windows(text)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for i, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                repeat_mask[i : i + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        results.append((row[0], len(text), spans, retained))
    return results


def assert_matches_reference(
    spark, rows: list[tuple], width: int, **options: int
) -> None:
    result_df = repeated_spans.remove_repeated_spans(
        documents(spark, rows), width, **options
    )
    assert sorted(collect_tuples(result_df), key=repr) == sorted(
        reference_span_removal(rows, width), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 20])).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [text[i : i + limit] for i in suffix_array]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert suffix_arrays.build_lcp_array(data, suffix_array, limit).tolist() == expected


def test_long_text_fallback_matches_packed_key_sort(monkeypatch):
    data = np.frombuffer((3 * generate_text(1, 200)).encode(), np.uint8)
    packed_result = suffix_arrays.build_suffix_array(data)
    monkeypatch.setattr(suffix_arrays, "POSITION_BITS", 8)
    assert suffix_arrays.build_suffix_array(data).tolist() == packed_result.tolist()


@given(st.lists(st.sets(st.integers(0, 20)).map(sorted), min_size=1))
def test_flags_duplicate_keys_across_sorted_runs(runs):
    keys = [key for run in runs for key in run]
    is_duplicate = suffix_arrays.flag_cross_run_duplicates(
        [np.array(run, np.int64) for run in runs]
    )
    assert is_duplicate.tolist() == [keys.count(key) > 1 for key in keys]


def test_matches_respect_min_length_and_document_boundaries(spark):
    rows = [
        (1, "1abcde2"),
        (2, "3abcde"),
        (3, "vwxy7vwxy"),
        (4, "fgh"),
        (5, "ij"),
        (6, "fghij"),
    ]
    rows += [(7, "zzzzzz"), (8, "qqqqq"), (9, "ämnop"), (10, "Ĥmnop")]
    result_df = repeated_spans.remove_repeated_spans(documents(spark, rows), 5).select(
        "doc_id", "kept"
    )
    changed = {1: b"12", 2: b"3", 7: b"", 9: b"\xc3", 10: b"\xc4"}
    assert_rows(
        result_df,
        [(doc_id, changed.get(doc_id, text.encode())) for doc_id, text in rows],
    )


@pytest.mark.parametrize(("width", "shard_bytes"), [(1, 50), (12, 600), (16, 2**19)])
def test_dense_repeats_match_reference(
    spark, as_if_large, monkeypatch, width, shard_bytes
):
    monkeypatch.setattr(repeated_spans, "WINDOWS_AT_ONCE", 500)
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\0é", [9, 9, 1], k=2 * n))) for n in range(70)]
    assert_matches_reference(spark, rows, width, shard_bytes=shard_bytes)


def test_passage_in_every_document_is_removed_across_shards(spark):
    rows = [
        (
            n,
            generate_text(n // 2, 40)[n % 7 :]
            + generate_text(0, 50)
            + generate_text(n // 3, 30),
        )
        for n in range(150)
    ]
    assert_matches_reference(spark, rows, 400, shard_bytes=8000)


def test_edge_cases_match_reference(spark):
    periodic_rows = [
        (1, "ab " * 50_000),
        (2, generate_text(3, 100) + "x" * 401),
        (3, generate_text(4, 45) * 3),
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            *periodic_rows,
            (4, generate_text(905, 60_000)[-400:]),
        ],
        400,
    )
    assert_matches_reference(spark, [], 400)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_span_removal(rows, 400)
    ]
    assert any(row[3] > 1 for row in expected)
    assert_rows(queries.without_repeated_spans(spark, sample_dir), expected)


def test_query_measures_span_length_in_bytes_not_words(spark, tmp_path):
    short = generate_text(1, 100)[:399]
    long = generate_text(2, 100)[:400]
    assert min(len(short.split()), len(long.split())) > 50
    rows = [(1, f"1{short}1"), (2, f"2{short}2"), (3, f"3{long}3"), (4, f"4{long}4")]
    table(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.without_repeated_spans(spark, str(tmp_path)).drop("kept_sha256")
    assert_rows(
        result_df, [(1, 401, 0, 0), (2, 401, 0, 0), (3, 402, 400, 1), (4, 402, 400, 1)]
    )
