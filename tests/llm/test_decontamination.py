import random
import re

import pytest

from storepulse.llm.decontamination import drop_contaminated, find_contamination
from tests.building import assert_rows, table, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def items(spark, rows: list[tuple]):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    rows: list[tuple], benchmark: list[tuple], ngram_size: int
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= ngram_index[ngram] - {None}
        results.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids))
        )
    return results


def assert_matches_reference(
    spark, rows, benchmark, ngram_size: int = 10, shingle_words: int = 3
) -> None:
    result_df = find_contamination(
        documents(spark, rows), items(spark, benchmark), ngram_size, shingle_words
    )
    expected = reference_contamination(rows, benchmark, ngram_size)
    assert sorted(collect_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_ngram_must_match_fully_and_in_order(spark):
    rows = [
        (1, f"Start: {TEN_WORDS.upper().replace(' ', ',  ')}! End"),
        (2, TEN_WORDS.removesuffix(" ten")),
        (3, TEN_WORDS.replace("five six", "six five")),
        (4, f"{TEN_WORDS} eleven and a short item"),
        (5, TEN_WORDS.replace("five", "five more")),
    ]
    benchmark_df = items(spark, [(20, f"{TEN_WORDS} eleven"), (3, "Short item.")])
    assert sorted(
        collect_tuples(find_contamination(documents(spark, rows), benchmark_df))
    ) == [
        (1, 12, list(range(1, 11)), [20]),
        (2, 9, [], []),
        (3, 10, [], []),
        (4, 15, [*range(11), 13, 14], [3, 20]),
        (5, 11, [], []),
    ]


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_dense_overlaps_match_brute_force(spark, as_if_large, shingle_words):
    rng = random.Random(3)

    def random_text(length: int) -> str:
        return " ".join(
            rng.choices(["a", "B", "c", "É", "é"], [9, 9, 2, 1, 1], k=length)
        )

    benchmark = [(n, random_text(3 + n)) for n in range(9)] + [
        (50, "É"),
        (51, "c é"),
        (52, "a " * 20),
    ]
    assert_matches_reference(
        spark, [(n, random_text(n)) for n in range(60)], benchmark, 7, shingle_words
    )


def test_edge_case_rows_and_items_match_brute_force(spark):
    suffix = generate_text(905, 60_000)[-200:]
    duplicate_text = generate_text(907, 15)
    benchmark = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    benchmark += [
        (6, duplicate_text),
        (None, generate_text(909, 12)),
        (7, generate_text(1, 11)),
        (8, "X"),
    ]
    assert_matches_reference(spark, make_edge_case_rows(), benchmark)


def test_tokenization_matches_reference_for_every_latin1_character(spark):
    rows = [(code, f"{chr(code)}A{chr(code)}b{chr(code) * 2}") for code in range(256)]
    assert_matches_reference(spark, rows, [(1, "a b")])


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [(1, TEN_WORDS), (1, "clean"), (2, None), (None, "clean"), (None, TEN_WORDS)],
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(1, TEN_WORDS)]))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (2, None), (None, "clean")]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_reference(spark, [], [(1, TEN_WORDS)])
    assert_matches_reference(spark, [(1, TEN_WORDS)], [])
