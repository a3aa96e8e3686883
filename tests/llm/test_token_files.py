import os
import re
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from storepulse.llm import encoder, queries, token_files
from storepulse.llm.word_memory import WordCache
from tests import building
from tests.building import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,'!#_sStAJ1Σİé×÷Я",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]
# Combining marks and Hangul jamo, which can compose with the preceding character.
FRAGMENTS += "\u0301\u030c\u1100\u1161"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[Tokenizer, encoder.Encoder]:
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), encoder.Encoder(tokenizer_json, 2)


def plain_ids(text: str | None, name: str = WORDWISE) -> list[int]:
    return [*both(name)[0].encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
)
def test_word_cache_preserves_token_ids(name, texts):
    text_encoder = both(name)[1]
    assert text_encoder.is_wordwise == (name == WORDWISE)
    expected = [plain_ids(text, name) for text in texts]
    assert text_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoder, "MEMORY_BYTES", 3000)
    text_encoder = encoder.Encoder(both(WORDWISE)[1].definition, 2)
    for seed in (1, 2, 3, 4, 1, 4):
        assert text_encoder.encode(pa.array([generate_text(seed, 60)]))[
            0
        ].as_py() == plain_ids(generate_text(seed, 60))


def test_simple_letter_pairs_match_reference_tokenizer():
    letters = [
        chr(code) for code in range(0x500) if re.match(encoder.SIMPLE_WORD, chr(code))
    ]
    texts = [" ".join(first + second for second in letters) for first in letters]
    assert both(WORDWISE)[1].encode(pa.array(texts)).to_pylist() == list(
        map(plain_ids, texts)
    )


def test_words_differing_only_in_length_or_suffix_do_not_collide():
    texts = [
        filler * n + suffix
        for filler in "a\0é"
        for n in range(20)
        for suffix in ("", "b", "c")
    ]
    for _ in range(2):
        assert both(WORDWISE)[1].encode(pa.array(texts)).to_pylist() == list(
            map(plain_ids, texts)
        )


def test_cache_accepts_new_words_after_reaching_capacity():
    cache_misses = []

    def encode(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], encoder.IDS)

    word_cache = WordCache(3000, encode)
    word_cache.look_up(pa.array([f"w{n}" for n in range(1000)]))
    for _ in range(3):
        ids, offsets = word_cache.look_up(pa.array(["late", "late"]))
        assert (ids.tolist(), offsets.tolist()) == ([4, 4], [0, 1, 2])
    assert cache_misses.count("late") == 1


def test_token_offsets_query_matches_reference_tokenizer(
    spark, sample_dir, as_if_large
):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = plain_ids(row["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert_rows(queries.token_offsets(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    output_dir = str(tmp_path)
    token_files.write_token_files(
        documents(spark, make_edge_case_rows()), output_dir, tokenizer_file(WORDWISE), 2
    )
    actual = collect_tuples(
        token_files.read_token_files(spark, output_dir).orderBy("start")
    )
    assert [row[0] for row in actual] == [
        None,
        *sorted(row[0] for row in make_edge_case_rows() if row[0]),
    ]
    assert [row[1] for row in actual] == [
        sum(len(r[3]) for r in actual[:n]) for n in range(12)
    ]
    expected = [(row[0], plain_ids(row[1])) for row in make_edge_case_rows()]
    assert sorted((row[::3] for row in actual), key=repr) == sorted(expected, key=repr)


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path):
    docs_df = documents(
        spark, [(n * 7919 % 24_000, generate_text(n, 8)) for n in range(24_000)]
    )
    two_partition_conf = {
        **building.LARGE_DATA_SETTINGS,
        "spark.sql.shuffle.partitions": "2",
    }
    with building.settings(spark, two_partition_conf):
        token_files.write_token_files(
            docs_df, str(tmp_path), tokenizer_file(WORDWISE), 2, 2**14
        )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("shards/*.orc"))]
    doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(24_000))
    assert [(file.nstripes > 1, file.row_index_stride) for file in files] == [
        (True, 1000)
    ] * 2
    filtered_df = token_files.read_token_files(spark, str(tmp_path)).filter(
        "doc_id = 7919"
    )
    assert "EqualTo(doc_id,7919)" in get_physical_plan(filtered_df)
    assert [row[3] for row in collect_tuples(filtered_df)] == [
        plain_ids(generate_text(1, 8))
    ]


def test_empty_input_exports_no_rows(spark):
    assert_rows(queries.export_tokens(documents(spark, [])), [])
