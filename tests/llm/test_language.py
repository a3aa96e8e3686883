from collections import Counter

import numpy as np
import pytest

from storepulse.llm import language, queries
from tests.building import assert_rows, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

ALPHABETS = {
    "en": "aeioubdgklmnprst",
    "el": "αειοκλμνπρστ",
    "ja": "あいうかきくさしす日本",
}


def pack_trigram(trigram: str) -> int:
    return sum(
        ord(c) << language.CODE_POINT_BITS * i for i, c in enumerate(reversed(trigram))
    )


def reference_profile(text: str) -> np.ndarray:
    normalized = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "
    counts = Counter(
        normalized[i - 1 : i + 2] for i, c in enumerate(normalized) if c != " "
    )
    profile = np.zeros(256)
    for trigram, count in counts.items():
        bits = np.unpackbits(
            language.encode_trigrams(np.array([pack_trigram(trigram)]), 256, 0)
        )
        profile += round(4 * count**0.5) * (1 - 2.0 * bits)
    return profile / np.linalg.norm(profile)


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    result = collect_tuples(queries.document_languages(spark, sample_dir))
    correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in result
        if held_out
    ]
    assert len(result) == len(labels) and all(0 <= row[3] <= 1 for row in result)
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [(1, "abc abc", "learnt"), (2, "xyz xyz", "held out")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_languages(spark, str(tmp_path)).drop("score")
    assert_rows(result_df, [(1, False, "learnt"), (2, True, "learnt")])


def test_score_matches_cosine_similarity_of_reference_profiles(spark):
    texts = [generate_text(n, 30).title() for n in range(6)]
    docs_df = documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    model = language.fit_language_model(docs_df, dimensions=256)
    scores = [
        row[2]
        for row in sorted(collect_tuples(language.identify_languages(docs_df, model)))
    ]
    prototype = reference_profile(" ".join(texts))
    assert scores == pytest.approx(
        [reference_profile(text) @ prototype for text in texts], abs=2e-6
    )


def test_permuted_trigrams_have_near_orthogonal_vectors():
    trigrams = np.array(
        [pack_trigram(trigram) for trigram in ("abc", "cba", "bac", "aab", "ccb")]
    )
    signs = 1 - 2.0 * np.unpackbits(language.encode_trigrams(trigrams, 4096, 0), axis=1)
    np.testing.assert_allclose(signs @ signs.T / 4096, np.eye(5), atol=0.08)


def test_supports_any_script_and_marks_text_without_letters_undetermined(spark):
    train_rows = [
        (1, generate_text(1, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    model = language.fit_language_model(
        documents(spark, train_rows + make_edge_case_rows() + [(2, "42", "xx")])
    )
    assert model.languages == ("el", "en", "ja")
    mostly_greek = (
        generate_text(3, 50) + " " + generate_text(4, 5000, ALPHABETS["el"]).upper()
    )
    test_rows = [
        (1, mostly_greek),
        (2, generate_text(5, 20, ALPHABETS["ja"])),
        (3, "12 + 3 ²"),
        *make_edge_case_rows(),
    ]
    result = collect_tuples(
        language.identify_languages(documents(spark, test_rows), model)
    )
    assert len(result) == len(test_rows)
    assert {row[:2] for row in result} >= {
        (1, "el"),
        (2, "ja"),
        (905, "en"),
        (None, "en"),
    }
    assert {row[::2] for row in result if row[1] == "und"} == {
        (3, 0),
        (901, 0),
        (902, 0),
        (903, 0),
    }


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit_language_model(documents(spark, []))
    assert_rows(
        language.identify_languages(documents(spark, [(1, "abc")]), model),
        [(1, "und", 0)],
    )
    assert_rows(language.identify_languages(documents(spark, []), model), [])
