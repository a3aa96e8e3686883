import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import quality, queries
from storepulse.llm.batches import matrix_to_list_array
from tests.building import table, collect_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

LABELS = "doc_id long, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 40 + seed).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def generate_labelled_docs(count: int) -> tuple[list[tuple], list[tuple]]:
    rows = [
        (n, generate_text(n, 40 + n) if n % 4 else generate_corrupted_text(n))
        for n in range(count)
    ]
    return rows, [(n, int(n % 4 > 0)) for n in range(count)]


def score_documents(docs_df, model) -> list[float]:
    return [
        score
        for (score,) in collect_tuples(
            docs_df.select(model.score(quality.text_statistics()))
        )
    ]


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    result = collect_tuples(queries.quality_scores(spark, sample_dir))
    assert len(result) == len(read_sample_rows(sample_dir, "documents"))
    for doc_id, held_out, score, predicted in result:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    for label in (0, 1):
        predictions = [
            row[3] for row in result if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, labels = generate_labelled_docs(60)
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, label in labels
    ]
    results = []
    for name, label_rows in (("true", labels), ("turned", flipped_labels)):
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table(spark, LABELS, label_rows).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        scored_df = queries.quality_scores(spark, f"{tmp_path}/{name}")
        results.append(dict(collect_tuples(scored_df.select("doc_id", "score"))))
    assert results[0] == pytest.approx(results[1], abs=1e-6)


def test_aggregated_normal_equations_give_ridge_solution(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 10)
    rows, labels = generate_labelled_docs(60)
    stats_df = quality.document_statistics(documents(spark, rows))
    model = quality.fit_quality_model(
        stats_df, table(spark, LABELS, labels), 8, ridge=0.5
    )
    features = model.features(
        matrix_to_list_array(np.array([s for _, s in sorted(collect_tuples(stats_df))]))
    )
    residuals = np.array([label for _, label in labels]) - features @ model.weights
    np.testing.assert_allclose(features.T @ residuals, 0.5 * model.weights, atol=1e-9)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    input_dim = len(quality.STATISTICS)
    points = rng.normal(size=(20, input_dim))
    frequencies = rng.normal(scale=1 / 5, size=(input_dim, 4000))
    feature_map = quality.FourierFeatures(
        np.zeros(input_dim), np.ones(input_dim), frequencies
    )
    features = feature_map(matrix_to_list_array(points))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 5**2))
    np.testing.assert_allclose(features @ features.T - 1, kernel, atol=0.05)


def test_isotonic_regression_pools_adjacent_violators():
    score_bins = [(0.1, 2, 0), (0.2, 1, 1), (0.3, 2, 1), (0.4, 1, 0), (0.5, 4, 3)]
    knots, probabilities = quality.fit_isotonic_regression(score_bins)
    assert list(zip(knots, probabilities)) == [
        (0.1, 0),
        (0.2, 0.5),
        (0.4, 0.5),
        (0.5, 0.75),
    ]


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    rows, labels = generate_labelled_docs(80)
    docs_df = documents(spark, rows + make_edge_case_rows())
    edge_case_labels = [(None, 1), (1, None), (2, 1), (901, 0), (902, 0), (777, 0)]
    labels_df = table(spark, LABELS, labels[:60] + edge_case_labels)
    model = quality.fit_quality_model(quality.document_statistics(docs_df), labels_df)
    assert all(0 <= score <= 1 for score in score_documents(docs_df, model))
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    unlabelled = collect_tuples(
        filtered_df.filter(F.col("doc_id").between(60, 79)).select("doc_id")
    )
    assert sorted(unlabelled) == [(n,) for n in range(60, 80) if n % 4]


@pytest.mark.parametrize(
    ("rows", "labels", "expected"),
    [
        ([], [(1, 1)], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, None)], [(1, 0)], [0, 0]),
    ],
)
def test_score_is_constant_for_empty_or_single_class_training_set(
    spark, rows, labels, expected
):
    docs_df = documents(spark, rows)
    stats_df = quality.document_statistics(docs_df)
    model = quality.fit_quality_model(stats_df, table(spark, LABELS, labels))
    assert score_documents(docs_df, model) == expected
