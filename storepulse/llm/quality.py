"""A quality classifier: Gaussian kernel ridge regression on text statistics.

Random Fourier features approximate the kernel (Rahimi and Recht, NIPS 2007), so each partition
contributes a partial sum to fixed-size normal equations, however many documents are labelled.
Isotonic regression then calibrates the scores into probabilities. It is fitted on leave-one-out
scores, which ridge regression gives in closed form, so no separate calibration set is needed.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import (
    MATRIX_ROW_SCHEMA,
    matrix_to_list_array,
    list_array_to_matrix,
    matrix_to_record_batch,
    sum_partial_matrices,
)
from storepulse.llm.columns import document_id, text_bytes
from storepulse.operators.skew import fits_broadcast
from storepulse.session import staged

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "line_ends": b"\n",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
WORD_STATISTICS = (
    "log_words",
    "log_word_length",
    "short_word_share",
    "vocabulary_richness",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
STATISTICS = (*BYTE_CLASSES, *WORD_STATISTICS)

# Clip z-scores here: larger ones add no information and put the text outside the kernel's range.
MAX_DEVIATIONS = 4.0

EXAMPLES_PER_TASK = 2**16

# For calibration, scores are clipped to SCORE_RANGE and rounded to this step: at most 2,001 bins.
SCORE_STEP = 0.001
SCORE_RANGE = (-0.5, 1.5)


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a constant for the intercept."""
        z_scores = (
            list_array_to_matrix(statistics, len(STATISTICS)) - self.mean
        ) / self.deviation
        angles = z_scores.clip(-MAX_DEVIATIONS, MAX_DEVIATIONS) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on the number of frequencies."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, given its :func:`text_statistics`."""

        @F.arrow_udf("double")
        def predict_quality(values: pa.Array) -> pa.Array:
            scores = self.features(values) @ self.weights
            return pa.array(np.interp(scores, self.raw_scores, self.probabilities))

        return predict_quality(statistics)


def text_statistics() -> Column:
    """Compute ``STATISTICS`` over each full ``text`` value; all zero for null or empty text."""
    class_mask = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)]
    )

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.zeros((len(texts), len(STATISTICS)))
        for row, scalar in zip(values, texts, strict=True):
            text = scalar.as_py()
            counts = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ class_mask
            )
            # The square root spreads out small fractions, where texts differ the most.
            row[:] = *np.sqrt(counts / max(len(text), 1)), *_word_statistics(text)
        return matrix_to_list_array(values)

    return compute_statistics(text_bytes())


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row of ``docs``, including duplicate rows."""
    return docs.select(document_id(), text_statistics().alias("statistics"))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on :func:`document_statistics` and ``labels`` (``doc_id``, 0/1 ``quality``).

    Every labelled row is used. Null ids and labels are ignored, and labels are averaged per id.
    With no labelled rows every score is 0.5; if all labels agree, every score is that label.
    ``bandwidth`` is the kernel width, in standard deviations of a statistic.
    """
    mean_labels = labels.groupBy(document_id()).agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    labelled = statistics.select("doc_id", "statistics").join(
        mean_labels.dropna(), "doc_id"
    )
    with staged(labelled.drop("doc_id")) as examples:
        count, mean, stddev = _compute_moments(examples)
        shape = (len(STATISTICS), num_frequencies)
        frequencies = np.random.default_rng(seed).normal(
            scale=1 / bandwidth, size=shape
        )
        features = FourierFeatures(mean, stddev, frequencies)
        if not count:
            return QualityModel(
                features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
            )

        examples = examples.coalesce(ceil(count / EXAMPLES_PER_TASK))
        equations = _build_normal_equations(examples, features)
        inverse = _invert_matrix(equations[:, :-1] + ridge * np.eye(features.width))
        weights = inverse @ equations[:, -1]
        score_bins = _leave_one_out_score_counts(examples, features, weights, inverse)
    return QualityModel(features, weights, *fit_isotonic_regression(score_bins))


def fit_quality_model_from_documents(
    docs: DataFrame, labels: DataFrame
) -> QualityModel:
    """Fit a model from raw text, filtering to labelled ids first if they fit a broadcast."""
    labelled_ids = labels.select(document_id())
    if fits_broadcast(labelled_ids):
        docs = docs.select(document_id(), "text").join(
            F.broadcast(labelled_ids), "doc_id", "semi"
        )
    return fit_quality_model(document_statistics(docs), labels)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``. No text is shuffled."""
    return docs.filter(model.score(text_statistics()) >= min_score)


def fit_isotonic_regression(
    score_bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of the isotonic fit to ascending ``(score, count, positives)`` bins.

    Uses the pool adjacent violators algorithm: bins are merged until their positive rates increase.
    """
    pools = []
    for score, count, positives in score_bins:
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, pooled_count, pooled_positives = pools.pop()
            count, positives = count + pooled_count, positives + pooled_positives
        pools.append((min_score, score, count, positives))
    knots = {
        bound: positives / count
        for *bounds, count, positives in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values())).clip(0, 1)


def _word_statistics(text: bytes) -> tuple[float, ...]:
    words = text.lower().split()
    if not words:
        return (0.0,) * len(WORD_STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    distinct_trigrams = len(set(map(hash, zip(words, words[1:], words[2:]))))
    lines = [line for line in text.splitlines() if line.strip()]
    return (
        log1p(len(words)),
        log1p(lengths.mean()),
        np.mean(lengths <= 3),
        log1p(len(word_counts)) / log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        1 - distinct_trigrams / (len(words) - 2) if distinct_trigrams else 0.0,
        1 - len(set(lines)) / len(lines),
    )


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each statistic's mean and standard deviation (at least 0.01)."""
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    means = F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns))
    stddevs = F.array(
        *(F.greatest(F.stddev_pop(column), F.lit(0.01)) for column in columns)
    )
    count, mean, stddev = examples.agg(F.count("*"), means, stddevs).first()
    return count, np.array(mean), np.array(stddev)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the features' Gram matrix ``X.T @ X``, augmented with the column ``X.T @ y``."""
    shape = (features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = features(batch["statistics"])
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        yield matrix_to_record_batch(sums)

    return sum_partial_matrices(
        examples.mapInArrow(sum_partition, MATRIX_ROW_SCHEMA), shape
    )


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    The threaded solver behind ``np.linalg.inv`` can hang once PySpark has forked to start its JVM.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for row in range(len(matrix)):
        pivot_row = augmented[row] / augmented[row, row]
        augmented -= augmented[:, row, None] * pivot_row
        augmented[row] = pivot_row
    return augmented[:, len(matrix) :]


def _leave_one_out_score_counts(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Bin examples by leave-one-out score and return sorted ``(score, count, positives)`` bins."""

    @F.arrow_udf("long")
    def compute_score_bin(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverage = ((design_matrix @ inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.rint(scores.clip(*SCORE_RANGE) / SCORE_STEP).astype(np.int64)
        )

    binned = examples.withColumn("level", compute_score_bin("statistics", "label"))
    bin_counts = binned.groupBy("level").agg(F.count("*"), F.sum("label")).collect()
    return sorted(
        (index * SCORE_STEP, count, positives) for index, count, positives in bin_counts
    )
