"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016. Each letter
maps to a random vector of +1 and -1. A trigram vector binds its letter vectors, each permuted by
position. A text profile bundles (sums) its trigram vectors, and a language prototype bundles those
of all texts in that language. The prediction is the language whose prototype has the highest cosine
similarity to the profile.

Trigrams are weighted by the square root of their frequency so that very common ones do not
dominate. Letter vectors are hashed from code points, so any script works without a fixed alphabet.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.batches import (
    MATRIX_ROW_SCHEMA,
    matrix_to_record_batch,
    iter_text_chunks,
    sum_partial_matrices,
)
from storepulse.llm.columns import document_id, text_bytes
from storepulse.session import staged

UNDETERMINED = "und"

# Cap the number of prototypes because they are sent to every task.
MAX_LANGUAGES = 8192

# Bits per code point when packing a trigram into one long.
CODE_POINT_BITS = 21
SPACE = ord(" ")

BYTES_PER_CHUNK = 2**19
TEXTS_PER_CHUNK = 128
TRIGRAMS_PER_CHUNK = 512


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with sorted ``languages`` and one unit-norm ``prototypes`` row for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def fit_language_model(
    docs: DataFrame, dimensions: int = 2048, seed: int = 0
) -> LanguageModel:
    """Fit one prototype per ``lang`` in ``docs``, using all texts in that language.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows count each time.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("The dimensions must be a multiple of 64")
    labelled = docs.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, count long"
    )
    total_counts = partial_counts.groupBy("lang", "trigram").agg(
        F.sum("count").alias("count")
    )
    with staged(total_counts) as counts:
        lang_rows = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        languages = tuple(sorted(lang for (lang,) in lang_rows))
        shape = (len(languages), dimensions)

        def sum_partition_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            profile_sums = np.zeros(shape)
            for batch in batches:
                for lang in batch["lang"].unique():
                    group = batch.filter(pc.equal(batch["lang"], lang))
                    trigrams = group["trigram"].to_numpy()
                    frequencies = group["count"].to_numpy()
                    profile = bundle_trigrams(
                        trigrams, frequencies[None], dimensions, seed, np.float64
                    )
                    profile_sums[languages.index(lang.as_py())] += profile[0]
            yield matrix_to_record_batch(profile_sums)

        prototypes = sum_partial_matrices(
            counts.mapInArrow(sum_partition_profiles, MATRIX_ROW_SCHEMA), shape
        )
    return LanguageModel(
        languages, _normalize_rows(prototypes).astype(np.float32), seed
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    The score is the cosine similarity, floored at 0; ties go to the first language. Texts that are
    null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Duplicate rows are preserved.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(chunk, model)
                for chunk in iter_text_chunks(texts, BYTES_PER_CHUNK, TEXTS_PER_CHUNK)
            ]
        )

    predictions = docs.select(
        document_id(), predict_language(text_bytes()).alias("best")
    )
    return predictions.select("doc_id", "best.*")


def encode_trigrams(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return one bit-packed vector per trigram. A set bit encodes -1, so XOR is multiplication."""
    vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> CODE_POINT_BITS * position) & (
            2**CODE_POINT_BITS - 1
        )
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors ^= np.roll(
            _encode_letters(letters, dimensions, seed), position, axis=1
        )[inverse]
    return vectors


def bundle_trigrams(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int, seed: int, dtype: type
) -> np.ndarray:
    """Compute a profile for each row of ``counts``, whose columns correspond to ``trigrams``.

    Weights are quantized to quarter steps, making sums exact regardless of summation order.
    """
    weights = np.rint(4 * np.sqrt(counts, dtype=dtype))
    vectors = encode_trigrams(trigrams, dimensions, seed)
    negative_sums = np.zeros((len(counts), dimensions), dtype)
    for start in range(0, len(trigrams), TRIGRAMS_PER_CHUNK):
        chunk = slice(start, start + TRIGRAMS_PER_CHUNK)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            vectors[chunk], axis=1
        ).astype(dtype)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _encode_letters(code_points: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Generate packed random bits per letter using SplitMix64 (Steele, Lea and Flood, 2014)."""
    n_words = dimensions // 64
    counters = (code_points[:, None] + (seed << CODE_POINT_BITS)) * n_words + np.arange(
        1, n_words + 1
    )
    state = counters.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state ^ state >> 31).view(np.uint8)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter in ``texts`` and the letter count per text.

    Letters are lowercased, and all other characters are replaced with spaces.
    """
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = pc.unique(pa.array(code_points)).to_pylist()
    charmap = np.zeros(max(alphabet) + 1, np.int64)
    charmap[alphabet] = [
        ord(c.lower()[0]) if c.isalpha() else SPACE for c in map(chr, alphabet)
    ]
    letters = charmap[code_points]

    centres = np.flatnonzero(letters[1:-1] != SPACE)
    trigrams = (
        letters[:-2] << CODE_POINT_BITS | letters[1:-1]
    ) << CODE_POINT_BITS | letters[2:]
    end_offsets = np.cumsum([len(text) + 1 for text in decoded])
    return trigrams[centres], np.diff(np.searchsorted(centres, end_offsets), prepend=0)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunk_counts = [
                pc.value_counts(_extract_trigrams(chunk)[0])
                for chunk in iter_text_chunks(texts, BYTES_PER_CHUNK)
            ]
            counts = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [
                pa.repeat(lang, len(totals)),
                totals["values"],
                totals["counts_sum"],
            ]
            yield from pa.table(columns, ["lang", "trigram", "count"]).to_batches()


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    trigrams, letter_counts = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    vocab = encoded.dictionary.to_numpy()
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(vocab), letter_counts)
        + encoded.indices.to_numpy()
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * len(vocab))

    count_matrix = counts.reshape(len(texts), len(vocab))
    dimensions = model.prototypes.shape[1]
    profiles = bundle_trigrams(
        vocab, count_matrix, dimensions, model.seed, np.float32
    ).astype(np.float64)
    # Append an "undetermined" column that outranks the languages only for texts with no letters.
    similarities = np.column_stack(
        [
            _normalize_rows(profiles) @ model.prototypes.T,
            np.where(letter_counts, -np.inf, np.inf),
        ]
    )
    best_indices = similarities.argmax(axis=1)
    scores = np.where(
        best_indices < len(model.languages),
        similarities.max(axis=1).clip(0, 1).round(6),
        0.0,
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)
