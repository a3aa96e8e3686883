"""Helpers for Arrow/NumPy conversion, size-bounded chunking and vector aggregation."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4_000_000

MATRIX_ROW_SCHEMA = "row long, vector array<double>"


class TextBuffer(NamedTuple):
    """A contiguous byte buffer in which text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured.

    With Spark's default, text batches can reach tens of megabytes, and each worker holds several
    copies outside the executor heap. This setting does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, SMALL_BATCH_BYTES)


def to_text_buffer(texts: pa.Array) -> TextBuffer:
    """Return a view of the underlying bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return TextBuffer(data, offsets - offsets[0])


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**16
) -> Iterator[pa.Array]:
    """Yield consecutive chunks within both size limits. An oversized text gets its own chunk."""
    offsets, start = to_text_buffer(texts).offsets, 0
    while start < len(texts):
        rows_in_budget = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = int(np.clip(rows_in_budget, 1, max_rows))
        yield texts.slice(start, num_rows)
        start += num_rows


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.ListArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding each row to ``width`` columns."""
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), width), values.dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix


def sum_partial_matrices(partials_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum ``vector`` element-wise per ``row`` on the executors and collect only the totals."""
    entries_df = partials_df.select(
        "row", F.posexplode("vector").alias("column", "value")
    )
    sums = entries_df.groupBy("row", "column").sum("value").toArrow()
    row_indices, col_indices, values = (column.to_numpy() for column in sums.columns)
    matrix = np.zeros(shape)
    matrix[row_indices, col_indices] = values
    return matrix


def matrix_to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
    """Convert the nonzero rows of ``matrix`` to a record batch for :func:`sum_partial_matrices`."""
    row_indices = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch(
        {
            "row": row_indices,
            "vector": matrix_to_list_array(matrix[row_indices].astype(np.float64)),
        }
    )
