"""Tokenize documents and store their token ids in ORC files.

ORC stores the ids with integer run-length encoding, in stripes that separate tasks can read. Row
indexes and Bloom filters on ``doc_id`` support point lookups. A token folder contains:

- ``shards``: the documents, sorted by ascending id within and across files.
- ``manifest``: one row per file, with its global token offset. It is written last, so a folder
  without it is incomplete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.batches import iter_text_chunks
from storepulse.llm.columns import document_id, text_or_empty
from storepulse.llm.encoder import Encoder
from storepulse.operators.skew import lookup_join
from storepulse.session import SHUFFLE_CLEANUP_KEY, unless_set

SHARD_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, documents long, tokens long, first_id long, last_id long, shard_start long"

# Small enough that a chunk's working arrays fit in the CPU cache.
BYTES_PER_CHUNK = 2**18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    stripe_bytes: int = 2**24,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each row of ``docs``, append ``eos_id`` and write to the new token ``folder``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. No other
    special tokens are added, and there is no padding or truncation. Null text is treated as empty
    and encodes to just ``eos_id``. Null ids sort first. Rows with duplicate ids are all written, in
    a deterministic order.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache persist.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(
                tokenizer_bc.value["definition"], eos_id
            )
        return _encode_shard(batches, tokenizer_bc.value["encoder"])

    texts = docs.select(document_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    with unless_set(spark, SHUFFLE_CLEANUP_KEY, "true"):
        shards.mapInArrow(encode_shard, SHARD_SCHEMA).write.options(**orc_options).orc(
            f"{folder}/shards"
        )
    _build_manifest(spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards")).write.orc(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    shards = spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards")
    shard_starts = read_manifest(spark, folder).select("shard", "shard_start")
    start = F.col("shard_start") + F.col("shard_offset")
    joined = lookup_join(shards, shard_starts, ["shard"], salt_by=["shard_offset"])
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder's manifest: one row per shard file, with ``MANIFEST_SCHEMA``."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in iter_text_chunks(batch["text"], BYTES_PER_CHUNK):
            token_ids = encoder.encode(texts)
            lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "shard": np.full(len(texts), shard_id, np.int32),
                    "shard_offset": token_offset + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths,
                    "token_ids": token_ids,
                }
            )
            row_offset = row_offset + len(texts)
            token_offset = token_offset + lengths.sum()


def _build_manifest(shards: DataFrame) -> DataFrame:
    shard_stats = shards.groupBy("shard").agg(
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
    )
    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("shard_start", running_total - F.col("tokens"))
