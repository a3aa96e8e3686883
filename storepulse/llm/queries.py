"""Predefined queries that apply each operator to a whole table in a data directory.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
Large outputs are summarised as counts and digests, which can be compared between runs.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    boilerplate,
    decontamination,
    language,
    mixing,
    personal_data,
    quality,
    repeated_spans,
    simhash,
    token_files,
    top_k,
)
from storepulse.llm.batches import use_small_batches
from storepulse.llm.columns import is_held_out
from storepulse.operators.skew import repartition_if_small
from storepulse.session import new_scratch_path, written

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_QUALITY = 0.5
QUERY_SAMPLE_INTERVAL = 50
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable small batches and read all documents, with enough partitions to use every core."""
    use_small_batches(spark)
    return repartition_if_small(read(spark, data_dir, "documents"))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the held-out split."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def build_mix_config(docs: DataFrame) -> mixing.MixConfig:
    """Configure a mix of 1.5x the corpus, with weights 5, 2, 1 and at most 2 epochs per source."""
    return mixing.MixConfig(
        mixing.cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    statistics = written(
        quality.document_statistics(documents(spark, data_dir)), "quality"
    )
    model = quality.fit_quality_model(statistics, load_training_labels(spark, data_dir))
    scored = statistics.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    vectors = written(
        top_k.quantize_embeddings(read(spark, data_dir, "embeddings")), "vectors"
    )
    return top_k.top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match ten-word windows of the benchmark."""
    docs = documents(spark, data_dir)
    benchmark = read(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (_array_size("hit_words") > 0).alias("contaminated"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    return boilerplate.remove_boilerplate(documents(spark, data_dir), min_sites=10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = list(personal_data.BASE_DETECTORS)
    return personal_data.find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = mixing.plan_mix(docs, build_mix_config(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training without the held-out third of the documents."""
    docs = documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset and checksum."""
    return export_tokens(documents(spark, data_dir), output)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like :func:`token_offsets`, for ``docs``. ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    spark = docs.sparkSession
    use_small_batches(spark)
    output = output or new_scratch_path(spark, "tokens")
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    token_files.write_token_files(
        docs, output, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )

    @F.arrow_udf("long")
    def crc32(token_lists: pa.Array) -> pa.Array:
        token_ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
        ids_per_doc = np.split(token_ids, np.cumsum(token_lists.value_lengths()))[:-1]
        return pa.array(map(zlib.crc32, ids_per_doc), pa.int64())

    tokens = token_files.read_token_files(spark, output)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 400+ bytes; return per-document counts and a digest of the rest."""
    lengths = F.transform("removed", lambda span: (span.end - span.start).cast("long"))
    return repeated_spans.remove_repeated_spans(documents(spark, data_dir), 400).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


ALL_QUERIES = (
    near_duplicates,
    quality_scores,
    nearest_vectors,
    benchmark_overlap,
    without_boilerplate,
    personal_data_spans,
    source_mix,
    document_languages,
    token_offsets,
    without_repeated_spans,
)


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")
