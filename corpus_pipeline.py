"""Five-stage pipeline that converts raw documents into token files for training.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema. The data directory also provides the quality ``labels`` and ``benchmark`` tables. Every
stage returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import decontamination, mixing, quality, queries, simhash
from storepulse.llm.batches import use_small_batches
from storepulse.session import build_session, scratch_scope, staging, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents.

    Null text is scored as an empty string. If no documents are labelled, all are kept.
    """
    use_small_batches(spark)
    model = quality.fit_quality_model_from_documents(
        docs, queries.load_training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model, queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Null and blank texts form one group. A row with a null id is kept only if its group has no
    non-null ids.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Documents with null or empty text are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share.

    A document sampled twice yields two identical rows. Null is treated as a separate source.
    """
    return mixing.mix_sources(docs, queries.build_mix_config(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows to token files, then read back and return each row's location and checksum.

    Null text is encoded as just the end-of-document token.
    """
    return queries.export_tokens(docs, output)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    Token files are written to the new directory ``output``, which defaults to a subdirectory of
    ``spark.checkpoint.dir``.
    """
    docs = queries.documents(spark, sf_dir)
    *upstream_stages, (final_name, final_stage) = PIPELINE_STAGES
    with staging() as materialize:
        for _, transform in upstream_stages:
            with scratch_scope():
                docs = materialize(transform(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir, output), final_name)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    options = parser.parse_args()
    with scratch_scope():
        placed = run(build_session("corpus pipeline"), options.data, options.output)
        placed.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
