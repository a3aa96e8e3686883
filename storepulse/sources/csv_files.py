"""Read CSV files as typed rows or numbered lines.

A large CSV table is a directory of part files ordered by name, each starting with the header. Spark
reads a part in *blocks* (input splits), one per task. Lines are numbered without being sorted or
shuffled: a line's number is its offset in its block plus the line count of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from storepulse.functions.csv_fields import NULL_TOKENS
from storepulse.operators.csv_records import parse_records
from storepulse.operators.skew import lookup_join
from storepulse.session import written

# Disable quoting and use a delimiter no line can contain, so only the strict parser splits fields.
WHOLE_LINE_OPTIONS = {"quote": "", "sep": "\r\r"}

BLOCK_KEY = ["path", "block"]


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    skip_bad_lines: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with headers, mapping fields to ``schema`` by position.

    Follows the loader's rules: line 1 of each file is its header, and only empty lines are
    skipped. Any other line with the wrong field count or an invalid value fails the job, unless
    ``skip_bad_lines`` is set.
    """
    if skip_bad_lines:
        # Spark's reader drops headers, but also whitespace-only lines, which are malformed anyway.
        reader = spark.read.options(
            header=True, recursiveFileLookup=True, **WHOLE_LINE_OPTIONS
        )
        lines_df = reader.csv(path, "line STRING").selectExpr(
            "line", "_metadata.file_path AS path"
        )
    else:
        indexed_df = written(with_ordinals(read_text(spark.read, path)), "csv-lines")
        file_lines_df = indexed_df.withColumn("file", F.col("path"))
        numbered_df = add_line_numbers(
            file_lines_df, compute_block_offsets(file_lines_df, ["file"])
        )
        lines_df = numbered_df.filter("line_no > 1 AND line <> ''").withColumnRenamed(
            "file", "path"
        )
    return parse_csv_lines(lines_df, schema, skip_bad_lines, null_tokens)


def parse_csv_lines(
    lines_df: DataFrame,
    schema: StructType,
    skip_bad_lines: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse each ``line`` into a row of ``schema``.

    A malformed line raises an error that includes its ``path``, unless ``skip_bad_lines`` is set.
    """
    row = F.when(F.isnull("reason"), F.array(F.struct(*schema.names)))
    error = F.raise_error(F.format_string("%s in %s: %s", "reason", "path", "line"))
    # A generator forces validation of every field, regardless of downstream column pruning.
    validated_row = F.inline(row if skip_bad_lines else row.otherwise(error))
    return parse_records(lines_df, schema, null_tokens).select(validated_row)


def read_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read every ``line`` under ``path``, with its file's ``path`` and its ``block`` offset.

    Unlike Spark's CSV reader, this preserves blank lines, which count toward line numbers.
    """
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(path)
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
    )


def with_ordinals(lines_df: DataFrame) -> DataFrame:
    """Add an ``ordinal``, consecutive within each block, to unshuffled :func:`read_text` rows.

    Materialize the result so that later reads see the same blocks and ordinals.
    """
    return lines_df.withColumn("ordinal", F.monotonically_increasing_id())


def compute_block_offsets(
    indexed_df: DataFrame,
    table_keys: Sequence[str],
    parts_have_headers: bool = True,
    **predicates: Column
) -> DataFrame:
    """Compute each block's offset within the CSV table identified by ``table_keys``.

    Expects rows from :func:`with_ordinals`. Each of ``predicates`` must never evaluate to null, and
    adds a column counting the block's matching lines, excluding any header.
    """
    has_header = (F.col("block") == 0) & F.lit(parts_have_headers)
    count_exprs = (
        (
            F.count_if(predicate)
            - (has_header & F.min_by(predicate, "ordinal")).cast("long")
        ).alias(name)
        for name, predicate in {"records": F.lit(True), **predicates}.items()
    )
    first_record = (F.min("ordinal") + has_header.cast("long")).alias("first_record")
    block_window = Window.partitionBy(*table_keys).orderBy(*BLOCK_KEY)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        indexed_df.groupBy(*table_keys, *BLOCK_KEY)
        .agg(first_record, *count_exprs)
        .withColumn("earlier_records", F.sum("records").over(preceding_window))
    )


def add_line_numbers(indexed_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the lines covered by ``blocks_df``, each with its ``line_no`` within its CSV table.

    The first part's header is line 1. Headers of later parts are dropped.
    """
    offsets_df = blocks_df.select(*BLOCK_KEY, "first_record", "earlier_records")
    offset_in_block = F.col("ordinal") - F.col("first_record")
    return (
        lookup_join(indexed_df, offsets_df, BLOCK_KEY)
        .filter((offset_in_block >= 0) | F.isnull("earlier_records"))
        .withColumn("line_no", F.zeroifnull("earlier_records") + offset_in_block + 2)
        .drop("ordinal", *offsets_df.columns)
    )
