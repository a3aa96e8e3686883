"""The inbox (landing zone) for CSV files awaiting ingestion.

A delivery is the directory ``<inbox>/target_table=<table>/file_id=<number>``. It contains one CSV
file or, if it is large, several part files. File IDs increase in delivery order.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.frames import union_by_name
from storepulse.sources import folders

DELIVERY_PATH = r".*/target_table=([^/]+)/file_id=(-?[0-9]+)$"
MIN_LINES_PER_PART = 5_000
MAX_LINES_PER_PART = 1_000_000


class Delivery(NamedTuple):
    """A delivered file. Instances sort in load order."""

    file_id: int
    target_table: str
    path: str


def list_deliveries(spark: SparkSession, inbox: str) -> list[Delivery]:
    """List the deliveries in ``inbox`` for supported target tables, in load order."""
    paths = folders.glob_paths(spark, inbox, "target_table=*/file_id=*")
    matches = (re.match(DELIVERY_PATH, path) for path in paths)
    deliveries = (
        Delivery(int(match[2]), match[1], match.string) for match in matches if match
    )
    return sorted(
        delivery
        for delivery in deliveries
        if delivery.target_table in schemas.LOAD_KEYS
    )


def with_file_id(lines_df: DataFrame) -> DataFrame:
    """Add ``file_id``, parsed from each line's delivery path."""
    return lines_df.withColumn(
        "file_id", _extract_partition_value("file_id").try_cast("long")
    )


def with_delivery_metadata(lines_df: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``target_table`` to inbox lines; drop rows where either is invalid."""
    enriched_df = with_file_id(lines_df).withColumn(
        "target_table", _extract_partition_value("target_table")
    )
    return enriched_df.filter(
        F.isnotnull("file_id") & F.col("target_table").isin(*schemas.LOAD_KEYS)
    )


def unpack_deliveries(
    lines_df: DataFrame, inbox: str, lines_per_part: int | None = None
) -> None:
    """Restore files from a table of archived lines into a new ``inbox``.

    Large files are split into parts so that no single task has to write one in full. A part that
    does not contain its file's line 1 gets the table name as a placeholder header.
    """
    lines_per_part = lines_per_part or _compute_lines_per_part(lines_df)
    partition_cols = ["target_table", "file_id", "part"]
    part_number = F.floor(F.greatest("line_no", F.lit(0)) / lines_per_part)
    supported_df = lines_df.filter(
        F.col("target_table").isin(*schemas.LOAD_KEYS)
    ).withColumns(
        {
            "part": F.lpad(part_number.cast("string"), 19, "0"),
            "is_record": F.col("line_no") != 1,
        }
    )
    placeholder_headers_df = (
        supported_df.groupBy(*partition_cols)
        .agg(F.every("is_record").alias("lacks_header"))
        .filter("lacks_header")
        .select(
            *partition_cols,
            F.col("target_table").alias("line"),
            F.lit(False).alias("is_record"),
        )
    )
    (
        union_by_name(supported_df, placeholder_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "is_record", "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .text(inbox)
    )


def _extract_partition_value(name: str) -> Column:
    """Extract the value from the innermost ``<name>=<value>`` directory of a line's ``path``."""
    return F.substring_index(F.substring_index("path", f"/{name}=", -1), "/", 1)


def _compute_lines_per_part(lines_df: DataFrame) -> int:
    """Compute a part size, within the limits, that spreads the largest file across all cores."""
    max_line_no = lines_df.agg(F.max("line_no")).first()[0] or 0
    target_size = max_line_no // (
        4 * lines_df.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_size, MIN_LINES_PER_PART), MAX_LINES_PER_PART)
