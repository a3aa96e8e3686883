"""Idempotent micro-batch sinks. Each write can be safely retried with the same tag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from storepulse.operators.keyed import find_new_rows
from storepulse.schemas import BOOLEAN, POLLS, build_schema
from storepulse.sources.versioned import VersionedTable, partition_by_column


def insert_unseen_polls(
    seen_table: VersionedTable, polls_df: DataFrame, tag: str
) -> DataFrame:
    """Append the distinct polls not already in ``seen_table`` and return them.

    This drops duplicates no matter how late they arrive, which would otherwise need an unbounded
    state store. ``seen_table`` is partitioned by date, and only the batch's dates are read.
    """
    new_polls_df = find_new_rows(
        seen_table.read_near(polls_df),
        polls_df.select(*seen_table.schema.names),
        POLLS.names,
    )
    return seen_table.read_version(seen_table.append(new_polls_df, tag))


class ProvisionalTable:
    """A table where each write appends finalized rows and overwrites all provisional rows."""

    OPEN_PART = "false"

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        flagged_schema = build_schema(schema, is_final=BOOLEAN)
        self.table = VersionedTable(
            spark, path, flagged_schema, split=partition_by_column("is_final")
        )

    def write(self, df: DataFrame, is_final: Column, tag: str) -> None:
        """Write ``df``, which must contain the newly finalized rows and all provisional rows."""
        flagged_df = df.withColumn("is_final", is_final.eqNullSafe(True))
        self.table.append(flagged_df, tag, replacing=[self.OPEN_PART])

    def read_open(self) -> DataFrame:
        """Read the provisional rows, which may still change."""
        return self.table.read([self.OPEN_PART]).drop("is_final")

    def read(self) -> DataFrame:
        """Read all rows, both finalized and provisional."""
        return self.table.read().drop("is_final")

    def compact(self) -> None:
        """Compact the table's small files."""
        self.table.compact()
