"""Read and write tables over JDBC. Columns map by position, so their database names may differ.

Exceptions are never caught here: a failed read or write fails the job.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from storepulse import jvm, schemas
from storepulse.frames import create_empty_df
from storepulse.functions.periods import Period, in_any_period
from storepulse.operators.keyed import find_new_rows
from storepulse.operators.skew import repartition_if_small
from storepulse.session import runs_in_one_process, new_scratch_path, staged
from storepulse.sources import folders

log = logging.getLogger(__name__)

DATABASE_URL = "spark.storepulse.jdbc.url"
ROWS_PER_TRIP = 10_000

# Session config keys for the maximum number of concurrent connections.
READERS = "spark.storepulse.jdbc.readers"
WRITERS = "spark.storepulse.jdbc.writers"
DEFAULT_CONNECTIONS = 8

# Derby can only compare long text after a cast to its maximum-length VARCHAR.
DERBY_VARCHAR = "VARCHAR(32672)"


class RowCountMismatchError(RuntimeError):
    """Raised when a staging table's row count differs from the number of rows written."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and concurrent connection limits."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = DEFAULT_CONNECTIONS
    writers: int = DEFAULT_CONNECTIONS


def open_database(
    spark: SparkSession,
    url: str | None = None,
    readers: int | None = None,
    writers: int | None = None,
) -> Database:
    """Return the database at ``url`` or ``spark.storepulse.jdbc.url``, or a new embedded one.

    The embedded database runs inside this JVM, so it only works in local mode.
    """
    return Database(
        url or spark.conf.get(DATABASE_URL, None) or _new_embedded_database(spark),
        readers=readers or int(spark.conf.get(READERS, str(DEFAULT_CONNECTIONS))),
        writers=writers or int(spark.conf.get(WRITERS, str(DEFAULT_CONNECTIONS))),
    )


def scan_table(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Sequence[str],
    split_on: str | None = None,
) -> DataFrame:
    """Read a full table, renaming its columns by position.

    The read is range-partitioned on ``split_on``, a numeric or time column (default: the first).
    """
    partition_col = _column_names(spark, database, table)[
        columns.index(split_on or columns[0])
    ]
    quoted_col = jvm.quote_identifier(spark, database.url, partition_col)
    bounds_query = f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}) extremes"
    bounds_df = _reader(spark, database, bounds_query).load()
    return _scan_in_ranges(database, table, partition_col, bounds_df).toDF(*columns)


def scan_period(
    spark: SparkSession, database: Database, table: str, periods: Sequence[Period]
) -> DataFrame:
    """Read the polls within ``periods``, pushing the filter down to the database."""
    partition_col = _column_names(spark, database, table)[
        schemas.POLLS.names.index("timestamp_utc")
    ]
    lower_bound = min(p.first for p in periods)
    upper_bound = max(p.last for p in periods)
    bounds_df = spark.range(1).select(F.lit(lower_bound), F.lit(upper_bound))
    polls_df = _scan_in_ranges(database, table, partition_col, bounds_df).toDF(
        *schemas.POLLS.names
    )
    return polls_df.filter(in_any_period(periods))


def create_table(
    spark: SparkSession, database: Database, table: str, schema: StructType
) -> None:
    """Create an empty table. Fail if it already exists."""
    _write(create_empty_df(spark, schema), database, table, "errorifexists")


def create_index(
    spark: SparkSession, database: Database, table: str, columns: Sequence[str]
) -> None:
    """Create an index on ``columns``, such as the keys used by :func:`insert_if_absent`."""
    quoted_cols = ", ".join(
        jvm.quote_identifier(spark, database.url, name) for name in columns
    )
    index_name = f"{table.rpartition('.')[2]}_by_key"
    _execute(spark, database, f"CREATE INDEX {index_name} ON {table} ({quoted_cols})")


def append_table(rows: DataFrame, database: Database, table: str) -> None:
    """Atomically append ``rows`` to an existing table, mapping columns by position.

    Tasks bulk-load a staging table in parallel, then a single INSERT copies the rows to the target.
    """
    with _staging_table(rows, database, like=table) as staging_table:
        _execute(
            rows.sparkSession,
            database,
            f"INSERT INTO {table} SELECT * FROM {staging_table}",
        )
        log.info("Added the rows of %s to %s", staging_table, table)


def insert_if_absent(
    batch_df: DataFrame, database: Database, table: str, keys: Sequence[str]
) -> None:
    """Atomically insert one row per key missing from the table. Safe to rerun if interrupted.

    Spark identifies the new rows and bulk-loads them into a staging table. A single transaction
    then copies them to the target, skipping keys inserted in the meantime. For that check, all but
    the smallest tables need an index on the key columns.
    """
    spark = batch_df.sparkSession
    time_key = next(
        (key for key in keys if batch_df.schema[key].dataType == schemas.TIMESTAMP),
        None,
    )
    existing_df = scan_table(
        spark, database, table, batch_df.columns, split_on=time_key
    )
    column_mapping = dict(
        zip(batch_df.columns, _column_names(spark, database, table), strict=True)
    )

    def build_insert_sql(staging_table: str, null_mask: Sequence[bool]) -> str:
        """Build the INSERT for rows matching ``null_mask``. Simple predicates can use the index."""
        source_filters, join_conditions = [], []
        for key, is_null in zip(keys, null_mask, strict=True):
            quoted_col = jvm.quote_identifier(spark, database.url, column_mapping[key])
            source_filters.append(
                f"s.{quoted_col} IS {'NULL' if is_null else 'NOT NULL'}"
            )
            equality_sql = _build_equality_sql(
                database,
                f"t.{quoted_col}",
                f"s.{quoted_col}",
                batch_df.schema[key].dataType,
            )
            join_conditions.append(
                f"t.{quoted_col} IS NULL" if is_null else equality_sql
            )
        not_exists_sql = f"NOT EXISTS (SELECT 1 FROM {table} t WHERE {' AND '.join(join_conditions)})"
        return f"INSERT INTO {table} SELECT * FROM {staging_table} s WHERE {' AND '.join([*source_filters, not_exists_sql])}"

    with (
        staged(find_new_rows(existing_df, batch_df, keys)) as new_rows_df,
        _staging_table(new_rows_df, database, like=table) as staging_table,
    ):
        # Safe to collect: there is at most one row per subset of the key columns.
        null_masks = new_rows_df.select(*map(F.isnull, keys)).distinct().collect()
        _execute(
            spark,
            database,
            *(build_insert_sql(staging_table, mask) for mask in null_masks),
        )
        log.info("Added the rows of %s to %s", staging_table, table)


def _new_embedded_database(spark: SparkSession) -> str:
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"Set {DATABASE_URL} to a database that all executors can reach"
        )
    db_dir = new_scratch_path(spark, "database")
    folders.make_folder(spark, db_dir)
    db_dir = urlparse(db_dir).path
    jvm.set_default_property(spark, "derby.stream.error.file", f"{db_dir}/derby.log")
    return f"jdbc:derby:{db_dir}/data;create=true"


def _build_equality_sql(
    database: Database, left: str, right: str, kind: DataType
) -> str:
    """Build an equality predicate. Also compare string lengths: databases may ignore trailing spaces."""
    if kind != schemas.STRING:
        return f"{left} = {right}"
    same_length = f"LENGTH({left}) = LENGTH({right})"
    if database.url.startswith("jdbc:derby:"):
        left, right = (
            f"CAST({operand} AS {DERBY_VARCHAR})" for operand in (left, right)
        )
    return f"{left} = {right} AND {same_length}"


@contextmanager
def _staging_table(rows: DataFrame, database: Database, like: str) -> Iterator[str]:
    """Load ``rows`` into a new table with the schema of ``like``; yield its name, then drop it.

    Each task runs in one transaction, so a failed task rolls back and can be retried. A task lost
    just after its commit is also retried, so the row count is validated to detect duplicates.
    """
    spark = rows.sparkSession
    table_name = f"storepulse_{uuid.uuid4().hex[:16]}"
    _execute(
        spark,
        database,
        f"CREATE TABLE {table_name} AS SELECT * FROM {like} WITH NO DATA",
    )
    try:
        renamed_df = repartition_if_small(rows).toDF(
            *_column_names(spark, database, table_name)
        )
        _write(renamed_df, database, table_name, "append")
        expected_count = rows.count()
        actual_count = _row_count(spark, database, table_name)
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"{expected_count} rows were written to {table_name}, but it grew by {actual_count}"
            )
        yield table_name
    finally:
        _execute(spark, database, f"DROP TABLE {table_name}")


def _execute(spark: SparkSession, database: Database, *sql: str) -> None:
    jvm.execute_sql(spark, database.url, database.properties, *sql)


def _row_count(spark: SparkSession, database: Database, table: str) -> int:
    count_query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
    return int(_reader(spark, database, count_query).load().first()[0])


def _reader(spark: SparkSession, database: Database, table: str) -> DataFrameReader:
    options = {"fetchsize": ROWS_PER_TRIP, **database.properties}
    return spark.read.format("jdbc").options(url=database.url, dbtable=table, **options)


def _column_names(spark: SparkSession, database: Database, table: str) -> list[str]:
    return _reader(spark, database, table).load().columns


def _scan_in_ranges(
    database: Database, table: str, column: str, bounds_df: DataFrame
) -> DataFrame:
    """Read in parallel. The one-row ``bounds_df`` sets the partition stride and filters no rows."""
    string_cols = (F.col(name).cast("string") for name in ("low", "high"))
    low, high = bounds_df.toDF("low", "high").select(*string_cols).first()
    reader = _reader(bounds_df.sparkSession, database, table)
    if low is not None:
        reader = reader.options(
            partitionColumn=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=database.readers,
        )
    return reader.load()


def _write(rows: DataFrame, database: Database, table: str, mode: str) -> None:
    writer = rows.write.options(batchsize=ROWS_PER_TRIP, numPartitions=database.writers)
    writer.jdbc(database.url, table, mode, dict(database.properties))
