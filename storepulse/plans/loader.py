"""Load CSV files into the poll, business-hour and time zone tables.

Each file is loaded atomically and inserts only keys missing from its target table. Every inserted
row records its source ``file_id``. The ledger is written last and counts those rows, so it stays
accurate even if an earlier run failed between writing a table and writing the ledger.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.frames import union_by_name
from storepulse.functions.common import sum_where
from storepulse.operators.csv_records import parse_records
from storepulse.operators.keyed import find_new_rows
from storepulse.schemas import BIGINT, STRING, build_schema
from storepulse.session import run_concurrently, scratch_scope, staged
from storepulse.sources import jdbc
from storepulse.sources.csv_files import (
    add_line_numbers,
    read_text,
    scan_csv,
    compute_block_offsets,
    with_ordinals,
)
from storepulse.sources.deliveries import list_deliveries, with_file_id
from storepulse.sources.tables import StoreTables
from storepulse.sources.versioned import (
    TARGET_FILE_BYTES,
    VersionedTable,
    partition_by_date,
)

log = logging.getLogger(__name__)

FILE_KEY = ["file_id", "target_table"]
BAD_LINES = build_schema(schemas.CSV_LINES, reason=STRING)
LEDGER = build_schema(
    file_id=BIGINT,
    target_table=STRING,
    outcome=STRING,
    data_lines=BIGINT,
    bad_lines=BIGINT,
    rows_added=BIGINT,
)


class Warehouse:
    """A directory holding the three store tables, the file ``ledger`` and the ``quarantine`` table.

    Polls are partitioned by UTC date, so a load reads only the partitions its files touch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.tables = {
            name: VersionedTable(
                spark,
                f"{path}/{name}",
                build_schema(schemas.TABLES[name], file_id=BIGINT),
                split=(
                    partition_by_date("timestamp_utc")
                    if keys == schemas.POLL_KEY
                    else None
                ),
            )
            for name, keys in schemas.LOAD_KEYS.items()
        }
        self.ledger = VersionedTable(spark, f"{path}/ledger", LEDGER)
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", BAD_LINES, keys=[*FILE_KEY, "line_no"]
        )

    def seed(self, **tables: DataFrame) -> None:
        """Initialize the named tables from existing rows, with a null ``file_id``."""
        seed_tasks = (
            partial(self.tables[name].seed, df.withColumn("file_id", F.lit(None)))
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *seed_tasks)

    def read(self) -> StoreTables:
        """Read the current versions of the three store tables."""
        if not any(table.last_write() for table in self.tables.values()):
            raise ValueError(f"Nothing has been loaded into {self.path}")
        return StoreTables(
            *(table.read().drop("file_id") for table in self.tables.values())
        )

    def summary(self) -> DataFrame:
        """Return per-table counts of loaded files, rejected files, inserted rows and total rows."""
        row_counts = (
            table.read().agg(
                F.lit(name).alias("target_table"), F.count("*").alias("table_rows")
            )
            for name, table in self.tables.items()
        )
        is_loaded = F.col("outcome") == "loaded"
        return (
            union_by_name(self.ledger.read(), *row_counts)
            .groupBy("target_table")
            .agg(
                F.count_if(is_loaded).alias("files_loaded"),
                F.count_if(~is_loaded).alias("files_rejected"),
                sum_where(is_loaded, "rows_added").alias("rows_added"),
                F.max("table_rows").alias("table_rows"),
            )
        )

    def load(self, raw_by_table: Mapping[str, DataFrame], tag: str = "") -> None:
        """Load the complete files in ``raw_by_table`` that are not in the ledger yet.

        ``raw_by_table`` maps table names to :func:`read_text` output with a ``file_id`` column.
        Files are parsed once, and their lines are shuffled only for comparison with existing keys.
        """
        parsed = union_by_name(
            *(_parse_files(df, name) for name, df in raw_by_table.items())
        )
        with staged(parsed) as lines, staged(self._new_blocks(lines)) as blocks:
            bad_lines = add_line_numbers(lines.filter("is_bad"), blocks).filter(
                "line_no > 1"
            )
            _, *inserted = run_concurrently(
                self.spark,
                partial(self.quarantine.append, bad_lines, tag),
                *(
                    partial(self._fill_table, name, lines, blocks)
                    for name in raw_by_table
                ),
            )
            self.ledger.append(_build_ledger_rows(blocks, inserted), tag)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact small files from previous loads and return the obsolete directories."""
        tables = (*self.tables.values(), self.ledger, self.quarantine)
        for table in tables:
            table.compact(target_file_bytes)
        return [folder for table in tables for folder in table.obsolete_folders()]

    def _new_blocks(self, lines: DataFrame) -> DataFrame:
        """Return blocks of files not in the ledger; ``is_sound`` flags files with no bad lines."""
        count_conditions = {
            "data_lines": F.col("has_text"),
            "bad_lines": F.col("is_bad"),
        }
        return (
            compute_block_offsets(lines, FILE_KEY, **count_conditions)
            .withColumn(
                "is_sound", F.sum("bad_lines").over(Window.partitionBy(*FILE_KEY)) == 0
            )
            .join(self.ledger.read(), FILE_KEY, "left_anti")
        )

    def _fill_table(self, name: str, lines: DataFrame, blocks: DataFrame) -> DataFrame:
        """Insert new keys from one table's valid files; return each inserted row's source file."""
        table = self.tables[name]
        is_target = F.col("target_table") == name
        valid_blocks = blocks.filter(is_target & F.col("is_sound"))
        first_id, last_id = valid_blocks.agg(F.min("file_id"), F.max("file_id")).first()
        records = add_line_numbers(
            lines.filter(is_target & F.col("has_text")), valid_blocks
        )
        batch = records.filter("line_no > 1").select(*table.schema.names)
        partitions = [] if first_id is None else table.parts_of(batch)
        if partitions:
            existing = table.read(partitions)
            keys = schemas.LOAD_KEYS[name]
            table.append(find_new_rows(existing, batch, keys, ["file_id"]))
        inserted = table.read(partitions).filter(
            F.col("file_id").between(first_id, last_id)
        )
        return inserted.select("file_id", F.lit(name).alias("target_table"))


def load_inbox(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Load the new deliveries in ``inbox`` into the warehouse at ``target``; return its ledger."""
    warehouse = Warehouse(spark, target)
    pending = _pending_paths(warehouse, inbox)
    log.info("%d new deliveries in %s", sum(map(len, pending.values())), inbox)
    if pending:
        warehouse.load(
            {
                name: with_file_id(read_text(spark.read, paths))
                for name, paths in pending.items()
            }
        )
    return warehouse.ledger.read()


def load_tables(
    spark: SparkSession, csv_paths: Mapping[str, str], target: str
) -> DataFrame:
    """Load one CSV file per named table and return their ledger rows.

    File ids count down from -1, so they never collide with delivery ids.
    """
    _check_table_names(csv_paths)
    warehouse = Warehouse(spark, target)
    file_id = (
        warehouse.ledger.read().agg(F.least(F.min("file_id"), F.lit(0))).first()[0] - 1
    )
    raw_by_table = {
        name: read_text(spark.read, path).withColumn(
            "file_id", F.lit(file_id).cast("long")
        )
        for name, path in csv_paths.items()
    }
    warehouse.load(raw_by_table)
    return warehouse.ledger.read().filter(F.col("file_id") == file_id)


def load_database(
    spark: SparkSession, csv_paths: Mapping[str, str], database: jdbc.Database
) -> None:
    """Load one CSV file per named table into the matching database table.

    Each table is loaded atomically, so a file with a bad line inserts nothing. Its error is raised
    after the other files have loaded.
    """

    def load_table(name: str, path: str) -> None:
        with scratch_scope(), staged(scan_csv(spark, path, schemas.TABLES[name])) as df:
            jdbc.insert_if_absent(df, database, name, schemas.LOAD_KEYS[name])

    _check_table_names(csv_paths)
    # Load one table at a time to stay within the database's connection limit.
    run_concurrently(
        spark, *(partial(load_table, *item) for item in csv_paths.items()), at_once=1
    )


def _pending_paths(warehouse: Warehouse, inbox: str) -> dict[str, list[str]]:
    """Return the delivery paths in ``inbox`` that are not in the ledger, grouped by table name."""
    deliveries = list_deliveries(warehouse.spark, inbox)
    if not deliveries:
        return {}
    # Safe to collect: one row per file in the id range of the listing, which is already in memory.
    in_range = F.col("file_id").between(deliveries[0].file_id, deliveries[-1].file_id)
    processed = {
        tuple(row)
        for row in warehouse.ledger.read().filter(in_range).select(*FILE_KEY).collect()
    }
    pending = {}
    for file_id, name, path in deliveries:
        if (file_id, name) not in processed:
            pending.setdefault(name, []).append(path)
    return pending


def _parse_files(raw_lines: DataFrame, name: str) -> DataFrame:
    """Parse the lines of one table's files, keeping the raw text only for lines with errors."""
    has_text = F.col("line") != ""
    has_error = F.isnotnull("reason")
    return parse_records(with_ordinals(raw_lines), schemas.TABLES[name]).withColumns(
        {
            "target_table": F.lit(name),
            "has_text": has_text,
            "is_bad": has_text & has_error,
            "line": F.when(has_error, F.col("line")),
        }
    )


def _check_table_names(csv_paths: Mapping[str, str]) -> None:
    if not csv_paths or not set(csv_paths) <= set(schemas.LOAD_KEYS):
        raise ValueError(
            f"Give CSV paths for one or more of {', '.join(schemas.LOAD_KEYS)}"
        )


def _build_ledger_rows(blocks: DataFrame, inserted: list[DataFrame]) -> DataFrame:
    """Build one ledger row per file in ``blocks``, ignoring rows from previously loaded files."""
    return (
        union_by_name(blocks, *inserted)
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("data_lines").alias("data_lines"),
            F.sum("bad_lines").alias("bad_lines"),
            F.count_if(F.isnull("data_lines")).alias("rows_added"),
        )
        .filter("data_lines IS NOT NULL")
        .withColumn(
            "outcome", F.when(F.col("bad_lines") > 0, "rejected").otherwise("loaded")
        )
    )
