"""Read the input tables from a directory containing one ``<name>.parquet`` per table."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from storepulse import schemas
from storepulse.operators.shifts import with_text_times


class StoreTables(NamedTuple):
    """The three input tables for all uptime metrics, in operator argument order."""

    polls: DataFrame
    hours: DataFrame
    zones: DataFrame


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Business hours may have typed time columns."""
    schema = schemas.TABLES[table_name]
    path = f"{data_dir}/{table_name}.parquet"
    if schema is schemas.BUSINESS_HOURS:
        return with_text_times(spark.read.parquet(path)).to(schema)
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_store_tables(spark: SparkSession, data_dir: str) -> StoreTables:
    """Read the poll, business hours and time zone tables."""
    return StoreTables(*read_tables(spark, data_dir, *schemas.LOAD_KEYS))
