"""Shared helpers for building DataFrames and literal columns."""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a string-keyed map literal as a single expression, regardless of its size."""
    return F.from_json(F.lit(json.dumps(mapping)), f"MAP<STRING, {value_type}>")
