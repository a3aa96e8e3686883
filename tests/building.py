"""Helpers for building test DataFrames and inspecting results. All test rows are synthetic."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.functions.clock import instant
from storepulse.operators.skew import HOT_KEY_ROWS, LARGE_INPUT_BYTES

# Force large-table query plans: disable auto broadcast joins and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS: "20",
    LARGE_INPUT_BYTES: "0",
}


def at(text: str, **offset: float) -> datetime:
    """Parse a UTC timestamp and offset it by the given ``timedelta`` arguments."""
    return instant(text) + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_delivery(inbox: Path, target_table: str, file_id: int, text: str) -> None:
    """Write a CSV file to its partition directory under ``inbox``."""
    partition_dir = inbox / f"target_table={target_table}" / f"file_id={file_id}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "sent today.csv").write_bytes(text.encode())


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples, in order, with timestamps as UTC datetimes."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual = Counter(collect_tuples(df))
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}\nmissing: {expected - actual}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over plan nodes whose name starts with ``node_prefix``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        name = (node := nodes.pop()).nodeName()
        if name.startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
