"""Py4J wrappers for features missing from the PySpark API. All direct JVM access is kept here."""

import re
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as shown by ``explain("cost")``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_generator(df: DataFrame) -> bool:
    """Check whether the plan has a generator, such as ``explode``, which size estimates ignore."""
    return bool(
        re.search(r"^\W*Generate ", str(df._jdf.queryExecution().optimizedPlan()), re.M)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def get_timezone_names(spark: SparkSession) -> list[str]:
    """Return the zone names in the JVM's time zone database."""
    java = _get_jvm(spark).java
    return java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(",")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(_get_jvm(spark), "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def set_default_property(spark: SparkSession, name: str, value: str) -> None:
    """Set a Java system property if it is not already set."""
    _get_jvm(spark).java.lang.System.getProperties().putIfAbsent(name, value)


def quote_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote a column name using the JDBC dialect for ``url``."""
    return (
        _get_jvm(spark)
        .org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        .quoteIdentifier(name)
    )


def execute_sql(
    spark: SparkSession, url: str, properties: Mapping[str, str], *sql: str
) -> None:
    """Execute SQL statements in a single transaction against the JDBC database at ``url``."""
    java = _get_jvm(spark).java
    connection_props = java.util.Properties()
    connection_props.putAll(dict(properties))
    with closing(
        java.sql.DriverManager.getConnection(url, connection_props)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in sql:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


def _get_jvm(spark: SparkSession) -> JVMView:
    return spark.sparkContext._jvm
