"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on every file system that Spark can write to.
"""

import logging
import re
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

from storepulse.jvm import hadoop_path

log = logging.getLogger(__name__)

EDITION_DIGITS = 8


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted paths matching the glob ``pattern`` in ``folder``; empty if it is missing."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder.rstrip("/"))
    fs, glob = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``; empty if it is missing."""
    fs, fs_path = hadoop_path(spark, folder)
    statuses = fs.listStatus(fs_path) if fs.exists(fs_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def get_parquet_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Parquet file in ``folder``."""
    fs, fs_path = hadoop_path(spark, folder)
    statuses = fs.listStatus(fs_path)
    return [
        status.getLen()
        for status in statuses
        if status.getPath().getName().endswith(".parquet")
    ]


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small file. Fail if it already exists."""
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, temp_path)
    with closing(fs.create(fs_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within one file system. Fail if ``destination`` already exists."""
    fs, src_path = hadoop_path(spark, source)
    _, dst_path = hadoop_path(spark, destination)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Cannot move {source} to {destination}")


def publish_version(
    spark: SparkSession, root: str, write: Callable[[str], None]
) -> str:
    """Publish the output of ``write`` as a new version under ``root`` and return its path.

    Output goes to a temporary directory, which is renamed to the next version number only once it
    is complete. An interrupted write leaves behind a directory whose name starts with ``_``.
    """
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    write(temp_path)
    existing_versions = glob_paths(spark, root, "[0-9]" * EDITION_DIGITS)
    next_version = (
        int(existing_versions[-1][-EDITION_DIGITS:]) + 1 if existing_versions else 1
    )
    version_path = f"{root}/{next_version:0{EDITION_DIGITS}d}"
    move(spark, temp_path, version_path)
    log.info("Published %s", version_path)
    return version_path
