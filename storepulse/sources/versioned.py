"""Versioned Parquet tables with atomic commits.

Overwriting a directory deletes the old data before the new data exists, and a plain append can fail
partway. Each write therefore goes to a new ``version=<n>`` subdirectory and is committed only when
the next numbered entry in ``_log`` lists it as live. Incomplete writes are never visible, and
readers only need the latest log entry. A table supports one writer at a time.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from itertools import count
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import jvm
from storepulse.frames import create_empty_df, literal_map
from storepulse.functions.clock import utc_date
from storepulse.schemas import BIGINT, STRING, build_schema
from storepulse.session import write_parquet
from storepulse.sources import folders

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
ADDITION = "addition"
MERGE = "merge"

# Spark's directory name for a null partition value.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"

# Above this many live versions, a partition's latest versions are compacted to bound read cost.
MAX_WRITES_PER_PART = 24
TARGET_FILE_BYTES = 2**27
BROADCAST_BYTES_PER_KEY = 16

# A (version number, partition value) pair: the unit that is read, replaced and compacted.
type Piece = tuple[int, str]


class Split(NamedTuple):
    """Partition spec: one ``<name>=<value>`` directory per partition, sorted by ``order``."""

    name: str
    value: Column
    order: Sequence[str] = ()

    def part(self) -> Column:
        """Return each row's partition value as a string."""
        return F.coalesce(self.value.cast("string"), F.lit(NULL_PART))


def partition_by_column(name: str) -> Split:
    """Partition by a column whose values are safe in directory names, such as dates or numbers."""
    return Split(name, F.col(name))


def partition_by_date(timestamp_col: str, name: str = "poll_date") -> Split:
    """Partition by the UTC date of a timestamp column, with a separate partition for nulls."""
    return Split(name, utc_date(timestamp_col), [timestamp_col])


def partition_by_hash(key: str, num_buckets: int = 16) -> Split:
    """Hash-partition by a key into a fixed number of buckets."""
    return Split(
        f"bucket_of_{num_buckets}",
        F.pmod(F.hash(F.col(key).cast("string")), num_buckets),
        [key],
    )


class Version(NamedTuple):
    """A committed write. ``parts`` lists its live partitions; ``all_parts`` counts all it wrote."""

    number: int
    kind: str
    tag: str
    parts: list[str]
    all_parts: int


class VersionedTable:
    """A table made up of the latest snapshot at ``path`` and all subsequent appends.

    If ``keys`` is set, reads return only the latest row per key, and a key must never change
    partition. Passing a ``tag``, such as a micro-batch ID, makes a write idempotent: it is skipped
    if a write with the same tag has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        split: Split | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.split = split
        self._entries = 0
        self._own_pieces: set[Piece] = set()

    def replace(self, df: DataFrame, tag: str = "") -> Version:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self.finished(tag) or self._write(
            df, SNAPSHOT, tag, _list_version_partitions(self.versions())
        )

    def append(
        self, df: DataFrame, tag: str = "", replacing: Collection[str] = ()
    ) -> Version:
        """Append ``df`` to the table, overwriting the partitions listed in ``replacing``."""
        if committed := self.finished(tag):
            return committed
        fragmented = (
            group for group in self._by_part() if len(group) > MAX_WRITES_PER_PART
        )
        self._merge(map(self._newest_of_like_size, fragmented), TARGET_FILE_BYTES)
        return self._write(
            df,
            ADDITION,
            tag,
            _list_version_partitions(self.versions(), replacing),
            replacing,
        )

    def upsert(self, df: DataFrame, tag: str = "") -> Version:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        if not self.keys:
            raise ValueError(f"The table at {self.path} has no keys to upsert by")
        return self.append(df, tag)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has never been written."""
        if not self.last_write():
            self.replace(df)

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files in partitions appended to since the last compaction.

        For keyed tables, these partitions are fully rewritten and superseded rows are dropped.
        """

        def should_compact(version_part: Piece) -> bool:
            sizes = self._file_sizes([version_part])
            return bool(self.keys) or sum(sizes) <= len(sizes) * target_file_bytes / 2

        appended_parts = {
            part for v in self.versions() if v.kind == ADDITION for part in v.parts
        }
        candidates = (
            list(filter(should_compact, group))
            for group in self._by_part(appended_parts)
        )
        self._merge(
            (group for group in candidates if len(self._file_sizes(group)) > 1),
            target_file_bytes,
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current table, or only the given partitions. Empty before the first write."""
        return self._read(_list_version_partitions(self.versions(), parts))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that ``df`` maps to, without listing or opening any others."""
        return self.read(self.parts_of(df) if self.versions() else ())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the stored rows whose key hash matches that of a row in ``keys_df``.

        Other rows are filtered out during the scan, unless there are too many hashes to broadcast.
        """
        if not self.versions():
            return self.read()
        row_counts = self._rows_per_part(keys_df)
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in self.keys)
        )
        hashes_df = keys_df.select(key_hash.alias("_wanted")).distinct()
        if sum(
            row_counts.values()
        ) * BROADCAST_BYTES_PER_KEY <= jvm.get_broadcast_threshold(self.spark):
            hashes_df = F.broadcast(hashes_df)
        version_parts = _list_version_partitions(self.versions(), row_counts)
        matched_df = self._scan(version_parts).join(
            hashes_df, key_hash == F.col("_wanted"), "left_semi"
        )
        return self._newest_rows(matched_df, version_parts)

    def read_version(self, version: Version) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._scan_folders([self.folder(version.number)]).drop("version")

    def versions(self) -> list[Version]:
        """Return the live versions, oldest first."""
        return self._entry(self._count_entries())[1]

    def last_write(self) -> Version | None:
        """Return the latest committed version, excluding compactions."""
        return self._entry(self._count_entries())[0]

    def finished(self, tag: str) -> Version | None:
        """Return the version committed with ``tag``, regardless of age, or None."""
        if not re.fullmatch(r"[\w-]*", tag):
            raise ValueError(
                f"A tag has only letters, digits, '_' and '-', unlike {tag!r}"
            )
        for attempt in (
            folders.names(self.spark, f"{self.path}/_tags/{tag}") if tag else ()
        ):
            version, _ = self._entry(min(int(attempt), self._count_entries()))
            if version and version.tag == tag:
                return version
        return None

    def parts(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        return sorted({part for _, part in _list_version_partitions(self.versions())})

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partition values that the rows of ``df`` map to."""
        return set(self._rows_per_part(df)) if self.split else {""}

    def file_counts(self) -> dict[str, int]:
        """Return the number of live data files per partition."""
        return {group[0][1]: len(self._file_sizes(group)) for group in self._by_part()}

    def obsolete_folders(self) -> list[str]:
        """List directories that no new reader or retried batch needs, for their owner to expire."""
        retained, obsolete = self._needed(), []
        retained_numbers = {version.number for version in retained}
        retained_parts = set(_list_version_partitions(retained))
        for version_number in sorted(map(int, self._values_in(self.path, "version"))):
            if version_number in retained_numbers:
                stored_parts = (
                    (version_number, part)
                    for part in self._stored_parts(version_number)
                )
                obsolete += [
                    self.folder(*p) for p in stored_parts if p not in retained_parts
                ]
            elif version_number < max(retained_numbers, default=0):
                obsolete.append(self.folder(version_number))
        return obsolete

    def remove_own_obsolete(self) -> None:
        """Delete only the obsolete directories written by this instance.

        This invalidates any DataFrames previously read from them.
        """
        for version_part in self._own_pieces - set(
            _list_version_partitions(self._needed())
        ):
            file_system, part_path = jvm.hadoop_path(
                self.spark, self.folder(*version_part)
            )
            file_system.delete(part_path, True)
            self._own_pieces.remove(version_part)

    def folder(self, version_number: int, part: str = "") -> str:
        """Return the directory of a version, or of one of its partitions."""
        return f"{self.path}/version={version_number}" + (
            f"/{self.split.name}={part}" if part else ""
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str,
        replaced: Iterable[Piece],
        required_parts: Iterable[str] = (),
    ) -> Version:
        entry_number = self._count_entries() + 1
        last_version, live_versions = self._entry(entry_number - 1)
        candidate_numbers = count(
            max(version.number for version in (last_version, *live_versions)) + 1
            if last_version
            else 1
        )
        version_number = next(
            n
            for n in candidate_numbers
            if not folders.exists(self.spark, self.folder(n))
        )

        df = df.select(*self.schema.names).to(self.schema)
        partition_cols = []
        if self.split:
            partition_cols = [self.split.name]
            df = df.withColumn(self.split.name, self.split.value)
            # Rebalance to limit files per partition while still splitting large ones across tasks.
            balanced_df = df if kind == MERGE else df.hint("rebalance", *partition_cols)
            df = balanced_df.sortWithinPartitions(*partition_cols, *self.split.order)
        write_parquet(df, self.folder(version_number), partition_cols)
        for part in required_parts:
            folders.make_folder(self.spark, self.folder(version_number, part))

        parts = self._stored_parts(version_number)
        removed = set(replaced)
        version = Version(version_number, kind, tag, parts, len(parts))
        remaining = (
            v._replace(parts=[p for p in v.parts if (v.number, p) not in removed])
            for v in live_versions
        )
        state = {
            "split": self.split and self.split.name,
            "write": last_version if kind == MERGE else version,
            "live": [v for v in (*remaining, version) if v.parts],
        }
        if tag:
            folders.make_folder(self.spark, f"{self.path}/_tags/{tag}/{entry_number}")
        folders.touch(self.spark, f"{self.path}/_log/{entry_number}", json.dumps(state))
        self._own_pieces.update(_list_version_partitions([version]))
        log.info("Wrote the %s %s", kind, self.folder(version_number))
        return version

    def _merge(self, groups: Iterable[list[Piece]], target_file_bytes: int) -> None:
        """Compact each group into files near the target size. A group covers one partition."""
        version_parts, files_per_part = [], {}
        for group in groups:
            version_parts += group
            files_per_part[group[0][1]] = (
                ceil(sum(self._file_sizes(group)) / target_file_bytes) or 1
            )
        if version_parts:
            file_index = F.pmod(
                F.xxhash64(*self.schema.names),
                literal_map(files_per_part, "INT")[self._part()],
            )
            repartitioned_df = self._read(version_parts).repartition(
                sum(files_per_part.values()), self._part(), file_index
            )
            self._write(repartitioned_df, MERGE, "", version_parts)

    def _newest_of_like_size(self, version_parts: list[Piece]) -> list[Piece]:
        """Select a partition's versions for size-tiered compaction.

        Take the newer half, then add older versions until one is larger than all newer ones combined.
        """
        sizes = [sum(self._file_sizes([p])) for p in version_parts]
        start = len(version_parts) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return version_parts[start:]

    def _read(self, version_parts: list[Piece]) -> DataFrame:
        return self._newest_rows(self._scan(version_parts), version_parts)

    def _newest_rows(self, df: DataFrame, version_parts: list[Piece]) -> DataFrame:
        if self.keys and len(version_parts) > len({part for _, part in version_parts}):
            latest_version = F.max("version").over(Window.partitionBy(*self.keys))
            df = df.withColumn("_newest", latest_version).filter(
                F.col("version") == F.col("_newest")
            )
        return df.select(*self.schema.names)

    def _scan(self, version_parts: list[Piece]) -> DataFrame:
        requested, paths = set(version_parts), []
        for version_number, _, _, parts, total_parts in self.versions():
            part_paths = [
                self.folder(version_number, part)
                for part in parts
                if (version_number, part) in requested
            ]
            paths += (
                [self.folder(version_number)]
                if len(part_paths) == total_parts
                else part_paths
            )
        return self._scan_folders(paths)

    def _scan_folders(self, paths: list[str]) -> DataFrame:
        schema = read_schema = build_schema(self.schema, version=BIGINT)
        if not paths:
            return create_empty_df(self.spark, schema)
        if self.split and self.split.name not in schema.names:
            read_schema = build_schema(schema, **{self.split.name: STRING})
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _part(self) -> Column:
        return self.split.part() if self.split else F.lit("")

    def _rows_per_part(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self._part()).count().collect())

    def _by_part(self, parts: Collection[str] | None = None) -> Iterable[list[Piece]]:
        grouped = defaultdict(list)
        for version_part in _list_version_partitions(self.versions(), parts):
            grouped[version_part[1]].append(version_part)
        return grouped.values()

    def _needed(self) -> list[Version]:
        last_version = self.last_write()
        return self.versions() + (
            [last_version] if last_version and last_version.tag else []
        )

    def _file_sizes(self, version_parts: list[Piece]) -> list[int]:
        return [
            size
            for p in version_parts
            for size in folders.get_parquet_file_sizes(self.spark, self.folder(*p))
        ]

    def _stored_parts(self, version_number: int) -> list[str]:
        return (
            self._values_in(self.folder(version_number), self.split.name)
            if self.split
            else [""]
        )

    def _values_in(self, directory: str, name: str) -> list[str]:
        parsed_entries = (
            entry.partition("=") for entry in folders.names(self.spark, directory)
        )
        return [value for key, _, value in parsed_entries if key == name]

    def _count_entries(self) -> int:
        """Count log entries by exponential search, which relies on contiguous entry numbers."""
        step = 1
        while step:
            if folders.exists(
                self.spark, f"{self.path}/_log/{(probe := self._entries + step)}"
            ):
                self._entries, step = probe, 2 * step
            else:
                step //= 2
        return self._entries

    def _entry(self, entry_number: int) -> tuple[Version | None, list[Version]]:
        if not entry_number:
            return None, []
        state = json.loads(
            folders.read_file(self.spark, f"{self.path}/_log/{entry_number}")
        )
        if state["split"] != (self.split and self.split.name):
            raise ValueError(
                f"The table at {self.path} is split by {state['split'] or 'nothing'}"
            )
        return Version(*state["write"]), [
            Version(*version) for version in state["live"]
        ]


def _list_version_partitions(
    versions: Iterable[Version], parts: Collection[str] | None = None
) -> list[Piece]:
    version_parts = (
        (version.number, part) for version in versions for part in version.parts
    )
    return [p for p in version_parts if parts is None or p[1] in parts]


def write_snapshot(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the latest snapshot at ``path`` and read it back."""
    split = partition_by_column(partition_by) if partition_by else None
    table = VersionedTable(df.sparkSession, path, df.schema, split=split)
    return table.read_version(table.replace(df))


def add_existing_counts(
    table: VersionedTable, increments_df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Add the counts stored in ``table`` to ``increments_df``, which must have one row per key.

    ``keys`` should be cheap to read and must contain every key in ``increments_df``.
    """
    count_cols = [name for name in increments_df.columns if name not in table.keys]
    existing_df = table.read_keys(keys).select(
        *table.keys, F.struct(*count_cols).alias("before")
    )
    sums = (
        (F.col(name) + F.zeroifnull(f"before.{name}")).alias(name)
        for name in count_cols
    )
    return increments_df.join(existing_df, list(table.keys), "left").select(
        *table.keys, *sums
    )
