"""Tests that load and micro-batch cost scales with the affected data, not table size or history."""

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import keyed
from storepulse.plans.poll_table import PollTable, compact_poll_table
from storepulse.plans.student_service import StudentRecords
from storepulse.queries import loading, loading_sql
from storepulse.session import written
from storepulse.sources import folders, versioned
from storepulse.sources.versioned import NULL_PART, VersionedTable
from tests.building import assert_rows, at, sum_plan_metric, table
from tests.comparing import assert_equals_sql
from tests.stopping import Stop, stop_at_write

NOONS = [at(f"2023-01-{day} 12:00") for day in (10, 11, 12)]
STORED = [(store, "active", noon) for store in (None, 1, 2) for noon in (*NOONS, None)]


@pytest.fixture
def polls(spark, tmp_path):
    poll_table = PollTable(spark, str(tmp_path))
    poll_table.seed(table(spark, schemas.POLLS, STORED))
    return poll_table


@pytest.fixture
def feed(spark):
    return lambda *keys: table(
        spark, schemas.STATUS_FEED, [(s, "new", t, NOONS[0]) for s, t in keys]
    )


def get_scanned_dates(df):
    return sorted(re.search("poll_date=([^/]+)", path)[1] for path in df.inputFiles())


def test_load_scans_only_date_partitions_in_batch(polls, feed):
    sparse_batch_df = feed((1, NOONS[0]), (1, at("2024-01-01")))
    assert get_scanned_dates(polls.table.read_near(feed((1, at("2024-01-01"))))) == []
    assert get_scanned_dates(polls.table.read_near(sparse_batch_df)) == ["2023-01-10"]
    assert get_scanned_dates(polls.table.read_near(feed((1, None)))) == [NULL_PART]

    polls.merge(
        sparse_batch_df.union(
            feed((None, None), (None, NOONS[1]), (1, None), (3, None))
        )
    )
    inserted_df = polls.read().filter("added").select(*schemas.POLL_KEY)
    assert_rows(inserted_df, [(1, at("2024-01-01")), (3, None)])


def test_null_timestamps_do_not_prevent_parquet_data_skipping(spark, feed):
    existing_df = written(table(spark, schemas.POLLS, STORED).coalesce(1), "polls")
    out_of_range_df = feed((1, at("2022-01-01")), (1, at("2024-01-01")))
    new_rows_df = keyed.find_new_rows(existing_df, out_of_range_df, schemas.POLL_KEY)
    assert sum_plan_metric(new_rows_df, "Scan parquet", "numOutputRows") == 0


def test_merged_time_ranges_cover_all_existing_keys(spark, feed, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_TIME_RANGES", 2)
    batch_df = feed(*((1, timestamp) for timestamp in (*NOONS, at("2020-01-01"))))
    new_rows_df = keyed.find_new_rows(
        table(spark, schemas.POLLS, STORED), batch_df, schemas.POLL_KEY
    )
    assert_rows(new_rows_df.select("timestamp_utc"), [(at("2020-01-01"),)])


def test_single_request_shuffle_size_is_independent_of_table_size(spark, tmp_path):
    shuffle_counts = []
    for size in (20, 5000):
        # Synthetic records.
        ids_df = spark.range(size).select(
            F.format_string("%024x", "id").alias("student_id")
        )
        records = StudentRecords(spark, f"{tmp_path}/{size}")
        records.seed(
            ids_df.selectExpr("*", "'' name", "'' email", "'' course", "1D gpa")
        )
        patch_rows = [(1, None, "patch", "0" * 24, None, None, None, "2")]
        requests_df = table(spark, schemas.STUDENT_REQUESTS, patch_rows)
        records.change(records.named_by(requests_df), requests_df, "first")

        matched_df = records.named_by(requests_df)
        assert len({Path(path).parent.name for path in matched_df.inputFiles()}) == 1
        shuffle_counts.append(
            sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten")
        )
        assert_rows(matched_df.select("gpa"), [(2.0,)])
    assert 0 < shuffle_counts[0] == shuffle_counts[1] <= 3


def test_planning_cost_stays_bounded_after_1000_batches(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), schemas.ZONES).append(
        table(spark, schemas.ZONES, []), "b"
    )
    # Copy the first commit log entry to simulate later batches.
    log_entry = json.loads((tmp_path / "_log" / "1").read_text())
    for version in range(2, 1001):
        (tmp_path / "_log" / str(version)).write_text(json.dumps(log_entry))

    zones_table = VersionedTable(spark, str(tmp_path), schemas.ZONES)
    with patch.object(
        folders, "hadoop_path", wraps=folders.hadoop_path
    ) as hadoop_path_spy:
        zones_table.read()
        assert zones_table.finished("b") and not zones_table.finished("c")
    assert hadoop_path_spy.call_count < 60
    zones_table.append(table(spark, schemas.ZONES, [(1, "UTC")]))
    assert (tmp_path / "_log" / "1001").exists()


def test_auto_compaction_rewrites_only_partitions_over_write_limit(
    polls, feed, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_PART", 2)
    for store_id in range(10, 15):
        polls.merge(feed((store_id, NOONS[0])))
        assert polls.table.file_counts()["2023-01-10"] <= 3
    assert {"2023-01-11", "2023-01-12", NULL_PART} <= set(
        polls.table.versions()[0].parts
    )
    assert polls.read().count() == len(STORED) + 5


def test_compaction_recovers_from_failure_and_deletes_only_replaced_files(
    spark, polls, feed, tmp_path
):
    polls.merge(feed((7, NOONS[0]), (7, None), (7, at("2024-01-01"))))
    expected_keys = [row[::2] for row in STORED] + [
        (7, NOONS[0]),
        (7, None),
        (7, at("2024-01-01")),
    ]
    files_before = set(tmp_path.rglob("*.parquet"))
    assert compact_poll_table(spark, str(tmp_path), target_file_bytes=100) == []
    with stop_at_write(1), pytest.raises(Stop):
        polls.compact()
    assert_rows(polls.read().select(*schemas.POLL_KEY), expected_keys)

    replaced_dirs = [
        polls.table.folder(version, partition)
        for version in (1, 2)
        for partition in ("2023-01-10", NULL_PART)
    ]
    assert compact_poll_table(spark, str(tmp_path)) == [
        *replaced_dirs,
        polls.table.folder(3),
    ]
    files_after = set(tmp_path.rglob("*.parquet"))
    assert files_before < files_after
    polls.compact()
    changed_files = files_after ^ set(tmp_path.rglob("*.parquet"))
    assert {str(path.parent) for path in changed_files} == set(replaced_dirs)
    assert set(polls.table.file_counts().values()) == {1}
    assert_rows(polls.read().select(*schemas.POLL_KEY), expected_keys)


def test_compacted_row_and_load_counts_match_reference_sql(spark, sample_dir):
    result_df = written(loading.compact_poll_table(spark, sample_dir), "compacted")
    counts_df = result_df.drop("files_before", "files_after")
    assert_equals_sql(counts_df, sample_dir, loading_sql.COMPACTED_POLL_COUNTS)
    assert result_df.filter(
        "files_after <> 1 OR files_before - loads NOT IN (0, 1)"
    ).isEmpty()
