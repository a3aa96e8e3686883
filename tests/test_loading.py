"""Tests for CSV parsing, the loader, and table recovery after an interrupted write."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from storepulse import schemas
from storepulse.functions.csv_fields import NULL_TOKENS
from storepulse.operators.csv_records import bad_lines, parse_records
from storepulse.operators.keyed import BYTES_PER_WORD, find_new_rows, insert_if_absent
from storepulse.plans.loader import Warehouse, load_inbox, load_tables
from storepulse.sources import folders, versioned
from storepulse.sources.csv_files import scan_csv
from storepulse.sources.deliveries import unpack_deliveries
from storepulse.sources.versioned import VersionedTable
from tests import worked_example
from tests.building import (
    assert_rows,
    at,
    write_delivery,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)
from tests.stopping import Stop, stop_at_write


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("a,\"\\ #'\téNA"), min_size=60, max_size=60),
    st.sampled_from([0, 1]),
)
def test_arbitrary_text_round_trips_through_csv(spark, texts, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(enumerate(texts))
    lines = [(0, 2, "store_timezone", line) for line in buffer.getvalue().splitlines()]
    parsed_df = parse_records(table(spark, schemas.CSV_LINES, lines), schemas.ZONES)
    expected = [
        (n, None if text in NULL_TOKENS else text, None) for n, text in enumerate(texts)
    ]
    assert_rows(parsed_df.select(*schemas.ZONES.names, "reason"), expected)


def test_bad_lines_report_first_validation_error(spark):
    # These lines are corrupted on purpose.
    cases = [
        ("elsewhere", "1", "unknown_target"),
        ("store_status", "x,active", "field_count"),
        ("store_status", '1,act"ive,', "field_count"),
        ("store_status", "9223372036854775808,active,junk", "bad_store_id"),
        ("store_status", "1,active,2023-02-29 00:00:00", "bad_timestamp"),
        ("store_status", "1,active,2023-02-28", "bad_timestamp"),
        ("menu_hours", "1,2147483648,,", "bad_day"),
        ("menu_hours", "1,-9,any,text", None),
        ("store_status", f'NA,"{'a""' * 50_000}",NULL', None),
    ]
    lines = [(0, n, target, line) for n, (target, line, _) in enumerate(cases, start=2)]
    invalid_df = bad_lines(table(spark, schemas.CSV_LINES, lines)).drop(
        "file_id", "line_no"
    )
    assert_rows(invalid_df, [case for case in cases if case[2]])


def test_scan_csv_preserves_long_ids_and_fails_on_malformed_line(spark, tmp_path):
    path = tmp_path / "time zones.csv"
    path.write_text("Store,Zone\n9007199254740993,NA\n,UTC\n")
    expected = [(9007199254740993, None), (None, "UTC")]
    assert_rows(scan_csv(spark, str(path), schemas.ZONES), expected)

    path.write_text(path.read_text() + "1.5,UTC\n")
    assert_rows(
        scan_csv(spark, str(path), schemas.ZONES, skip_bad_lines=True), expected
    )
    custom_nulls_df = scan_csv(
        spark, str(path), schemas.ZONES, null_tokens=["", "1.5", "UTC"]
    )
    assert_rows(custom_nulls_df, [(9007199254740993, "NA"), (None, None), (None, None)])
    with pytest.raises(Exception, match=r"bad_store_id in .*zones\.csv: 1\.5,UTC"):
        scan_csv(spark, str(path), schemas.ZONES).count()


def test_insert_if_absent_keeps_existing_rows_and_is_null_safe(spark):
    existing_rows = [(1, "B"), (1, "B"), (None, "B")]
    batch_df = table(
        spark, schemas.ZONES, [(1, "A"), (None, "A"), (2, "B"), (2, None), (2, "A")]
    )
    merged_df = insert_if_absent(
        table(spark, schemas.ZONES, existing_rows), batch_df, ["store_id"]
    )
    assert_rows(merged_df, [*((*row, False) for row in existing_rows), (2, None, True)])
    assert (
        insert_if_absent(merged_df.drop("added"), batch_df, ["store_id"])
        .filter("added")
        .isEmpty()
    )


def test_find_new_rows_matches_int_and_bigint_keys(spark):
    int_df = table(spark, "store_id INT", [(1,), (2,)])
    bigint_df = table(spark, "store_id BIGINT", [(1,), (2**40,)])
    assert_rows(find_new_rows(int_df, bigint_df, ["store_id"]), [(2**40,)])
    assert_rows(find_new_rows(bigint_df, int_df, ["store_id"]), [(2,)])


@pytest.mark.parametrize(
    ("words", "is_sifted"), [(1000, True), (10, True), (3, False), (0, False)]
)
def test_existing_keys_are_prefiltered_only_if_filter_fits_broadcast(
    spark, words, is_sifted
):
    timestamps = [at("2023-01-20"), at("2023-01-21 23:59:59.999999"), None]

    def make_polls(store_ids, status):
        return [
            (store_id, status, timestamp)
            for store_id in store_ids
            for timestamp in timestamps
        ]

    existing_df = table(spark, schemas.POLLS, make_polls([None, *range(100)], "active"))
    batch_df = table(spark, schemas.POLLS, make_polls([None, *range(70, 130)], None))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(words * BYTES_PER_WORD)}
    ):
        new_df = find_new_rows(existing_df, batch_df, schemas.POLL_KEY)
        assert ("Broadcast" in get_physical_plan(new_df)) == is_sifted
        assert_rows(new_df, make_polls(range(100, 130), None))


@pytest.mark.parametrize("stopped_table", ["/store_timezone/", "/ledger/"])
def test_resumed_load_matches_uninterrupted_load(spark, tmp_path, stopped_table):
    inbox = tmp_path / "in box"
    warehouse_path = f"{tmp_path}/tables"
    write_delivery(inbox, "store_timezone", 9, "id,zone\r\n1,Z\r\n\r\n2,B\r\n2,A")
    write_delivery(inbox, "store_timezone", 10, "3,header\n1,A\n4,A\n")
    write_delivery(inbox, "store_timezone", 11, "id,zone\n5,A\n\nfive,A\n")
    write_delivery(inbox, "menu_hours", 12, "only a header\n")
    with stop_at_write(1, stopped_table), pytest.raises(Stop):
        load_inbox(spark, str(inbox), warehouse_path)

    expected_ledger = [
        (9, "store_timezone", "loaded", 3, 0, 2),
        (10, "store_timezone", "loaded", 2, 0, 1),
        (11, "store_timezone", "rejected", 2, 1, 0),
        (12, "menu_hours", "loaded", 0, 0, 0),
    ]
    for _ in range(2):
        assert_rows(load_inbox(spark, str(inbox), warehouse_path), expected_ledger)
    warehouse = Warehouse(spark, warehouse_path)
    assert_rows(warehouse.read().zones, [(1, "Z"), (2, "A"), (4, "A")])
    assert_rows(
        warehouse.quarantine.read(),
        [(11, 4, "store_timezone", "five,A", "bad_store_id")],
    )


def test_line_numbers_continue_across_part_files_and_splits(spark, tmp_path):
    lines = [
        (7, n, "store_timezone", f"{n},UTC" if n % 7 else f"bad {n}")
        for n in range(1, 200)
    ]
    archive_df = table(spark, schemas.CSV_LINES, lines)
    unpack_deliveries(archive_df, f"{tmp_path}/inbox", lines_per_part=70)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        load_inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/tables")
    quarantine_df = Warehouse(spark, f"{tmp_path}/tables").quarantine.read()
    assert_rows(
        quarantine_df.drop("reason"), [line for line in lines if line[1] % 7 == 0]
    )


def test_reloading_same_file_adds_no_rows(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("id,zone\n1,UTC\n2,UTC\n")
    for file_id, rows_added in ((-1, 2), (-2, 0)):
        ledger_df = load_tables(
            spark, {"store_timezone": str(path)}, f"{tmp_path}/tables"
        )
        assert_rows(
            ledger_df, [(file_id, "store_timezone", "loaded", 2, 0, rows_added)]
        )
    with pytest.raises(ValueError, match="one or more of"):
        load_tables(spark, {"zones": str(path)}, f"{tmp_path}/tables")


def test_warehouse_compaction_preserves_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    polls = warehouse.tables["store_status"]
    for file_id in (1, 2):
        polls.append(
            table(
                spark, polls.schema, [(*row, file_id) for row in worked_example.POLLS]
            )
        )
    for _ in range(2):
        assert warehouse.compact() == [polls.folder(1), polls.folder(2)]
    assert_rows(warehouse.read().polls, 2 * worked_example.POLLS)


@pytest.mark.parametrize(
    ("text", "rows"), [("id,zone\n1,UTC\n  \n", None), ("\n1,UTC\n\n", 1)]
)
def test_load_tables_and_scan_csv_handle_blank_lines_consistently(
    spark, tmp_path, text, rows
):
    path = tmp_path / "zones.csv"
    path.write_text(text)
    ledger_entry = load_tables(
        spark, {"store_timezone": str(path)}, f"{tmp_path}/tables"
    ).first()
    if rows:
        assert (
            ledger_entry.rows_added
            == scan_csv(spark, str(path), schemas.ZONES).count()
            == rows
        )
    else:
        assert ledger_entry.outcome == "rejected"
        with pytest.raises(Exception, match="field_count"):
            scan_csv(spark, str(path), schemas.ZONES).count()


def test_version_number_is_assigned_only_after_write_completes(spark, tmp_path):
    def write(temp_dir):
        folders.touch(spark, f"{temp_dir}/part")

    root = str(tmp_path)
    assert folders.publish_version(spark, root, write) == f"{root}/00000001"
    with stop_at_write(2), pytest.raises(Stop):
        folders.publish_version(
            spark, root, lambda temp_dir: [write(f"{temp_dir}/{n}") for n in "ab"]
        )
    assert folders.publish_version(spark, root, write) == f"{root}/00000002"
    assert sorted(path.name for path in tmp_path.glob("[!_]*")) == [
        "00000001",
        "00000002",
    ]


class TestVersionedTable:
    @pytest.fixture
    def zones(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), schemas.ZONES, keys=["store_id"])

    @pytest.fixture
    def rows(self, spark):
        return lambda *rows: table(spark, schemas.ZONES, rows)

    def test_replace_accepts_snapshot_derived_from_same_table(self, zones, rows):
        assert_rows(zones.read(), [])
        zones.seed(rows((1, "A"), (2, "B")))
        zones.seed(rows((3, "ignored")))
        zones.replace(zones.read().filter("store_id > 1"))
        assert_rows(zones.read(), [(2, "B")])

    def test_upsert_is_atomic_and_idempotent_per_tag(self, zones, rows):
        zones.replace(rows((1, "A")))
        with stop_at_write(1), pytest.raises(Stop):
            zones.upsert(rows((1, "lost"), (2, "lost")), "batch-0")
        assert_rows(zones.read(), [(1, "A")])
        zones.upsert(rows((1, "B")), "batch-0")
        assert collect_tuples(
            zones.read_version(zones.upsert(rows((1, "C")), "batch-0"))
        ) == [(1, "B")]
        assert_rows(zones.read(), [(1, "B")])

    def test_upserts_are_compacted(self, zones, rows, monkeypatch):
        monkeypatch.setattr(versioned, "MAX_WRITES_PER_PART", 2)
        for n in range(4):
            zones.upsert(rows((n, "new"), (9, str(n))))
        assert [version.number for version in zones.versions()] == [4, 5]
        assert zones.obsolete_folders() == [
            f"{zones.path}/version={n}" for n in (1, 2, 3)
        ]
        assert_rows(zones.read(), [*((n, "new") for n in range(4)), (9, "3")])
