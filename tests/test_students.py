"""Tests for student record operations, compared with a sequential reference implementation."""

import json
import re
from random import Random

import pytest

from storepulse import schemas
from storepulse.operators import records, request_log, validation
from storepulse.plans import students as jobs
from tests.building import assert_rows, table, collect_tuples
from tests.stopping import Stop, stop_at_write

# All names and email addresses are synthetic.
IDS = [f"{n:024x}" for n in range(10, 16)]
STORED = [
    (student_id, "Ada", "ada@campus.example", "Kites", 3.0) for student_id in IDS[:3]
]
VALID_FIELDS = {
    "student_id": None,
    "name": "Bo",
    "email": "bo@campus.example",
    "course": "",
    "gpa": "3",
}


def make_requests(spark, operation, changes):
    rows = [
        (n, None, operation, *(VALID_FIELDS | change).values())
        for n, change in enumerate(changes)
    ]
    return table(spark, schemas.STUDENT_REQUESTS, rows)


def generate_request_log(seed):
    rng = Random(seed)
    for seq in sorted(rng.sample(range(10**15), 400)):
        operation = rng.choice(["create", "patch", "patch", "patch", "get", "delete"])
        choices = (
            ["Ada", ""],
            ["ada@campus.example"] * 8 + ["ada"],
            ["Kites"],
            ["3", "3.0", "5"],
        )
        nulls = [None] * 3 if operation == "patch" else []
        student_id = rng.choice([*IDS, IDS[0], IDS[0], IDS[1].upper()])
        yield seq, None, operation, student_id, *(
            rng.choice(values + nulls) for values in choices
        )


def apply_requests_sequentially(log):
    """Return each request's outcome and all record versions as (id, from_seq, to_seq, *fields)."""
    current = {
        student_id: [student_id, None, None, *fields] for student_id, *fields in STORED
    }
    outcomes, versions = [], list(current.values())
    for seq, _, operation, student_id, name, email, course, gpa in log:
        values = [name, email, course, gpa and float(gpa)]
        student_id = student_id.lower() if operation == "create" else student_id
        record = current.get(student_id)
        has_invalid_email = operation in ("create", "patch") and email == "ada"
        if has_invalid_email or (operation, gpa) == ("create", "5"):
            outcome = "invalid"
        elif operation == "create":
            outcome = "duplicate_id" if record else "created"
        elif not record:
            outcome = "not_found"
        elif operation == "patch":
            values = [
                old if new is None else new
                for old, new in zip(record[3:], values, strict=True)
            ]
            outcome = "unchanged" if values == record[3:] else "modified"
        else:
            outcome = "found" if operation == "get" else "deleted"
        if outcome in ("modified", "deleted"):
            current.pop(student_id)[2] = seq
        if outcome in ("modified", "created"):
            current[student_id] = [student_id, seq, None, *values]
            versions.append(current[student_id])
        outcomes.append((seq, operation, outcome))
    return outcomes, [tuple(version) for version in versions]


@pytest.fixture(scope="module")
def stored(spark):
    return table(spark, schemas.STUDENTS, STORED)


def test_log_replay_matches_sequential_reference(spark, stored):
    log = list(generate_request_log(seed=1))
    outcomes, versions = apply_requests_sequentially(log)
    assert len({outcome for _, _, outcome in outcomes}) == 8

    requests_df = table(spark, schemas.STUDENT_REQUESTS, log)
    assert_rows(request_log.request_outcomes(stored, requests_df), outcomes)
    assert_rows(
        request_log.version_history(stored, requests_df).drop("id_is_generated"),
        versions,
    )
    final_df = request_log.replay_requests(stored, requests_df).select(
        *schemas.STUDENTS.names
    )
    assert_rows(final_df, [(v[0], *v[3:]) for v in versions if v[2] is None])


@pytest.mark.parametrize(
    ("operation", "change"),
    [
        ("create", records.insert_records),
        ("patch", records.patch_records),
        ("delete", records.delete_records),
    ],
)
def test_batch_operation_matches_sequential_reference(spark, stored, operation, change):
    log = [
        request for request in generate_request_log(seed=2) if request[2] == operation
    ]
    outcomes, versions = apply_requests_sequentially(log)
    result = change(stored, table(spark, schemas.STUDENT_REQUESTS, log))
    assert_rows(result.table, [(v[0], *v[3:]) for v in versions if v[2] is None])
    if operation != "patch":
        assert_rows(
            result.outcomes.select("seq", "outcome"), [(o[0], o[2]) for o in outcomes]
        )


def test_validation_reports_all_invalid_fields(spark):
    # Each case is (field overrides, expected create errors, expected patch errors).
    cases = [
        ({"student_id": IDS[0].upper(), "gpa": " -1 "}, "", ""),
        ({"gpa": "40e-1"}, "", ""),
        ({"gpa": "4.01"}, "gpa", ""),
        ({"student_id": IDS[0][1:], "gpa": "NaN"}, "student_id,gpa", "gpa"),
        ({"student_id": IDS[0] + "\n", "gpa": "3f"}, "student_id,gpa", "gpa"),
        ({"student_id": "g" * 24, "email": "bo@campus"}, "student_id,email", "email"),
        ({"email": "bo@campus.example\n", "gpa": "-1e999"}, "email,gpa", "email,gpa"),
        ({"email": "bo@campus" + ".example" * 20_000}, "", ""),
        (dict.fromkeys(VALID_FIELDS), "name,email,course,gpa", ""),
    ]
    for errors_index, operation in enumerate(["create", "patch"], start=1):
        validated_df = validation.validate_requests(
            make_requests(spark, operation, [c[0] for c in cases])
        )
        assert_rows(
            validated_df.select("seq", "errors"),
            enumerate(case[errors_index] for case in cases),
        )


def test_generated_ids_are_unique_and_deterministic(spark, stored):
    creates_df = make_requests(spark, "create", [{}] * 50)

    def get_generated_ids(requests_df, batch_id):
        outcomes_df = records.insert_records(stored, requests_df, batch_id).outcomes
        return dict(collect_tuples(outcomes_df.select("seq", "student_id")))

    first_run_ids = get_generated_ids(creates_df, "monday")
    assert first_run_ids == get_generated_ids(creates_df.repartition(5), "monday")
    assert (
        len(
            {
                *first_run_ids.values(),
                *get_generated_ids(creates_df, "tuesday").values(),
            }
        )
        == 100
    )
    assert all(
        re.fullmatch("[0-9a-f]{24}", student_id)
        for student_id in first_run_ids.values()
    )


def test_request_body_must_be_single_json_object_with_valid_field_types(spark, stored):
    valid_body = json.dumps(VALID_FIELDS)
    # Most of these bodies are intentionally malformed.
    expected_outcomes = {
        f" {valid_body}\n": "created",
        json.dumps(
            VALID_FIELDS | {"_id": None, "id": IDS[4].upper(), "gpa": 4, "x": {}}
        ): "created",
        json.dumps(VALID_FIELDS | {"_id": IDS[4], "id": "ignored"}): "duplicate_id",
        **dict.fromkeys(
            [
                valid_body[:-1],
                f"[{valid_body}]",
                f"{valid_body},{valid_body}",
                f"{valid_body}]",
                None,
            ],
            "invalid",
        ),
        valid_body.replace('"', "'"): "invalid",
        valid_body + ",{}] and more": "invalid",
        json.dumps(VALID_FIELDS | {"name": 7}): "invalid",
        json.dumps(VALID_FIELDS | {"gpa": True}): "invalid",
        json.dumps(VALID_FIELDS | {"id": int("1" * 24)}): "invalid",
        json.dumps(VALID_FIELDS | {"note": float("nan")}): "invalid",
    }
    bodies_df = table(spark, schemas.STUDENT_BODIES, enumerate(expected_outcomes))
    outcomes_df = records.insert_records(
        stored, validation.parse_request_bodies(bodies_df)
    ).outcomes
    assert_rows(
        outcomes_df.select("seq", "outcome"), enumerate(expected_outcomes.values())
    )


def test_interrupted_job_preserves_previous_snapshot(spark, stored, tmp_path):
    output_dir = str(tmp_path)
    jobs.delete_students(
        stored, make_requests(spark, "delete", [{"student_id": IDS[0]}]), output_dir
    )
    patches_df = make_requests(spark, "patch", [{"student_id": IDS[1]}, {"gpa": "B+"}])
    with stop_at_write(1, "/students/"), pytest.raises(Stop):
        jobs.replay_requests(
            jobs.read_students(spark, output_dir), patches_df, output_dir
        )
    assert_rows(jobs.read_students(spark, output_dir), STORED[1:])

    jobs.replay_requests(jobs.read_students(spark, output_dir), patches_df, output_dir)
    patched_row = (IDS[1], "Bo", "bo@campus.example", "", 3.0)
    assert_rows(jobs.read_students(spark, output_dir), [patched_row, STORED[2]])


def test_export_fills_pages_and_preserves_special_characters(
    spark, tmp_path, as_if_large
):
    names = ["", " padded ", 'a "quote"\\', "two\nlines\u2028", "Ёлка 😀"]
    rows = [(f"{n:024x}", names[n % 5], "", "", n / 7) for n in range(53)]
    unsorted_df = table(spark, schemas.STUDENTS, Random(1).sample(rows, len(rows)))
    exported_df = jobs.export_pages(unsorted_df, f"{tmp_path}/pages", page_size=10)
    expected = [
        (row[0], n // 10 + 1, n % 10 + 1, *row[1:]) for n, row in enumerate(rows)
    ]
    assert_rows(exported_df, expected)
    assert "_id" in spark.read.json(f"{tmp_path}/pages/00000001").columns
