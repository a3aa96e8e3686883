"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.students`."""

from storepulse.queries import shared_sql as sql

_EMAIL_PATTERN = r"[^@\s\v]+@[^@\s\v.]+(\.[^@\s\v.]+)+"
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_FIELDS = ("name", "email", "course", "gpa")


def _validation_cte(
    requests_table: str = "student_requests", batch_id: str = ""
) -> str:
    """Build the ``checked`` CTE: requests with ``errors``, ``record_id`` and a numeric ``gpa``."""
    id_parts = ", ".join(
        f"""',"part{index}":' || to_json({column})::VARCHAR"""
        for index, column in enumerate(("seq", "name", "email", "course"), start=1)
    )
    return f"""parsed AS (
        SELECT *, operation = 'create' AS creates,
               CASE WHEN regexp_full_match(student_id, '[0-9a-fA-F]{{24}}')
                    THEN lower(student_id) END AS given_id,
               CASE WHEN regexp_full_match(gpa, '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(gpa AS DOUBLE))
                    THEN TRY_CAST(gpa AS DOUBLE) END AS grade,
               sha256(concat('{{"part0":"{batch_id}"', {id_parts}, '}}'))[:24] AS fresh_id
        FROM {requests_table}),
    checked AS (
        SELECT seq, operation, student_id, given_id, name, email, course, grade AS gpa,
               creates AND student_id IS NULL AS id_is_generated,
               CASE WHEN id_is_generated THEN fresh_id WHEN creates THEN given_id
                    ELSE student_id END AS record_id,
               CASE WHEN operation NOT IN ('create', 'patch') THEN '' ELSE concat_ws(',',
                   CASE WHEN creates AND student_id IS NOT NULL AND given_id IS NULL
                        THEN 'student_id' END,
                   CASE WHEN creates AND name IS NULL THEN 'name' END,
                   CASE WHEN creates AND email IS NULL OR NOT regexp_full_match(email, '{_EMAIL_PATTERN}')
                        THEN 'email' END,
                   CASE WHEN creates AND course IS NULL THEN 'course' END,
                   CASE WHEN grade IS NULL AND (creates OR parsed.gpa IS NOT NULL)
                        OR creates AND grade > 4 THEN 'gpa' END) END AS errors
        FROM parsed)"""


def _validation_query(operations: str) -> str:
    return f"""WITH {_validation_cte()}
    SELECT seq, operation, errors = '' AS is_valid, errors FROM checked
    WHERE operation IN ({operations})"""


VALIDATE_IDS = f"""WITH {_validation_cte()}
SELECT seq, student_id, given_id, given_id IS NOT NULL AS is_valid_id FROM checked"""

ASSIGN_IDS = f"WITH {_validation_cte()} SELECT seq, operation, record_id, id_is_generated FROM checked"

VALIDATE_RECORDS = _validation_query("'create'")
VALIDATE_PATCHES = _validation_query("'patch'")
VALIDATE_STUDENT_REQUESTS = _validation_query("'create', 'patch'")

_CREATE_OUTCOMES = """
created AS (
    SELECT seq, given_id, record_id AS student_id, name, email, course, gpa FROM checked
    WHERE operation = 'create' AND errors = ''
        AND record_id NOT IN (SELECT student_id FROM students)
    QUALIFY seq = min(seq) OVER (PARTITION BY record_id))
SELECT seq, CASE WHEN errors <> '' THEN 'invalid' WHEN c.student_id IS NULL THEN 'duplicate_id'
                 ELSE 'created' END AS outcome, c.* EXCLUDE (seq)
FROM checked LEFT JOIN created c USING (seq) WHERE operation = 'create'"""

CREATE_STUDENTS = f"WITH {_validation_cte()}, {_CREATE_OUTCOMES}"

INSERT_RECORDS = f"""
FROM students UNION ALL
SELECT student_id, name, email, course, gpa FROM ({CREATE_STUDENTS}) WHERE outcome = 'created'"""


def _json_string_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END"
    )


def _json_id_field(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') <> 'NULL'
        THEN coalesce({_json_string_field(name)}, '') END"""


IMPORT_STUDENT_BODIES = f"""
SELECT seq AS body_id, * EXCLUDE (seq) FROM (
    WITH bodies AS (
        SELECT body_id AS seq, 'create' AS operation,
               coalesce({_json_id_field("_id")}, {_json_id_field("id")}) AS student_id,
               {_json_string_field("name")} AS name, {_json_string_field("email")} AS email,
               {_json_string_field("course")} AS course, doc ->> '$.gpa' AS gpa
        FROM (SELECT body_id, CASE WHEN json_valid(body) THEN body END AS doc FROM student_bodies)),
    {_validation_cte("bodies", "import")}, {_CREATE_OUTCOMES})"""

LIST_STUDENTS = "SELECT * FROM students ORDER BY student_id LIMIT 1000"

LOOKUP_STUDENTS = """
SELECT seq, student_id, if(s.name IS NULL, 'not_found', 'found') AS outcome,
       s.* EXCLUDE (student_id)
FROM student_requests LEFT JOIN students s USING (student_id) WHERE operation = 'get'"""

_LAST_VALUES = ", ".join(f"arg_max({field}, seq) AS {field}" for field in _FIELDS)
_PATCHED_FIELDS = ", ".join(
    f"if(s.{field} IS NULL, NULL, coalesce(p.{field}, s.{field})) AS {field}"
    for field in _FIELDS
)
_PATCH_DIFFERS = " OR ".join(f"p.{field} <> s.{field}" for field in _FIELDS)

PATCH_STUDENTS = f"""WITH {_validation_cte()},
patches AS (
    SELECT student_id, {_LAST_VALUES} FROM checked
    WHERE operation = 'patch' AND errors = '' AND student_id IS NOT NULL GROUP BY 1)
SELECT student_id, CASE WHEN s.student_id IS NULL THEN 'not_found'
                        WHEN p.student_id IS NULL THEN 'untouched'
                        WHEN {_PATCH_DIFFERS} THEN 'modified' ELSE 'unchanged' END AS outcome,
       {_PATCHED_FIELDS}
FROM students s FULL JOIN patches p USING (student_id)"""

PATCH_RECORDS = (
    f"SELECT * EXCLUDE (outcome) FROM ({PATCH_STUDENTS}) WHERE outcome <> 'not_found'"
)

DELETE_STUDENTS = """
SELECT seq, student_id,
       if(seq = min(seq) OVER (PARTITION BY student_id)
          AND student_id IN (SELECT student_id FROM students), 'deleted', 'not_found') AS outcome
FROM student_requests WHERE operation = 'delete'"""

DELETE_RECORDS = """
SELECT * FROM students
ANTI JOIN (SELECT student_id FROM student_requests WHERE operation = 'delete') USING (student_id)"""

_FORWARD_FILLED_FIELDS = ", ".join(
    f"last_value({field} IGNORE NULLS) OVER life AS {field}" for field in _FIELDS
)
_ANY_FIELD_CHANGED = " OR ".join(
    f"{field} IS DISTINCT FROM lag({field}) OVER life" for field in _FIELDS
)
_LIFECYCLE_WINDOW = (
    "WINDOW life AS (PARTITION BY record_id, deletes ORDER BY seq NULLS FIRST)"
)

# Deletes split each record ID's requests into lifecycles. A lifecycle starts at its first
# create and ends at its delete.
_LIFECYCLE_CTES = f"""{_validation_cte()},
log AS (
    SELECT *, {sql.count("operation = 'delete'")} OVER (
        PARTITION BY record_id ORDER BY seq NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS deletes
    FROM (
        SELECT * FROM checked WHERE errors = '' UNION ALL BY NAME
        SELECT *, student_id AS record_id, 'create' AS operation, false AS id_is_generated
        FROM students)),
alive AS (
    SELECT *, {sql.count("operation = 'create'")} OVER life AS creates FROM log {_LIFECYCLE_WINDOW}
    QUALIFY creates > 0 AND (operation <> 'create' OR creates = 1)),
states AS (
    SELECT record_id, deletes, seq, operation, first_value(seq) OVER life AS created_seq,
           first_value(id_is_generated) OVER life AS is_generated, {_FORWARD_FILLED_FIELDS}
    FROM alive WHERE operation IN ('create', 'patch', 'delete') {_LIFECYCLE_WINDOW}),
changes AS (SELECT * FROM states {_LIFECYCLE_WINDOW} QUALIFY operation = 'delete' OR {_ANY_FIELD_CHANGED}),
versions AS (
    SELECT *, lead(seq) OVER life AS to_seq FROM changes {_LIFECYCLE_WINDOW} QUALIFY operation <> 'delete')"""

REPLAY_STUDENT_REQUESTS = f"""WITH {_LIFECYCLE_CTES}
SELECT if(is_generated, NULL, record_id) AS student_id, created_seq,
       if(is_generated, record_id, NULL) AS generated_id, name, email, course, gpa
FROM versions WHERE to_seq IS NULL"""

STUDENT_VERSION_HISTORY = f"""WITH {_LIFECYCLE_CTES}
SELECT if(is_generated, NULL, record_id) AS student_id, seq AS from_seq, to_seq,
       name, email, course, gpa
FROM versions"""

COURSE_TRANSFERS = f"""WITH {_LIFECYCLE_CTES}
SELECT a.course AS from_course, b.course AS to_course, count(*) AS transfers,
       count(DISTINCT a.record_id) AS students
FROM versions a JOIN versions b ON a.to_seq = b.seq WHERE a.course <> b.course GROUP BY ALL"""

STUDENT_REQUEST_OUTCOMES = f"""WITH {_LIFECYCLE_CTES}
SELECT seq, r.operation, CASE
    WHEN r.errors <> '' THEN 'invalid'
    WHEN r.operation = 'create' THEN if(a.seq IS NULL, 'duplicate_id', 'created')
    WHEN a.seq IS NULL THEN 'not_found'
    WHEN r.operation = 'get' THEN 'found'
    WHEN r.operation = 'delete' THEN 'deleted'
    WHEN c.seq IS NULL THEN 'unchanged' ELSE 'modified' END AS outcome
FROM checked r LEFT JOIN alive a USING (seq) LEFT JOIN changes c USING (seq)
WHERE r.operation IN ('create', 'get', 'patch', 'delete')"""

EXPORT_STUDENT_PAGES = """
SELECT student_id, rank // 1000 + 1 AS page, (rank % 1000 + 1)::INT AS page_row,
       name, email, course, gpa
FROM (SELECT *, row_number() OVER (ORDER BY student_id) - 1 AS rank FROM students)"""

COURSE_GPA_SUMMARY = f"""
SELECT course, count(*) AS student_count, {sql.count("grade > 4")} AS above_limit,
       avg(grade) AS mean_gpa, median(grade) AS median_gpa
FROM (SELECT course, CASE WHEN isfinite(gpa) THEN gpa END AS grade FROM students) GROUP BY 1"""

STUDENT_DUPLICATE_GROUPS = f"""WITH RECURSIVE
tidy AS (
    SELECT student_id, lower(trim(name, ' ')) AS name, lower(trim(email, ' ')) AS email,
           lower(trim(course, ' ')) AS course
    FROM students),
holdings AS (
    SELECT student_id AS node, [email] AS link FROM tidy WHERE email <> ''
    UNION ALL SELECT student_id, [name, course] FROM tidy WHERE name <> '' AND course <> ''),
{sql.CONNECTED_COMPONENTS_CTES}
SELECT student_id, coalesce(group_id, student_id) AS group_id, coalesce(group_size, 1) AS group_size
FROM students LEFT JOIN linked_groups ON node = student_id"""

_SELECTED_FIELDS = ", ".join(f"s.{field}" for field in _FIELDS)

ANSWER_STUDENT_REQUESTS = f"""WITH {_LIFECYCLE_CTES},
outcomes AS (
    SELECT c.seq, c.operation, a.record_id,
           CASE WHEN c.errors <> '' THEN 'invalid'
                WHEN c.operation = 'list' OR a.seq IS NOT NULL THEN 'ok'
                WHEN c.operation = 'create' THEN 'duplicate_id' ELSE 'not_found' END AS outcome
    FROM checked c LEFT JOIN alive a ON a.seq = c.seq
    WHERE c.operation IN ('create', 'get', 'patch', 'delete', 'list'))
SELECT o.seq, o.operation, outcome, if(is_generated, NULL, s.record_id) AS student_id,
       if(is_generated, s.record_id, NULL) AS generated_id, {_SELECTED_FIELDS},
       CASE WHEN o.operation = 'list' THEN least(1000, (SELECT count(*) FROM students) + sum(
           if(outcome = 'ok', (o.operation = 'create')::INT - (o.operation = 'delete')::INT, 0)
       ) OVER (ORDER BY o.seq))::BIGINT END AS listed
FROM outcomes o LEFT JOIN versions s
  ON s.record_id = o.record_id AND o.operation IN ('create', 'get', 'patch')
 AND coalesce(s.seq <= o.seq, true) AND coalesce(o.seq < s.to_seq, true)"""
