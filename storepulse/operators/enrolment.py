"""Student table analytics: GPA statistics per course and duplicate enrolment detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.common import is_finite
from storepulse.functions.record_rules import MAX_GPA
from storepulse.operators.components import linked_groups
from storepulse.operators.medians import compute_exact_medians


def summarize_course_gpa(students: DataFrame) -> DataFrame:
    """Return each course's record count, count above ``MAX_GPA``, and exact mean and median GPA."""
    gpa = F.col("gpa")
    grades = students.select(
        "student_id", "course", F.when(is_finite(gpa), gpa).alias("gpa")
    )
    medians = compute_exact_medians(grades, ["course"], "gpa").withColumnRenamed(
        "median", "median_gpa"
    )
    course_stats = grades.groupBy("course").agg(
        F.count("*").alias("student_count"),
        F.count_if(gpa > MAX_GPA).alias("above_limit"),
        F.avg(gpa).alias("mean_gpa"),
    )
    return course_stats.join(medians, "course", "left")


def find_duplicate_student_groups(students: DataFrame) -> DataFrame:
    """Group records that match, directly or transitively, on email or on both name and course.

    Matching ignores case and leading or trailing spaces. Empty strings never match.
    """

    def build_match_key(*col_names: str) -> Column:
        normalized = F.array(*(F.lower(F.trim(col_name)) for col_name in col_names))
        return F.when(~F.array_contains(normalized, ""), F.to_json(normalized))

    match_keys = F.array_compact(
        F.array(build_match_key("email"), build_match_key("name", "course"))
    )
    node_links = students.select(
        F.col("student_id").alias("node"), F.explode(match_keys).alias("link")
    )
    groups = linked_groups(node_links).withColumnRenamed("node", "student_id")
    return students.join(groups, "student_id", "left").select(
        "student_id",
        F.coalesce("group_id", "student_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
