"""Incremental updates to the student table from a stream of requests."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans.student_service import StudentRecords
from storepulse.streaming.job import StreamJob


class StudentTable(StreamJob):
    """Applies a stream of requests in ``seq`` order, updating only the records they reference."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.records = StudentRecords(spark, output)
        self.invalid = self.records.invalid

    def seed(self, students: DataFrame) -> None:
        """Initialize a new table from existing student records."""
        self.records.seed(students)

    def handle(self, batch_df: DataFrame, tag: str) -> None:
        self.records.change(self.records.named_by(batch_df), batch_df, tag)

    def read(self) -> DataFrame:
        return self.records.read()
