"""Parse CSV lines into typed rows, with a rejection reason for each invalid line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse import schemas
from storepulse.frames import union_by_name
from storepulse.functions.common import evaluate_once
from storepulse.functions.csv_fields import NULL_TOKENS, split_record, parse_field


def parse_records(
    lines: DataFrame, schema: StructType, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse each ``line`` into the columns of ``schema``, mapping fields by position.

    Also adds a ``reason`` column: null for a valid line, ``field_count`` if the line is not a
    record with the expected number of fields, or ``bad_<column>`` for the first field that is
    neither a valid value nor one of the ``null_tokens``.
    """
    raw_fields = F.col("texts")
    parsed_cols = {}
    reason = F.when(raw_fields.isNull(), "field_count")
    for field in schema:
        raw_value = raw_fields[field.name]
        has_value = ~raw_value.isin(*null_tokens)
        parsed_cols[field.name] = F.when(
            has_value, parse_field(raw_value, field.dataType)
        )
        if field.dataType != schemas.STRING:
            error_code = f"bad_{field.name.removesuffix('_utc')}"
            reason = reason.when(F.isnull(field.name) & has_value, error_code)
    return (
        lines.withColumn("texts", evaluate_once(split_record(F.col("line"), schema)))
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .drop("texts")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered lines that would fail their ``target_table`` load, with a ``reason``.

    Headers and empty lines are ignored.
    """
    records = lines.filter("line_no <> 1 AND line <> ''")
    target = F.col("target_table")
    unknown_target_records = records.filter(~target.isin(*schemas.LOAD_KEYS))
    validation_results = union_by_name(
        unknown_target_records.withColumn("reason", F.lit("unknown_target")),
        *(
            parse_records(
                records.filter(target == table_name), schemas.TABLES[table_name]
            )
            for table_name in schemas.LOAD_KEYS
        ),
    )
    return validation_results.filter("reason IS NOT NULL").select(
        *schemas.CSV_LINES.names, "reason"
    )
