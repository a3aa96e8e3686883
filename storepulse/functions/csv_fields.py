"""Strict parsing of CSV records and typed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "NULL")

# An RFC 4180 field. Possessive quantifiers keep matching linear on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?: UTC)?\z"
)

# RFC 4180 escapes quotes by doubling them, whereas Spark defaults to a backslash.
CSV_DIALECT = {"escape": '"'}


def split_record(line: Column, schema: StructType) -> Column:
    """Parse ``line`` into a struct of strings, mapped to the columns of ``schema`` by position.

    Return null unless the line is a single RFC 4180 record with the expected field count. The
    check is needed because Spark's parser tolerates malformed quoting.
    """
    is_valid = line.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    string_schema = ", ".join(f"`{name}` STRING" for name in schema.names)
    return F.when(is_valid, F.from_csv(line, string_schema, CSV_DIALECT))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return F.concat(
            F.regexp_extract(text, TIMESTAMP_PATTERN, 1), F.lit("Z")
        ).try_cast(data_type)
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")
