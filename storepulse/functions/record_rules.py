"""Validation rules for the id, email and GPA of a student record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.common import is_finite

MAX_GPA = 4.0
ID_DIGITS = 24

# Patterns are anchored with \z because $ would accept a trailing newline.
RECORD_ID_PATTERN = rf"\A[0-9a-fA-F]{{{ID_DIGITS}}}\z"
EMAIL_PATTERN = r"\A[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_record_id(text: Column) -> Column:
    """Check whether ``text`` is exactly 24 hex digits (case-insensitive)."""
    return text.rlike(RECORD_ID_PATTERN)


def normalize_id(text: Column) -> Column:
    """Lowercase a record id to match the stored format, returning null for invalid input."""
    return F.when(is_record_id(text), F.translate(text, "ABCDEF", "abcdef"))


def derive_id(*cols: Column) -> Column:
    """Hash ``cols`` into a deterministic id that is stable across reruns and task retries."""
    aliased_cols = (col.alias(f"part{i}") for i, col in enumerate(cols))
    return F.substring(F.sha2(F.to_json(F.struct(*aliased_cols)), 256), 1, ID_DIGITS)


def is_email(text: Column) -> Column:
    """Check whether ``text`` has a single local part, a dotted domain and no whitespace."""
    return text.rlike(EMAIL_PATTERN)


def parse_gpa(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null (e.g. for NaN or ``3,5``)."""
    gpa = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(gpa), gpa)
