"""Column expressions shared by the document operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes, so malformed text can still reach Python."""
    return text_or_empty().cast("binary")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ID."""
    return F.struct(document_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def is_held_out() -> Column:
    """Flag the third of document IDs held out from model training. Null IDs are not held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
