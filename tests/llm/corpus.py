"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENTS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row doc key size origin copies turn words lines line shingle position fingerprint statistics "
    "score spans start shard removed best label weight target vector rank _salt"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "aeioubdgklmnprst") -> str:
    """Generate seeded random words with occasional punctuation."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and long text, and duplicate rows and IDs."""
    return [
        (901, None, "en", "web"),
        (902, "", "en", "web"),
        (903, " \t\r\n\x0b\x0c", None, None),
        (904, "x", "en", None),
        (905, generate_text(905, 60_000), "en", "books"),
        (
            906,
            "İstanbul ΟΔΟΣ Straße e\u0301 日本語 \U0001f600 a\xa0b \x00 \x1c",
            None,
            "web",
        ),
        (907, generate_text(907, 90), "en", "web"),
        (907, generate_text(907, 90), "en", "web"),
        (908, generate_text(1, 30), "en", "web"),
        (908, generate_text(2, 30), "en", "books"),
        (None, generate_text(909, 40), "en", "web"),
        (-(2**63), generate_text(910, 40), "en", ""),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from null-padded ``rows`` and add conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(table(spark, DOCUMENTS, padded).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which Spark can neither hash nor compare."""
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()
