"""Comparing a query's rows with those of its SQL form."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse import queries

# Queries with columns that SQL cannot state. They have tests of their own.
PARTIAL_SQL_QUERIES = ("compact_poll_table",)


def get_reference_sql() -> dict[str, str]:
    """The DuckDB SQL of every query that has one, by query name."""
    forms = {}
    for area in queries.AREAS:
        module = f"{queries.__name__}.{area}_sql"
        if find_spec(module):
            constants = vars(import_module(module))
            stated = (
                name
                for name in queries.catalog(area)
                if name not in PARTIAL_SQL_QUERIES
            )
            forms |= {name: constants[name.upper()] for name in stated}
    return forms


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the input tables of ``data_dir`` as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_equals_sql(
    result: DataFrame, data_dir: str, sql: str, may_be_empty: bool = False
) -> None:
    """The same columns, types and rows, in any order; doubles may differ in their last digits."""
    with connect(data_dir) as connection:
        expected = _normalize_for_comparison(connection.sql(sql).to_arrow_table())
    assert expected.num_rows or may_be_empty, "There are no rows to compare"
    actual = _normalize_for_comparison(result.toArrow())
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        ours, theirs = actual[name], expected[name]
        if pa.types.is_floating(ours.type):
            assert ours.is_null().equals(
                theirs.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                ours.to_numpy(), theirs.to_numpy(), 1e-9, 2e-9, err_msg=name
            )
        elif not ours.equals(theirs):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            got, wanted = next((a, b) for a, b in pairs if a[name] != b[name])
            raise AssertionError(f"{got}\nis not\n{wanted}")


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """``table`` sorted, with nullable columns and timestamps without a zone."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    exact_first = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in exact_first]
    )
