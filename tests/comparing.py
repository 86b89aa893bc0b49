"""Compare a query's result against its SQL definition executed in DuckDB."""

from collections.abc import Collection
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from periapsis.queries.definitions import (
    ESTIMATED_COLUMNS,
    SQL_OMITTED_COLUMNS,
    load_sql_definitions,
)
from periapsis.queries.registry import QUERIES
from periapsis.sources.inputs import SCHEMAS

DEFINITIONS = load_sql_definitions(exact_only=False)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(
    spark: SparkSession, query_name: str, data_dir: Path | str
) -> None:
    actual_df = QUERIES[query_name](spark, str(data_dir)).drop(
        *SQL_OMITTED_COLUMNS.get(query_name, ())
    )
    assert_same_rows(
        actual_df,
        run_sql(DEFINITIONS[query_name], data_dir),
        ESTIMATED_COLUMNS.get(query_name, ()),
    )


def assert_same_rows(
    actual_df: DataFrame, expected: pa.Table, estimated_columns: Collection[str] = ()
) -> None:
    """Assert that columns, types and rows match, ignoring row order. `estimated_columns` may differ by 5% or by 2."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    inexact_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ] + list(estimated_columns)
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=inexact_columns.__contains__)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        for name, value in expected_row.items():
            if name in estimated_columns:
                assert abs(actual_row[name] - value) <= max(2, 0.05 * value), (
                    name,
                    actual_row,
                    expected_row,
                )
            elif isinstance(value, float) and actual_row[name] is not None:
                assert isclose(actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9), (
                    name,
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
