"""Helpers for comparing Spark results with DuckDB or pandas reference results computed from the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cardsift.schema import EXPORT_TABLES, ROW_KEY, SPLITS, TABLE_SCHEMAS


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in non_float_indices]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, input_dir))


def read_input(input_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet")


def read_both_exports(input_dir: str) -> pd.DataFrame:
    """Read the labelled and unlabelled exports, indexed and sorted by `split` and `row_ord`."""
    exports = [
        read_input(input_dir, table_name).assign(split=split)
        for table_name, split in zip(EXPORT_TABLES, SPLITS)
    ]
    return index_by_row_key(pd.concat(exports))


def index_by_row_key(df: pd.DataFrame | DataFrame) -> pd.DataFrame:
    df = df if isinstance(df, pd.DataFrame) else to_pandas(df)
    return df.set_index(list(ROW_KEY), verify_integrity=True).sort_index()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the physical plan subtree rooted at each shuffle exchange."""
    lines = executed_plan(df).splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines] + [0]
    starts = [
        i for i, line in enumerate(lines) if line[depths[i] :].startswith("Exchange")
    ]
    ends = [
        next(
            end for end in range(start + 1, len(depths)) if depths[end] <= depths[start]
        )
        for start in starts
    ]
    return ["\n".join(lines[start:end]) for start, end in zip(starts, ends)]
