"""Generic DataFrame transformations shared across jobs, and hooks for user-defined functions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc_nulls_last, inline, lit, struct, when
from pyspark.sql.types import StructType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_string_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name, dtype in df.dtypes if dtype == "string"))


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda acc, name: acc | col(name).isNull(), columns, lit(False))


def split_by_null(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with no nulls in `columns` and rows with at least one."""
    return df.where(~any_null(columns)), df.where(any_null(columns))


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Overwrite columns on the rows where `condition` is true."""
    return df.withColumns(
        {
            name: when(condition, new_value).otherwise(col(name))
            for name, new_value in updates.items()
        }
    )


def to_long(
    df: DataFrame,
    values: Sequence[str] | Mapping[Any, Column],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and entry of `values`, so one scan and aggregation can cover many columns."""
    if not isinstance(values, Mapping):
        values = {column: col(column) for column in values}
    pairs = (
        struct(lit(label).alias(name), column.alias(value))
        for label, column in values.items()
    )
    return df.select(*keep, inline(array(*pairs)))


def aggregate_to_rows(
    df: DataFrame, records: Iterable[Mapping[str, Any]], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate records of named aggregates and literals in a single pass, returning one row per group and record.

    Without `by`, every record produces a row even if the input is empty.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("_records"))
        .select(*by, inline("_records"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Spark also applies the limit before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `version_cols`, treating null as the oldest version."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in version_cols])


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order`, with their 1-based rank in `place`."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def add_derived_columns(
    df: DataFrame, derive: Callable[[DataFrame], Mapping[str, Column]]
) -> DataFrame:
    """Add or replace the named columns returned by `derive(df)`. The expressions may call pandas UDFs."""
    derived_cols = dict(derive(df))
    if not derived_cols:
        raise ValueError("The function must yield at least one named column")
    return df.withColumns(derived_cols)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: (
        Callable[[pd.DataFrame], pd.DataFrame]
        | Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
    ),
    schema: StructType | str,
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each group as a pandas DataFrame sorted by `order`; it may return any number of `schema` rows.

    Each group is processed by one task. For very large groups, pass `pre_aggregate`, a Spark transformation
    that first reduces the input to what `func` needs. Alternatively, annotate `func` as taking and returning
    `Iterator[pd.DataFrame]` to stream each group in consecutive batches without loading all of it into memory.
    """
    sorted_df = (
        (pre_aggregate(df) if pre_aggregate else df)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )
    return sorted_df.groupBy(*keys).applyInPandas(func, schema)
