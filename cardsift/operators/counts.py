"""Value frequencies: counts, shares, frequent values and top values by cumulative coverage.

Functions that operate on codes rank or sum one row per code in a single window, which suits low-cardinality
columns such as categories and days. The others also scale to high-cardinality columns such as IDs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from cardsift.functions.payments import category_text
from cardsift.functions.ratios import compare_to_share, sum_counts
from cardsift.operators.history import add_row_numbers
from cardsift.operators.relational import aggregate_to_rows, to_long
from cardsift.schema import OTHER_CODE
from cardsift.sources.scratch import materialize


def lookup_literal(column: str, mapping: Mapping) -> Column:
    """Map `column` to a literal using `mapping`. Unmapped values become null."""
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items()), lit(None)
    )


def group_total(count_col: str, *group_cols: str) -> Column:
    """Sum `count_col` over each group, in a DataFrame with one row per group and code."""
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def group_share(count_col: str, *group_cols: str) -> Column:
    return try_divide(col(count_col), group_total(count_col, *group_cols))


def count_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n_rows"))


def roll_up_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the output of `count_rows` by fewer or coarser keys."""
    return counts_df.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"))


def count_rows_by_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame]:
    """Compute `count_rows` for several distinct grouping sets in one pass. The counts are materialized."""
    columns = sorted(set().union(*grouping_sets))
    grouped = df.groupingSets(grouping_sets, *columns)
    counts_df = materialize(
        grouped.agg(count("*").alias("n_rows"), F.grouping_id().alias("_set"))
    )

    def select_grouping_set(keys: tuple[str, ...]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return counts_df.filter(col("_set") == grouping_id).select(*keys, "n_rows")

    return {keys: select_grouping_set(keys) for keys in grouping_sets}


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value of each column, including null, with each non-null value's share of the non-null rows."""
    non_null_counts = (
        df.agg(*(count(name).alias(name) for name in columns)).first().asDict()
    )
    long_df = to_long(df, {name: col(name).cast("string") for name in columns})
    is_missing = col("value").isNull()
    return count_rows(long_df, "column_name", "value").select(
        "column_name",
        category_text("value").alias("value_text"),
        is_missing.alias("is_missing"),
        "n_rows",
        when(
            ~is_missing,
            try_divide("n_rows", lookup_literal("column_name", non_null_counts)),
        ).alias("share"),
    )


def with_row_weight(df: DataFrame, weight_col: str | None) -> DataFrame:
    """Set `n_rows` to the number of transactions each row represents: `weight_col` if given, otherwise 1."""
    return df.withColumn("n_rows", col(weight_col) if weight_col else lit(1))


def count_codes(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return `column_name`, `code` and `n_rows` for every non-null code, optionally weighted by `weight_col`."""
    codes_df = to_long(
        with_row_weight(df, weight_col), columns, ["n_rows"], value="code"
    ).filter(col("code").isNotNull())
    return roll_up_counts(codes_df, "column_name", "code")


def code_distribution(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute each code's count and share per `group_col` value, both excluding nulls and with nulls filled as -1."""
    codes_df = to_long(df, columns, keep=[group_col])
    counts_df = codes_df.groupBy(
        "column_name", group_col, coalesce("value", lit(OTHER_CODE)).alias("code")
    ).agg(count("value").alias("n_known"), count("*").alias("n_filled"))
    return counts_df.withColumns(
        {
            "share_known": group_share("n_known", "column_name", group_col),
            "share_filled": group_share("n_filled", "column_name", group_col),
        }
    )


def frequent_values(
    counts_df: DataFrame, column: str, threshold: Column | int
) -> DataFrame:
    """Filter `count_rows` output to the non-null values of `column` with a count strictly above `threshold`."""
    flagged_df = counts_df.withColumn("_is_frequent", col("n_rows") > threshold)
    return flagged_df.filter(col(column).isNotNull() & col("_is_frequent")).drop(
        "_is_frequent"
    )


def top_codes_by_coverage(
    df: DataFrame, coverage_limits: Mapping[str, float]
) -> DataFrame:
    """Return each column's most frequent codes whose cumulative share of non-null rows is at most its coverage limit.

    Ties go to the lowest code. The code that exceeds the limit is excluded, so a column's result can be empty.
    """
    return top_codes_from_counts(
        count_codes(df, list(coverage_limits)), coverage_limits
    )


def top_codes_from_counts(
    code_counts_df: DataFrame, coverage_limits: Mapping[str, float]
) -> DataFrame:
    """Compute `top_codes_by_coverage` from the output of `count_codes`."""
    rank_window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "code")
    ranked_df = code_counts_df.select(
        "column_name",
        "code",
        row_number().over(rank_window).cast("long").alias("place"),
        "n_rows",
        F.sum("n_rows").over(rank_window).alias("cumulative_rows"),
        group_total("n_rows", "column_name").alias("n_known"),
    )
    excess_by_column = {
        name: compare_to_share(col("cumulative_rows"), col("n_known"), limit)
        for name, limit in coverage_limits.items()
    }
    return ranked_df.filter(lookup_literal("column_name", excess_by_column) <= 0).drop(
        "n_known"
    )


def count_distinct_by_scope(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute exact non-null (`n_known`) and distinct (`n_distinct`) counts per column and named subset, in one shuffle."""
    flags = {f"_in_{scope}": condition for scope, condition in scopes.items()}
    long_df = to_long(df.withColumns(flags), columns, keep=list(flags)).filter(
        col("value").isNotNull()
    )
    value_counts_df = long_df.groupBy("column_name", "value").agg(
        *(count_if(flag).alias(flag) for flag in flags)
    )

    def build_count_exprs(scope: str, column: str) -> dict:
        n_rows = when(col("column_name") == column, col(f"_in_{scope}"))
        n_distinct = count_if(n_rows > 0)
        return {
            "scope": scope,
            "column_name": column,
            "n_known": sum_counts(n_rows),
            "n_distinct": n_distinct,
        }

    return aggregate_to_rows(
        value_counts_df,
        (build_count_exprs(scope, column) for scope in scopes for column in columns),
    )


def values_by_first_appearance(
    df: DataFrame, column: str, position_col: str
) -> DataFrame:
    """Return a column's distinct values, including null, with `n_rows` and a 1-based rank by first occurrence (`place`)."""
    first_seen_df = materialize(
        df.groupBy(column).agg(
            F.min(position_col).alias("_first_seen"), count("*").alias("n_rows")
        )
    )
    return add_row_numbers(first_seen_df, ["_first_seen"], "place").select(
        column, "place", "n_rows"
    )
