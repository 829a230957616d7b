"""Exact summary statistics for numeric columns: quantiles, descriptive statistics, histograms and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cardsift.operators.counts import count_rows, with_row_weight
from cardsift.operators.history import RunningAggregate, add_history_features
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import to_long
from cardsift.session import create_small_dataframe
from cardsift.sources.scratch import materialize, materialize_with_count

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the count (`n_rows`) and cumulative count (`_end`) of each distinct non-null value per key.

    Each row also includes its key's non-null count (`n_known`) and `mean`.
    """
    counts, n_values = materialize_with_count(
        count_rows(df.filter(col(column).isNotNull()), *keys, column)
    )
    value = col(column).cast("double")
    n_known = F.sum("n_rows")
    # Clamp to [min, max] so floating-point error cannot shift the mean of identical values.
    mean = least(
        greatest(F.sum(value * col("n_rows")) / n_known, F.min(value)), F.max(value)
    )
    totals = materialize(
        counts.groupBy(*keys).agg(n_known.alias("n_known"), mean.alias("mean"))
    )
    cumulative = add_history_features(
        counts,
        keys,
        [column],
        RunningAggregate({"_end": (F.sum, col("n_rows"))}),
        n_rows=n_values,
    )
    return join_lookup(
        cumulative, totals, keys, "inner", null_safe=True, keys_from=counts
    )


def _quantile_aggregates(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build quantile aggregate expressions over the output of `_cumulative_value_counts`."""

    def value_at(position: Column) -> Column:
        contains_position = (col("_end") - col("n_rows") <= position) & (
            position < col("_end")
        )
        return F.max(when(contains_position, col(column).cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("n_known") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]


def quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return `n_known` and the named quantiles of the non-null values per key, using linear interpolation.

    Spark's `percentile` collects all of a group's values in one task. This implementation instead locates
    each quantile with a cumulative count over the sorted distinct values.
    """
    return (
        _cumulative_value_counts(df, keys, column)
        .groupBy(*keys, "n_known")
        .agg(*_quantile_aggregates(column, probabilities))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles in one scan."""
    long_df = to_long(df, {name: col(name).cast("double") for name in columns})
    sum_squared_deviations = F.sum(col("n_rows") * (col("value") - col("mean")) ** 2)
    by_column = _cumulative_value_counts(long_df, ["column_name"], "value").groupBy(
        "column_name", "n_known", "mean"
    )
    summary = by_column.agg(
        sqrt(try_divide(sum_squared_deviations, col("n_known") - 1)).alias("std"),
        F.min("value").alias("min_value"),
        *_quantile_aggregates("value", QUARTILES),
        F.max("value").alias("max_value"),
    )
    column_names_df = create_small_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    return column_names_df.join(summary, "column_name", "left").fillna({"n_known": 0})


def value_ranges(
    df: DataFrame, keys: Sequence[str], column: str, n_bins: Column | int
) -> DataFrame:
    """Return a column's min (`low`), max (`high`) and `n_bins` per key. `n_bins` is 1 when min equals max."""
    ranges = df.groupBy(*keys).agg(
        F.min(column).cast("double").alias("low"),
        F.max(column).cast("double").alias("high"),
    )
    n_bins = when(col("low") == col("high"), 1).otherwise(n_bins)
    return materialize(
        ranges.filter(col("low").isNotNull()).withColumn("n_bins", n_bins)
    )


def _bin_edge(edge_index: Column) -> Column:
    low = col("low")
    high = col("high")
    n_bins = col("n_bins")
    return when(edge_index == n_bins, high).otherwise(
        low + edge_index * (high - low) / n_bins
    )


def with_bins(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Drop null values and add a zero-based, equal-width `bin` index. Only the last bin includes its upper edge."""
    value = col(column)
    estimated_bin = col("bin")
    last_bin = col("n_bins") - 1
    scaled = try_divide((value - col("low")) * col("n_bins"), col("high") - col("low"))
    # Floating-point division can put a boundary value one bin off, so correct the estimate against the bin edges.
    is_below = value < _bin_edge(estimated_bin)
    is_above = (estimated_bin < last_bin) & (value >= _bin_edge(estimated_bin + 1))
    corrected_bin = (
        when(is_below, estimated_bin - 1)
        .when(is_above, estimated_bin + 1)
        .otherwise(estimated_bin)
    )
    return (
        join_lookup(df.filter(value.isNotNull()), ranges, keys, "inner", null_safe=True)
        .withColumn("bin", least(floor(scaled), last_bin).cast("int"))
        .withColumn("bin", corrected_bin)
        .drop("low", "high", "n_bins")
    )


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n_bins: Column | int = 10,
    weight: str | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each key's own value range, including empty bins.

    `weight` optionally names a column of row weights (see `with_row_weight`).
    """
    ranges = value_ranges(df, keys, column, n_bins)
    binned = with_bins(with_row_weight(df, weight), ranges, keys, column).select(
        *keys, "bin", "n_rows"
    )
    all_bins = ranges.withColumn(
        "bin", explode(sequence(lit(0), col("n_bins") - 1))
    ).select(
        *keys,
        "bin",
        _bin_edge(col("bin")).alias("lower_edge"),
        _bin_edge(col("bin") + 1).alias("upper_edge"),
        lit(0).alias("n_rows"),
    )
    grouped = all_bins.unionByName(binned, allowMissingColumns=True).groupBy(
        *keys, "bin"
    )
    return grouped.agg(
        F.max("lower_edge").alias("lower_edge"),
        F.max("upper_edge").alias("upper_edge"),
        F.sum("n_rows").alias("n_rows"),
    )


def correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair per key, using rows where both are non-null.

    The coefficient is null where either column is constant on those rows.
    """
    pairs = [
        struct(
            lit(i).alias("i"),
            lit(j).alias("j"),
            col(columns[i]).cast("double").alias("x"),
            col(columns[j]).cast("double").alias("y"),
        )
        for i, j in combinations_with_replacement(range(len(columns)), 2)
    ]
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    on_diagonal = col("i") == col("j")
    upper_triangle = (
        df.select(*keys, inline(array(*pairs)))
        .groupBy(*keys, "i", "j")
        .agg(
            count(x).alias("n_pairs"),
            when(both_vary, when(on_diagonal, 1.0).otherwise(coefficient)).alias(
                "correlation"
            ),
        )
    )

    def build_feature_pair(index_col_a: str, index_col_b: str) -> Column:
        names = lit(list(columns))
        return struct(
            get(names, index_col_a).alias("feature_a"),
            get(names, index_col_b).alias("feature_b"),
        )

    symmetric_pairs = array_distinct(
        array(build_feature_pair("i", "j"), build_feature_pair("j", "i"))
    )
    return upper_triangle.select(
        *keys, inline(symmetric_pairs), "n_pairs", "correlation"
    )
