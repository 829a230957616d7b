"""Single-pass estimates from mergeable sketches, for tables where exact results would need a large shuffle.

Each scan task produces a sketch. These are merged in two stages, so no single task has to merge all of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardsift.functions.ratios import sum_counts
from cardsift.operators.relational import to_long

_MERGE_GROUPS = 256
# A KLL sketch of this size has a rank error of about 0.02%.
_KLL_SIZE = 16_384
# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
_HLL_BITS = 14
# The count error of a frequent-items sketch is at most this factor times (rows / tracked items).
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact `n_known` and a quantile `estimate` (null if no values) per `column_name` and `probability`."""
    partial_sketches = df.groupBy(_merge_group()).agg(
        *(
            kll_sketch_agg_double(col(name).cast("double"), _KLL_SIZE).alias(name)
            for name in columns
        )
    )
    merged_sketches = partial_sketches.agg(
        *(kll_merge_agg_double(name, _KLL_SIZE).alias(name) for name in columns)
    )
    n_known = kll_sketch_get_n_double("sketch")
    estimates = [
        struct(
            lit(probability).alias("probability"),
            n_known.alias("n_known"),
            when(
                n_known > 0, kll_sketch_get_quantile_double("sketch", lit(probability))
            ).alias("estimate"),
        )
        for probability in probabilities
    ]
    return to_long(merged_sketches, columns, value="sketch").select(
        "column_name", inline(array(*estimates))
    )


def estimate_distinct_over_time(
    df: DataFrame, columns: Sequence[str], day_col: str
) -> DataFrame:
    """Estimate `distinct_day` and `distinct_to_date` per column and day, with the exact non-null count `n_known`."""

    def build_count_and_sketch(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _HLL_BITS)
        return struct(count(name).alias("n_known"), sketch.alias("sketch")).alias(name)

    wide_sketches = df.groupBy(day_col, _merge_group()).agg(
        *map(build_count_and_sketch, columns)
    )
    partial_sketches = to_long(wide_sketches, columns, keep=[day_col]).select(
        "column_name", day_col, "value.*"
    )
    daily_sketches = partial_sketches.groupBy("column_name", day_col).agg(
        F.sum("n_known").alias("n_known"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy(day_col)
    )
    return daily_sketches.select(
        "column_name",
        day_col,
        "n_known",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def estimate_frequent_items(
    df: DataFrame, columns: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Per column, return every value occurring in more than `share` of non-null rows and none below `share - tolerance`.

    `estimated_rows` is within `tolerance` times `n_known` of the true count.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must be positive and below the share")
    max_items_tracked = lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    max_candidates = lit(math.ceil(1 / (share - tolerance)))

    values = to_long(df, columns).filter(col("value").isNotNull())
    partial_sketches = values.groupBy("column_name", _merge_group()).agg(
        count("*").alias("n_known"),
        call_function("approx_top_k_accumulate", col("value"), max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        sum_counts("n_known").alias("n_known"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    candidates = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    return (
        merged_sketches.select("column_name", "n_known", inline(candidates))
        .filter(col("count") > col("n_known") * (share - tolerance / 2))
        .select(
            "column_name",
            col("item").alias("id_value"),
            "n_known",
            col("count").alias("estimated_rows"),
        )
    )
