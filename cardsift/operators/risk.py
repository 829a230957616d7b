"""Fraud rates by transaction segment. Rates use labelled rows only, so the input can include both exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
)

from cardsift.functions.payments import is_fraud, is_labelled
from cardsift.functions.ratios import sum_counts
from cardsift.operators.cards import days_since
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import aggregate_to_rows
from cardsift.schema import TIME_ORDER
from cardsift.sources.scratch import materialize


def fraud_count_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used to compute fraud rates."""
    return {
        "n_rows": count("*"),
        "labelled": count("label"),
        "frauds": count_if(is_fraud()),
    }


def fraud_rate() -> Column:
    return try_divide("frauds", "labelled")


def fraud_rate_by(df: DataFrame, *segments: Column | str) -> DataFrame:
    """Compute `n_rows`, `labelled`, `frauds` and `fraud_rate` per segment."""
    counts = df.groupBy(*segments).agg(
        *(expr.alias(name) for name, expr in fraud_count_aggregates().items())
    )
    return counts.withColumn("fraud_rate", fraud_rate())


def fraud_rate_from_counts(counts: DataFrame, *segments: str) -> DataFrame:
    """Compute the `fraud_rate_by` metrics from counts grouped by at least the segments and the label."""
    filters = {"n_rows": None, "labelled": is_labelled(), "frauds": is_fraud()}
    totals = counts.groupBy(*segments).agg(
        *(
            sum_counts("n_rows", condition).alias(name)
            for name, condition in filters.items()
        )
    )
    return totals.withColumn("fraud_rate", fraud_rate())


def sum_counts_by_group(
    counts: DataFrame, group_conditions: Mapping[int | str, Column], group_col: str
) -> DataFrame:
    """Sum `labelled` and `frauds` over the segments matching each group's condition. Groups may overlap or be empty."""
    records = (
        {
            group_col: group,
            "labelled": sum_counts("labelled", condition),
            "frauds": sum_counts("frauds", condition),
        }
        for group, condition in group_conditions.items()
    )
    return aggregate_to_rows(counts, records)


def evaluate_rules(counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Sum `labelled` and `frauds` per `rule`, given `fraud_rate_by` output grouped by at least the rules' columns."""
    return sum_counts_by_group(counts, rules, "rule")


def sweep_rare_code_thresholds(
    counts: DataFrame, column: str, limits: Mapping[int, int]
) -> DataFrame:
    """For each `threshold`, sum `labelled` and `frauds` over the non-null codes with fewer rows than its limit.

    `counts` is the output of `fraud_rate_by` grouped by at least `column`.
    """
    by_code = counts.filter(col(column).isNotNull()).groupBy(column)
    totals = by_code.agg(
        *(F.sum(name).alias(name) for name in fraud_count_aggregates())
    )
    return sum_counts_by_group(
        totals,
        {threshold: col("n_rows") < limit for threshold, limit in limits.items()},
        "threshold",
    )


def count_frauds_by_day_gap(df: DataFrame) -> DataFrame:
    """Count `labelled` and `frauds` per `diff_locdt`, the days since the card's previous transaction (-1 if none).

    Only a day's first transaction has a non-zero gap, so just one row per card and day is shuffled.
    """
    daily_counts = df.groupBy("cano", "locdt").agg(
        count("label").alias("labelled"),
        count_if(is_fraud()).alias("frauds"),
        min_by("label", struct(*TIME_ORDER)).alias("label"),
    )
    daily_counts = daily_counts.withColumn(
        "previous", lag("locdt").over(Window.partitionBy("cano").orderBy("locdt"))
    )
    first_txn_counts = {
        "labelled": col("label").isNotNull().cast("long"),
        "frauds": is_fraud().eqNullSafe(True).cast("long"),
    }
    first_txn = struct(
        days_since("previous").alias("diff_locdt"),
        *(expr.alias(name) for name, expr in first_txn_counts.items())
    )
    later_txns = struct(
        lit(0).alias("diff_locdt"),
        *((col(name) - expr).alias(name) for name, expr in first_txn_counts.items())
    )
    by_gap = daily_counts.select(inline(array(first_txn, later_txns))).groupBy(
        "diff_locdt"
    )
    return by_gap.agg(*(F.sum(name).alias(name) for name in first_txn_counts))


def rank_across_classes(counts: DataFrame, column: str, top_n: int) -> DataFrame:
    """Return each class's `top_n` codes with 0-based ranks and counts in both classes, given `count_rows` by label and code."""
    counts = counts.filter(col(column).isNotNull() & is_labelled())
    rank = (
        row_number().over(Window.partitionBy("label").orderBy(desc("n_rows"), column))
        - 1
    )
    ranked_df = counts.select(
        "label",
        column,
        rank.cast("long").alias("own_rank"),
        col("n_rows").alias("own_rows"),
    )

    def get_other_class_value(name: str) -> Column:
        code_window = Window.partitionBy(column).orderBy("label")
        return coalesce(lead(name).over(code_window), lag(name).over(code_window))

    comparison_df = ranked_df.withColumns(
        {
            "other_rank": get_other_class_value("own_rank"),
            "other_rows": coalesce(get_other_class_value("own_rows"), lit(0)),
        }
    )
    return comparison_df.filter(col("own_rank") < top_n)


def get_repeat_frauds(df: DataFrame) -> DataFrame:
    """Return frauds on cards with at least two, adding `card_frauds` and `day_offset` from the card's first fraud."""
    frauds = df.filter(is_fraud())
    card_stats = frauds.groupBy("cano").agg(
        count("*").alias("card_frauds"), F.min("locdt").alias("_first_day")
    )
    repeat_frauds = join_lookup(
        frauds,
        materialize(card_stats.filter(col("card_frauds") > 1)),
        ["cano"],
        "inner",
    )
    return repeat_frauds.withColumn(
        "day_offset", col("locdt") - col("_first_day")
    ).drop("_first_day")
