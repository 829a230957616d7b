"""Transaction history features. Histories are ordered by day, time of day and then input order."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cardsift.functions.payments import is_fraud
from cardsift.operators.cards import days_since, compute_modes, with_gaps
from cardsift.operators.history import (
    FirstInBlock,
    RowNumber,
    RunningAggregate,
    RunningDistinct,
    RunningMode,
    TrailingMean,
    add_history_features,
)
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import apply_per_group, union_by_name
from cardsift.schema import POSITION_COLUMN, ROW_KEY, TIME_ORDER, UNLABELLED_SPLIT
from cardsift.sources.scratch import materialize, materialize_with_count
from cardsift.sources.tables import read_exports


def card_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the days since the card's previous transaction, or -1 for its first transaction."""
    df = with_gaps(read_exports(spark, input_dir).select(*ROW_KEY, "cano", *TIME_ORDER))
    return df.select(*ROW_KEY, "cano", "locdt", "diff_locdt")


def lagged_moving_average(
    spark: SparkSession, input_dir: str, window: int = 5, column: str = "conam"
) -> DataFrame:
    """Compute the moving average of the preceding rows' amounts, across the whole table in input order."""
    transactions = read_exports(spark, input_dir)
    averaged = add_history_features(
        transactions,
        [],
        [POSITION_COLUMN],
        TrailingMean("moving_average", column, window),
    )
    return averaged.select(*ROW_KEY, column, "moving_average")


def card_moving_average(
    spark: SparkSession, input_dir: str, window: int = 3, column: str = "conam"
) -> DataFrame:
    """Compute the moving average of each card's preceding amounts, as a spending baseline for every transaction."""
    transactions = read_exports(spark, input_dir)
    averaged = add_history_features(
        transactions,
        ["cano"],
        TIME_ORDER,
        TrailingMean("moving_average", column, window),
    )
    return averaged.select(*ROW_KEY, "cano", column, "moving_average")


def holder_running_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a sequence number and running distinct card count per holder; both are null if the holder is null."""
    transactions = read_exports(spark, input_dir).select(
        *ROW_KEY, "chid", "cano", *TIME_ORDER
    )
    features = add_history_features(
        transactions,
        ["chid"],
        TIME_ORDER,
        RunningDistinct("cards_so_far", "cano"),
        RowNumber("sequence_no"),
    )
    count_cols = (
        when(col("chid").isNotNull(), col(name)).alias(name)
        for name in ("sequence_no", "cards_so_far")
    )
    return features.select(*ROW_KEY, "chid", "cano", *count_cols)


def top_merchants(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each card's most frequent merchants, keeping all ties."""
    return compute_modes(read_exports(spark, input_dir), "cano", "mchno")


def attach_top_merchants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each card's most frequent merchant to its transactions, with one row per merchant if several tie."""
    transactions = read_exports(spark, input_dir)
    merchant_modes = materialize(compute_modes(transactions, "cano", "mchno"))
    return join_lookup(
        transactions.select(*ROW_KEY, "cano"), merchant_modes, ["cano"]
    ).select(
        *ROW_KEY,
        col("mchno").alias("mode_mchno"),
        "cano",
        coalesce("n_rows", lit(0)).alias("mode_rows")
    )


def running_top_merchant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each card's most frequent merchant as of every transaction, breaking ties by lowest merchant ID."""
    transactions = read_exports(spark, input_dir).select(
        *ROW_KEY, "cano", "mchno", *TIME_ORDER
    )
    return add_history_features(
        transactions, ["cano"], TIME_ORDER, RunningMode("usual", "mchno")
    ).select(
        *ROW_KEY,
        "cano",
        col("usual.value").alias("mode_mchno"),
        col("usual.n_rows").alias("mode_rows")
    )


def _build_card_history(transactions: DataFrame, is_scoring_row: Column) -> DataFrame:
    """Return the rows to score, with their card's features in a `history` struct.

    Other rows that may be a holder's first use of a card are also kept, with a null `history`.
    """
    prior_aggregates = {
        "rows": (F.sum, lit(1).cast("long")),
        "last_day": (F.max, col("locdt")),
        "frauds": (F.sum, col("label").cast("long")),
        "first_fraud_day": (F.min, when(is_fraud(), col("locdt"))),
    }
    txkey = when(is_scoring_row, col("txkey")).alias("txkey")
    features = add_history_features(
        transactions.select(
            *ROW_KEY, txkey, "chid", "cano", "mchno", "conam", "label", *TIME_ORDER
        ),
        ["cano"],
        TIME_ORDER,
        RunningMode("usual", "mchno", include_current=False),
        RunningAggregate(prior_aggregates, include_current=False),
        TrailingMean("mean_last_3", "conam", 3),
        FirstInBlock("may_be_first_use", "chid"),
    )
    history = struct(
        "row_ord",
        "txkey",
        coalesce("rows", lit(0)).alias("prior_rows"),
        days_since("last_day").alias("diff_locdt"),
        coalesce("frauds", lit(0)).alias("prior_frauds"),
        (col("locdt") - col("first_fraud_day")).alias("days_since_first_fraud"),
        "mean_last_3",
        col("usual.value").alias("usual_mchno"),
    )
    filtered = features.where(
        is_scoring_row | (col("may_be_first_use") & col("chid").isNotNull())
    )
    return filtered.select(
        "chid", "cano", *TIME_ORDER, when(is_scoring_row, history).alias("history")
    )


def scoring_history_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute point-in-time card and holder history features for each unlabelled transaction."""
    is_scoring_row = col("split") == UNLABELLED_SPLIT
    # Among labelled rows, only a holder's first use of each card can change the distinct card count.
    by_card, n_rows = materialize_with_count(
        _build_card_history(read_exports(spark, input_dir), is_scoring_row)
    )
    by_holder = add_history_features(
        by_card, ["chid"], TIME_ORDER, RunningDistinct("cards", "cano"), n_rows=n_rows
    )
    holder_cards = when(col("chid").isNotNull(), col("cards")).alias("holder_cards")
    return by_holder.where(col("history").isNotNull()).select("history.*", holder_cards)


def _aggregate_card_days(transactions: DataFrame) -> DataFrame:
    """Count transactions and first-time merchants per card and day."""
    visits = transactions.select("cano", "locdt", lit(1).alias("visit"))
    first_visits = (
        transactions.where(col("mchno").isNotNull())
        .groupBy("cano", "mchno")
        .min("locdt")
    )
    grouped = union_by_name(
        visits, first_visits.toDF("cano", "mchno", "locdt")
    ).groupBy("cano", "locdt")
    return grouped.agg(
        count("visit").alias("n_rows"), count("mchno").alias("new_merchants")
    )


def apply_per_card(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each card's daily activity, as an example of running a pandas function per card.

    Spark pre-aggregates to one row per card and day, so the pandas input stays small even for high-volume cards.
    """

    def summarize_daily_activity(daily_pdf: pd.DataFrame) -> pd.DataFrame:
        days = daily_pdf["locdt"].to_numpy()
        return pd.DataFrame(
            {
                "cano": daily_pdf["cano"].to_numpy(),
                "locdt": days,
                "day_offset": days - days[0],
                "n_rows": daily_pdf["n_rows"].to_numpy(),
                "merchants_so_far": daily_pdf["new_merchants"].to_numpy().cumsum(),
            }
        )

    schema = (
        "cano string, locdt int, day_offset int, n_rows bigint, merchants_so_far bigint"
    )
    return apply_per_group(
        read_exports(spark, input_dir),
        ["cano"],
        summarize_daily_activity,
        schema,
        _aggregate_card_days,
        order=["locdt"],
    )
