"""Transaction patterns and repeat fraud on compromised cards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
)

from cardsift.functions.clock import seconds_of_day
from cardsift.functions.payments import class_name, is_fraud
from cardsift.operators.cards import filter_entities_having
from cardsift.operators.counts import group_share, group_total
from cardsift.operators.history import RunningAggregate, add_history_features
from cardsift.operators.relational import to_long, top_rows
from cardsift.operators.risk import get_repeat_frauds
from cardsift.operators.statistics import quantiles, value_ranges, with_bins
from cardsift.sources.tables import read_labelled

TIME_BUCKETS = 48


def days_since_first_fraud(spark: SparkSession, input_dir: str) -> DataFrame:
    """For cards with multiple frauds, compute each fraud's offset in days from the card's first."""
    return get_repeat_frauds(
        read_labelled(spark, input_dir).select("row_ord", "cano", "locdt", "label")
    ).drop("label")


def repeat_fraud_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative distribution of frauds by days since the card's first fraud.

    Each card's first fraud is included at day 0, so the day-0 share overstates same-day repeat fraud.
    """
    daily_counts = (
        days_since_first_fraud(spark, input_dir)
        .groupBy("day_offset")
        .agg(count("*").alias("frauds"))
    )
    running_total = F.sum("frauds").over(Window.orderBy("day_offset"))
    return daily_counts.withColumns(
        {
            "share": group_share("frauds"),
            "cumulative_share": running_total / group_total("frauds"),
        }
    )


def compromised_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the day and time distributions of fraudulent and normal transactions on cards with any fraud."""
    labelled = read_labelled(spark, input_dir).select(
        "row_ord", "cano", "locdt", "loctm", "label"
    )
    cohort = filter_entities_having(labelled, "cano", is_fraud()).select(
        "row_ord",
        "cano",
        "locdt",
        seconds_of_day().alias("seconds"),
        explode(array(lit("cohort"), class_name())).alias("series"),
    )
    binned = with_bins(
        cohort,
        value_ranges(cohort, ["series"], "seconds", TIME_BUCKETS),
        ["series"],
        "seconds",
    )
    buckets = to_long(
        binned,
        {"day": col("locdt"), "time": col("bin")},
        ["series", "cano"],
        "axis",
        "bucket",
    )
    counts = buckets.groupBy("series", "axis", "bucket").agg(
        count("*").alias("n_rows"), count_distinct("cano").alias("n_cards")
    )
    return counts.withColumn("share", group_share("n_rows", "series", "axis"))


def fraud_day_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the interquartile range of fraud days for each compromised card."""
    frauds = read_labelled(spark, input_dir).filter(is_fraud())
    day_quantiles = quantiles(
        frauds,
        ["cano"],
        "locdt",
        {"first_day": 0.0, "last_day": 1.0, "q1": 0.25, "q3": 0.75},
    )
    return day_quantiles.select(
        "cano",
        col("n_known").alias("frauds"),
        col("first_day").cast("int"),
        col("last_day").cast("int"),
        "q1",
        "q3",
        (col("q3") - col("q1")).alias("iqr"),
    )


def first_fraud_cards(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """List the fraud days, in input order, of the first `top` compromised cards sorted by card ID."""
    frauds = read_labelled(spark, input_dir).filter(is_fraud())
    cards = top_rows(frauds.select("cano").distinct(), ["cano"], top)
    fraud_days = sort_array(collect_list(struct("row_ord", "locdt")))["locdt"]
    return (
        frauds.join(broadcast(cards), "cano")
        .groupBy("cano", "place")
        .agg(fraud_days.alias("fraud_days"))
    )


def running_fraud_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each compromised card's history into segments numbered from 1, starting a new one at every fraud.

    `stretch` includes the current row's label, so using it as a predictor would cause target leakage.
    """
    labelled = read_labelled(spark, input_dir).select(
        "row_ord", "cano", "locdt", "loctm", "label"
    )
    cohort = filter_entities_having(labelled, "cano", is_fraud())
    running_counts = add_history_features(
        cohort,
        ["cano"],
        ["locdt", "loctm", "row_ord"],
        RunningAggregate({"frauds": (F.sum, col("label"))}),
    )
    return running_counts.select(
        "row_ord", "cano", "label", (col("frauds") + 1).alias("stretch")
    )
