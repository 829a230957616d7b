"""Frequency distributions of category codes, IDs and classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from cardsift.functions.payments import is_fraud, is_labelled, is_normal
from cardsift.functions.ratios import format_percent, scale_threshold_column, sum_counts
from cardsift.operators.counts import (
    code_distribution,
    lookup_literal,
    count_distinct_by_scope,
    count_values,
    frequent_values,
    roll_up_counts,
    group_share,
    group_total,
    values_by_first_appearance,
)
from cardsift.plans.summaries import summary_by
from cardsift.schema import CODE_FIELDS, ID_FIELDS, POSITION_COLUMN, SPLITS
from cardsift.sources.tables import read_exports, read_labelled

# Row count thresholds above which a merchant category is common, for normal (0) and fraudulent (1) transactions.
COMMON_CATEGORY_ROWS = {0: 100_000, 1: 370}


def value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count occurrences of each cardholder, card and category code across both exports, reporting nulls as 'nan'."""
    return count_values(read_exports(spark, input_dir), ["chid", "cano", *CODE_FIELDS])


@summary_by()
def balance(classes: DataFrame) -> DataFrame:
    counts = classes.agg(
        sum_counts("n_rows", is_normal()).alias("n_normal"),
        sum_counts("n_rows", is_fraud()).alias("n_fraud"),
        sum_counts("n_rows", ~is_labelled()).alias("n_unlabelled"),
    )
    n_normal = col("n_normal")
    n_fraud = col("n_fraud")
    fraud_rate = try_divide(n_fraud, n_fraud + n_normal)
    return counts.withColumns(
        {
            "fraud_to_normal": try_divide(n_fraud, n_normal),
            "fraud_rate": fraud_rate,
            "expected_frauds": fraud_rate * col("n_unlabelled"),
            "ratio_text": format_percent(n_fraud, n_normal),
        }
    )


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the class balance and the expected fraud count in the unlabelled export at the same fraud rate."""
    return balance.of(read_exports(spark, input_dir))


def distribution_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each code field's distribution in normal and fraud rows, before and after filling nulls with -1."""
    return code_distribution(read_labelled(spark, input_dir), CODE_FIELDS, "label")


@summary_by("mcc")
def common_categories(counts: DataFrame) -> DataFrame:
    threshold = scale_threshold_column(
        lookup_literal("label", COMMON_CATEGORY_ROWS), group_total("n_rows")
    )
    return frequent_values(counts.filter(is_labelled()), "mcc", threshold)


def frequent_mcc_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the frequent merchant categories in each class."""
    return common_categories.of(read_labelled(spark, input_dir))


@summary_by("stocn", "csmcu")
def country_currencies(counts: DataFrame) -> DataFrame:
    return roll_up_counts(counts.filter(is_labelled()), "stocn", "csmcu").withColumns(
        {
            "share_of_country": group_share("n_rows", "stocn"),
            "share_of_currency": group_share("n_rows", "csmcu"),
        }
    )


def currencies_by_country(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count labelled rows by country and currency, including nulls, to show how well one predicts the other."""
    return country_currencies.of(read_labelled(spark, input_dir))


def distinct_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct transactions, cardholders, cards, merchants and acquirers, per export and overall."""
    scopes = {**{split: col("split") == split for split in SPLITS}, "all": lit(True)}
    return count_distinct_by_scope(
        read_exports(spark, input_dir), ["txkey", *ID_FIELDS], scopes
    )


def cards_by_first_use(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct cards in order of first appearance in the exports."""
    return values_by_first_appearance(
        read_exports(spark, input_dir), "cano", POSITION_COLUMN
    )


@summary_by("locdt")
def daily_shares(days: DataFrame) -> DataFrame:
    day_offset = col("locdt") - F.min("locdt").over(Window.partitionBy())
    shares = days.withColumns(
        {"share": group_share("n_rows", "label"), "week_marker": day_offset % 7 == 0}
    )
    return shares.filter(is_labelled())


def daily_share_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each day's share of the rows in each class, flagging every seventh day from the first."""
    return daily_shares.of(read_exports(spark, input_dir))
