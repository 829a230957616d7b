"""Relationships between cards and holders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from cardsift.functions.ratios import sum_counts
from cardsift.operators.cards import profile_cards, with_canonical_holder
from cardsift.operators.holder_groups import group_holders
from cardsift.operators.risk import fraud_rate_by
from cardsift.schema import POSITION_COLUMN, ROW_KEY
from cardsift.sources.tables import read_exports


def canonical_holder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each card a single canonical holder: the first one recorded in input order."""
    df = with_canonical_holder(
        read_exports(spark, input_dir).select(*ROW_KEY, POSITION_COLUMN, "cano", "chid")
    )
    return df.drop(POSITION_COLUMN).withColumn(
        "changed", ~col("holder").eqNullSafe(col("chid"))
    )


def link_holders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group holders into connected components, linked by shared cards."""
    return group_holders(read_exports(spark, input_dir))


def card_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every card: activity, frauds, online share and whether several holders share it."""
    return profile_cards(read_exports(spark, input_dir))


def overlap_of(profiles: DataFrame) -> DataFrame:
    """Compute `card_overlap` from each card's total (`n_rows`) and `labelled` row counts."""
    cards = profiles.withColumns(
        {"to_score": col("n_rows") - col("labelled"), "is_seen": col("labelled") > 0}
    )
    n_rows = sum_counts("to_score")
    n_rows_seen = sum_counts("to_score", col("is_seen"))
    return cards.filter(col("to_score") > 0).agg(
        n_rows.alias("n_rows"),
        n_rows_seen.alias("n_rows_seen"),
        try_divide(n_rows_seen, n_rows).alias("row_share"),
        count("*").alias("n_cards"),
        count_if("is_seen").alias("n_cards_seen"),
    )


def card_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of the unlabelled export is on cards that have labelled history."""
    return overlap_of(fraud_rate_by(read_exports(spark, input_dir), "cano"))
