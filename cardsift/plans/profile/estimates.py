"""Low-cost approximations of statistics whose exact computation shuffles every distinct value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.operators.sketches import (
    estimate_frequent_items,
    estimate_distinct_over_time,
    estimate_quantiles,
)
from cardsift.operators.statistics import QUARTILES
from cardsift.schema import ID_FIELDS, MEASURE_FIELDS
from cardsift.sources.tables import read_exports


def approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric fields with a rank error of at most 0.1%."""
    estimates = estimate_quantiles(
        read_exports(spark, input_dir), MEASURE_FIELDS, list(QUARTILES.values())
    )
    quartile = (col("probability") * 4).cast("int")
    return estimates.select(
        "column_name", quartile.alias("quartile"), "n_known", "estimate"
    )


def approx_distinct_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of cardholders, cards and merchants."""
    return estimate_distinct_over_time(
        read_exports(spark, input_dir), ["chid", "cano", "mchno"], "locdt"
    )


def approx_frequent_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the cardholders, cards, merchants and acquirers in more than 0.5% of rows, with estimated counts."""
    return estimate_frequent_items(
        read_exports(spark, input_dir), ID_FIELDS, share=0.005, tolerance=0.001
    )
