"""Exact distributions of times and amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cardsift.functions import clock
from cardsift.functions.payments import is_labelled, log_amount
from cardsift.operators.counts import lookup_literal
from cardsift.operators.relational import to_long
from cardsift.operators.statistics import correlations, describe, histogram
from cardsift.plans.summaries import summary_by
from cardsift.schema import DOMESTIC_CURRENCY, MEASURE_FIELDS, OTHER_CODE
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, read_labelled

TIME_BINS = {"h_loctm": 24, "m_loctm": 60, "s_loctm": 60, "mins_loctm": 24}
LARGE_AMOUNT = 1_000_000
CORRELATED_FEATURES = ("weekday", "mins_loctm", "csmam", "conam", "flam1", "iterm")


def describe_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for the day, time, instalment and amount fields."""
    return describe(read_exports(spark, input_dir), MEASURE_FIELDS)


@summary_by("loctm")
def binned_times(counts: DataFrame) -> DataFrame:
    # Bin the minute of the day in integer seconds to avoid rounding errors at bin edges.
    measures = {
        "h_loctm": clock.hour(),
        "m_loctm": clock.minute(),
        "s_loctm": clock.second(),
        "mins_loctm": clock.seconds_of_day(),
    }
    values = to_long(
        materialize(counts.filter(is_labelled())),
        measures,
        keep=["label", "n_rows"],
        name="measure",
    )
    bins = histogram(
        values,
        ["measure", "label"],
        "value",
        lookup_literal("measure", TIME_BINS),
        weight="n_rows",
    )
    unit_divisor = when(col("measure") == "mins_loctm", 60).otherwise(1)
    return bins.withColumns(
        {edge: col(edge) / unit_divisor for edge in ("lower_edge", "upper_edge")}
    )


def time_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-class histograms of hour, minute, second and minute of the day to show when fraud occurs."""
    return binned_times.of(read_labelled(spark, input_dir))


def amount_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute histograms of log amounts in domestic and unknown currencies, and of amounts above one million."""
    subsets = {
        "log_domestic": when(col("csmcu") == DOMESTIC_CURRENCY, log_amount()),
        "log_unknown": when(
            coalesce("csmcu", lit(OTHER_CODE)) == OTHER_CODE, log_amount()
        ),
        "over_million": when(col("conam") > LARGE_AMOUNT, col("conam")),
    }
    return histogram(
        to_long(read_exports(spark, input_dir), subsets, name="subset"),
        ["subset"],
        "value",
    )


def correlation_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a correlation matrix of the numeric features for each class."""
    labelled = read_labelled(spark, input_dir)
    features = labelled.withColumns(
        {"weekday": clock.weekday(), "mins_loctm": clock.minutes_of_day()}
    )
    return correlations(features, ["label"], CORRELATED_FEATURES)
