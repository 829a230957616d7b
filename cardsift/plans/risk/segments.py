"""Fraud rates by channel, location, merchant category and cardholder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide

from cardsift.functions.payments import (
    channel,
    is_domestic,
    is_foreign,
    is_fraud,
    is_labelled,
    is_normal,
)
from cardsift.functions.ratios import (
    rounded_ratio,
    scale_threshold,
    scale_threshold_column,
    sum_counts,
)
from cardsift.operators.cards import get_first_holders
from cardsift.operators.counts import frequent_values, group_share, group_total
from cardsift.operators.encoding import rank_domestic_cities_by_fraud
from cardsift.operators.relational import (
    first_per_key,
    union_by_name,
    to_long,
    top_rows,
)
from cardsift.operators.risk import (
    evaluate_rules,
    fraud_count_aggregates,
    fraud_rate,
    fraud_rate_by,
    fraud_rate_from_counts,
    count_frauds_by_day_gap,
    sum_counts_by_group,
    rank_across_classes,
    sweep_rare_code_thresholds,
)
from cardsift.plans.summaries import Summary, summary_by
from cardsift.schema import EXPORT_TABLES, TIME_ORDER
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, read_labelled, table_paths

CHANNELS = (0, 1, 2)
# Candidate row count thresholds below which a country is considered rare.
RARE_COUNTRY_THRESHOLDS = range(9_000, 39_000, 1_000)
HIGH_VOLUME_ROWS = 100_000
MULTI_CURRENCY_COUNTRY = 126
TOP_CATEGORIES = 10
TOP_CITIES = 10
RAREST_CURRENCIES = 20


def _build_findings_report(transactions: DataFrame) -> DataFrame:
    segments = materialize(
        fraud_rate_by(
            transactions, channel().alias("channel"), "stocn", "insfg", "bnsfg"
        )
    )
    n_rows, n_frauds = segments.agg(sum_counts("n_rows"), sum_counts("frauds")).first()

    def build_section(counts: DataFrame, name: Column, item: Column) -> DataFrame:
        return counts.select(
            name.alias("section"), item.alias("item"), "labelled", "frauds"
        )

    channel_counts = sum_counts_by_group(
        segments, {code: col("channel") == code for code in CHANNELS}, "code"
    )
    scaled_thresholds = {
        threshold: scale_threshold(threshold, n_rows)
        for threshold in RARE_COUNTRY_THRESHOLDS
    }
    rules = {
        "foreign_instalment": is_foreign() & (col("insfg") == 1),
        "foreign_reward": is_foreign() & (col("bnsfg") == 1),
    }
    report = union_by_name(
        build_section(
            count_frauds_by_day_gap(transactions).filter(col("frauds") > 0),
            lit("gap"),
            col("diff_locdt"),
        ),
        build_section(channel_counts, lit("channel"), col("code")),
        build_section(
            sweep_rare_code_thresholds(segments, "stocn", scaled_thresholds),
            lit("rare_countries"),
            col("threshold"),
        ),
        build_section(evaluate_rules(segments, rules), col("rule"), lit(1)),
    )
    return report.withColumns(
        {"fraud_rate": fraud_rate(), "fraud_share": try_divide("frauds", lit(n_frauds))}
    )


def fraud_findings_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the fraud rates that motivate the features: by day gap, by channel, in rare countries and for two rules.

    The rare-country section aggregates the countries below each of thirty thresholds to help choose a cutoff.
    The rules match foreign transactions that use instalments or reward points. Writes the result as `findings`.
    """
    transactions = read_exports(spark, input_dir)
    folder = JobFolder.open(
        spark,
        output_dir,
        "fraud_findings_report",
        table_paths(input_dir, EXPORT_TABLES),
    )
    return folder.table("findings", lambda: _build_findings_report(transactions))


def channel_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each payment channel's fraud rate and the number of frauds on a card's first transaction."""
    flag_columns = ["ecfg", "flg_3dsmk"]
    count_columns = ["labelled", "frauds", "first_txn_frauds"]
    transactions = read_exports(spark, input_dir).select(
        "cano", "label", *flag_columns, *TIME_ORDER
    )
    first_txn_frauds = first_per_key(transactions, ["cano"], TIME_ORDER).filter(
        is_fraud()
    )
    counts = union_by_name(
        fraud_rate_by(transactions.filter(col("label").isNotNull()), *flag_columns),
        first_txn_frauds.groupBy(*flag_columns).agg(
            count("*").alias("first_txn_frauds")
        ),
    )
    scheme_counts = to_long(
        counts,
        {"ecfg": col("ecfg"), "ecfg_3dsmk": channel()},
        count_columns,
        "scheme",
        "channel",
    )
    totals = scheme_counts.groupBy("scheme", "channel").agg(
        *(sum_counts(name).alias(name) for name in count_columns)
    )
    return totals.select(
        "scheme",
        "channel",
        "labelled",
        "frauds",
        fraud_rate().alias("fraud_rate"),
        "first_txn_frauds",
    )


@summary_by("h_loctm")
def hourly_rates(counts: DataFrame) -> DataFrame:
    rates = fraud_rate_from_counts(counts.filter(is_labelled()), "h_loctm")
    return rates.drop("n_rows").withColumn("fraud_share", group_share("frauds"))


def hourly_fraud_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraud rate and share of all frauds for each hour of the day."""
    return hourly_rates.of(read_labelled(spark, input_dir))


@summary_by("mcc")
def busy_category_rates(counts: DataFrame) -> DataFrame:
    threshold = scale_threshold_column(HIGH_VOLUME_ROWS, group_total("n_rows"))
    frequent_categories = frequent_values(
        fraud_rate_from_counts(counts, "mcc"), "mcc", threshold
    )
    return frequent_categories.withColumn(
        "fraud_rate", rounded_ratio(col("frauds"), col("labelled"), 4)
    )


def frequent_mcc_fraud_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraud rate of each high-volume merchant category, rounded to four decimal places."""
    return busy_category_rates.of(read_exports(spark, input_dir))


def fraud_rate_by_card_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraud rate by number of cards per cardholder, attributing each card to its first holder."""
    count_exprs = fraud_count_aggregates()
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    cards = get_first_holders(read_exports(spark, input_dir), **count_exprs).filter(
        col("holder").isNotNull()
    )
    holders = cards.groupBy("holder").agg(count("*").alias("cards"), *sum_exprs)
    by_card_count = holders.groupBy("cards").agg(
        count("*").alias("n_holders"), *sum_exprs
    )
    return by_card_count.withColumns(
        {"fraud_per_row": col("frauds") / col("n_rows"), "fraud_rate": fraud_rate()}
    )


def category_ranks(top: int = TOP_CATEGORIES) -> Summary:
    return summary_by("mcc")(lambda counts: rank_across_classes(counts, "mcc", top))


def cross_class_rank(
    spark: SparkSession, input_dir: str, top: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each class's most frequent merchant categories with their rank in the other class."""
    return category_ranks(top).of(read_labelled(spark, input_dir))


def top_cities_by_volume(top: int = TOP_CITIES) -> Summary:
    @summary_by("stocn", "scity")
    def rank_cities(counts: DataFrame) -> DataFrame:
        counts_with_city = counts.filter(col("scity").isNotNull())
        cities = counts_with_city.groupBy("scity").agg(
            sum_counts("n_rows").alias("n_rows"),
            sum_counts("n_rows", is_domestic() & is_normal()).alias("domestic_normal"),
            sum_counts("n_rows", is_domestic() & is_fraud()).alias("domestic_fraud"),
            sum_counts("n_rows", is_domestic() & ~is_labelled()).alias(
                "domestic_unlabelled"
            ),
        )
        return top_rows(cities, [desc("n_rows"), "scity"], top).select(
            "scity", "place", *cities.columns[1:]
        )

    return rank_cities


def top_cities_class_counts(
    spark: SparkSession, input_dir: str, top: int = TOP_CITIES
) -> DataFrame:
    """Count the normal, fraudulent and unlabelled domestic transactions in the highest-volume cities."""
    return top_cities_by_volume(top).of(read_exports(spark, input_dir))


def city_fraud_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank domestic cities by fraud count and flag those retained by location pooling."""
    return rank_domestic_cities_by_fraud(read_labelled(spark, input_dir))


def least_billed_currencies(
    country: int = MULTI_CURRENCY_COUNTRY, top: int = RAREST_CURRENCIES
) -> Summary:
    @summary_by("stocn", "csmcu")
    def rank_currencies(counts: DataFrame) -> DataFrame:
        currency_counts = counts.filter(
            is_labelled() & (col("stocn") == country) & col("csmcu").isNotNull()
        )
        rarest = top_rows(
            fraud_rate_from_counts(currency_counts, "csmcu"), ["n_rows", "csmcu"], top
        )
        return rarest.select(
            "csmcu",
            "place",
            "n_rows",
            "frauds",
            group_total("frauds").alias("total_frauds"),
        )

    return rank_currencies


def rarest_currencies(
    spark: SparkSession,
    input_dir: str,
    country: int = MULTI_CURRENCY_COUNTRY,
    top: int = RAREST_CURRENCIES,
) -> DataFrame:
    """Return the least frequently billed currencies in `country` with their fraud counts in that country."""
    return least_billed_currencies(country, top).of(read_labelled(spark, input_dir))
