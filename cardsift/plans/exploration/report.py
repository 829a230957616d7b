"""Every exploration of the exports in one job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.operators.lookup import join_lookup
from cardsift.plans.cards import histories, holders
from cardsift.plans.cards import segments as card_segments
from cardsift.plans.intake import exports
from cardsift.plans.missing import culprits, overview
from cardsift.plans.profile import categories, quantities
from cardsift.plans.risk import defrauded_cards
from cardsift.plans.risk import segments as risk_segments
from cardsift.plans.summaries import compute_summaries
from cardsift.schema import EXPORT_TABLES
from cardsift.session import map_concurrently, run_concurrently, create_small_dataframe
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import read_exports, read_labelled, table_paths

Section = Callable[[SparkSession, str], DataFrame]
# Ways to get the tables of some sections without reading the exports again.
SectionOverrides = dict[Section, Callable[[], DataFrame]]

CHAPTERS = {
    "fields": (
        exports.preview_exports,
        categories.class_balance,
        categories.distinct_ids,
        categories.value_counts,
        categories.distribution_by_class,
        categories.currencies_by_country,
        quantities.describe_numeric,
        quantities.amount_histograms,
        quantities.correlation_by_class,
    ),
    "missing_values": (
        overview.missing_value_report,
        overview.null_rate_by_class,
        overview.row_null_histogram,
        overview.distribution_when_missing,
        overview.sample_null_check,
        culprits.null_attribution,
        culprits.card_null_ratio,
        culprits.merchants_lacking_city,
        culprits.worst_acquirer_rows,
        culprits.worst_card_rows,
        culprits.domestic_rows_lacking_currency,
    ),
    "time": (
        categories.daily_share_by_class,
        quantities.time_histograms,
        risk_segments.hourly_fraud_rate,
    ),
    "risk": (
        risk_segments.channel_risk,
        categories.frequent_mcc_by_class,
        risk_segments.frequent_mcc_fraud_rate,
        risk_segments.cross_class_rank,
        risk_segments.top_cities_class_counts,
        risk_segments.rarest_currencies,
    ),
    "cards": (
        card_segments.segment_elbow,
        card_segments.segment_cards,
        holders.card_profile,
        holders.card_overlap,
        histories.top_merchants,
        risk_segments.fraud_rate_by_card_count,
    ),
    "defrauded_cards": (
        defrauded_cards.repeat_fraud_curve,
        defrauded_cards.compromised_cohort,
        defrauded_cards.running_fraud_count,
        defrauded_cards.fraud_day_spread,
        defrauded_cards.first_fraud_cards,
    ),
}

_SUMMARIES = {
    categories.class_balance: categories.balance,
    categories.currencies_by_country: categories.country_currencies,
    categories.daily_share_by_class: categories.daily_shares,
    categories.frequent_mcc_by_class: categories.common_categories,
    quantities.time_histograms: quantities.binned_times,
    overview.row_null_histogram: overview.gaps_per_row,
    overview.distribution_when_missing: overview.forms_without_currency,
    risk_segments.hourly_fraud_rate: risk_segments.hourly_rates,
    risk_segments.frequent_mcc_fraud_rate: risk_segments.busy_category_rates,
    risk_segments.cross_class_rank: risk_segments.category_ranks(),
    risk_segments.top_cities_class_counts: risk_segments.top_cities_by_volume(),
    risk_segments.rarest_currencies: risk_segments.least_billed_currencies(),
}


def _build_count_overrides(spark: SparkSession, input_dir: str) -> SectionOverrides:
    return dict(
        zip(
            _SUMMARIES,
            compute_summaries(
                read_exports(spark, input_dir), list(_SUMMARIES.values())
            ),
        )
    )


def _build_card_profile_overrides(
    spark: SparkSession, input_dir: str, folder: JobFolder
) -> SectionOverrides:
    cards = folder.subfolder("cards")
    cohort = folder.subfolder("defrauded_cards")
    profiles = cards.table(
        "card_profile", lambda: holders.card_profile(spark, input_dir)
    )
    shares = profiles.filter(col("labelled") > 0).select("cano", "online_share")
    # The chapter on defrauded cards needs only their rows, so its folder gets those as an export of its own.
    defrauded = profiles.filter(col("frauds") > 0).select("cano")
    labelled = read_labelled(spark, input_dir)
    cohort.table(
        "txn_labelled.parquet",
        lambda: join_lookup(labelled, defrauded, ["cano"], "left_semi"),
    )
    return {
        holders.card_overlap: partial(holders.overlap_of, profiles),
        card_segments.segment_elbow: partial(card_segments.elbow_of, shares),
        card_segments.segment_cards: partial(
            card_segments.with_segments, shares, cards
        ),
        **{
            section: partial(section, spark, cohort.path)
            for section in CHAPTERS["defrauded_cards"]
        },
    }


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the whole exploration, writing the numbers behind every chart and printout to a report folder.

    Each section becomes the table `<chapter>/<section>`. Those that only count codes share one pass over the
    exports, and those on cards share the card profiles. Returns the `contents`, which are written too.
    """
    folder = JobFolder.open(
        spark, output_dir, "exploration_report", table_paths(input_dir, EXPORT_TABLES)
    )

    def write(shortcuts: SectionOverrides, entry: tuple[str, Section]) -> tuple:
        chapter, section = entry
        build = shortcuts.get(section, partial(section, spark, input_dir))
        table = folder.subfolder(chapter).table(section.__name__, build)
        return chapter, section.__name__, section.__doc__.splitlines()[0], table.count()

    def write_all() -> DataFrame:
        by_code, by_card = run_concurrently(
            spark,
            lambda: _build_count_overrides(spark, input_dir),
            lambda: _build_card_profile_overrides(spark, input_dir, folder),
        )
        entries = [
            (chapter, section)
            for chapter, sections in CHAPTERS.items()
            for section in sections
        ]
        schema = "chapter string, section string, purpose string, n_rows bigint"
        return create_small_dataframe(
            spark,
            map_concurrently(spark, partial(write, by_code | by_card), entries),
            schema,
        )

    return folder.table("contents", write_all)
