"""Attribution of nulls to acquirers, cards and merchants, with transaction-level drill-downs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.payments import is_domestic
from cardsift.operators.cards import filter_entities_having
from cardsift.operators.missing import (
    entity_if_null,
    null_ratio_by_entity,
    rank_entities_by_nulls,
    get_top_null_entity_rows,
)
from cardsift.sources.tables import read_labelled


def null_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank acquirers by null count in currency, payment type and city, and cards by null count in country."""
    attributions = {
        "csmcu_by_acqic": entity_if_null("csmcu", "acqic"),
        "hcefg_by_acqic": entity_if_null("hcefg", "acqic"),
        "scity_by_acqic": entity_if_null("scity", "acqic"),
        "domestic_scity_by_acqic": entity_if_null("scity", "acqic", is_domestic()),
        "stocn_by_cano": entity_if_null("stocn", "cano"),
    }
    return rank_entities_by_nulls(read_labelled(spark, input_dir), attributions)


def card_null_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of transactions with a null country for each card that has at least one."""
    return null_ratio_by_entity(read_labelled(spark, input_dir), "stocn", "cano")


def merchants_lacking_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all transactions of merchants with any null city, since their other rows may help impute it."""
    df = read_labelled(spark, input_dir).select(
        "row_ord", "txkey", "mchno", "acqic", "stocn", "scity"
    )
    return filter_entities_having(df, "mchno", col("scity").isNull())


def worst_acquirer_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all transactions of the acquirer with the most null cities on domestic purchases."""
    return get_top_null_entity_rows(
        read_labelled(spark, input_dir), "scity", "acqic", is_domestic()
    )


def worst_card_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all transactions of the card with the most null countries."""
    return get_top_null_entity_rows(read_labelled(spark, input_dir), "stocn", "cano")


def domestic_rows_lacking_currency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return domestic purchases with a null currency, which can almost always be inferred from the country."""
    return read_labelled(spark, input_dir).filter(is_domestic() & col("csmcu").isNull())
