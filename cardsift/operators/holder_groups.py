"""Group cardholders that are connected through shared cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by

from cardsift.operators.graph import EDGES_PER_TASK, connected_components
from cardsift.operators.lookup import join_lookup
from cardsift.schema import POSITION_COLUMN
from cardsift.sources.scratch import materialize


def group_holders(df: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each `chid` with its group's first member in input order, holder count and card count."""
    card_holder_pairs = (
        df.filter(col("chid").isNotNull())
        .groupBy("cano", "chid")
        .agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN))
    )
    card_holder_pairs = materialize(card_holder_pairs)

    # Linking a card's holders to a single hub gives the same connected components as linking every pair.
    cards = card_holder_pairs.groupBy("cano").agg(
        F.min("chid").alias("hub"), count("*").alias("n_holders")
    )
    pairs_with_hub = join_lookup(
        card_holder_pairs,
        materialize(cards.filter(col("n_holders") > 1).drop("n_holders")),
        ["cano"],
    )
    components = connected_components(
        pairs_with_hub.select(col("hub").alias("a"), col("chid").alias("b")),
        edges_per_task,
    )

    is_hub_or_sole_holder = coalesce(col("hub") == col("chid"), lit(True))
    holders = pairs_with_hub.groupBy("chid").agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
        count_if(is_hub_or_sole_holder).alias("cards"),
    )
    members = join_lookup(
        materialize(holders), components.withColumnRenamed("node", "chid"), ["chid"]
    )
    groups = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            min_by("chid", POSITION_COLUMN).alias("first"),
            count("*").alias("holders"),
            F.sum("cards").alias("total"),
        )
    )
    return join_lookup(members, materialize(groups), ["component"]).select(
        "chid",
        coalesce("first", "chid").alias("group_chid"),
        coalesce("holders", lit(1)).alias("group_holders"),
        coalesce("total", "cards").alias("group_cards"),
    )
