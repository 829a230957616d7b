"""A table with nulls filled and IDs integer-encoded, for ad hoc analysis of the exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cardsift.functions import clock
from cardsift.operators.cards import get_first_holders
from cardsift.operators.encoding import (
    assign_codes,
    encode_cards,
    encode_with_merged_holders,
    find_first_appearances,
)
from cardsift.operators.imputation import fill_constant
from cardsift.operators.lookup import join_lookup
from cardsift.schema import (
    EXPORT_TABLES,
    FIELDS,
    INPUT_FIELDS,
    LABELLED_SPLIT,
    POSITION_COLUMN,
    ROW_KEY,
)
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, table_paths

PREVIEW_ROWS = 10


def _build_exploration_rows(transactions: DataFrame, folder: JobFolder) -> DataFrame:
    filled = fill_constant(transactions, INPUT_FIELDS)
    cards = materialize(get_first_holders(filled))

    def build_id_dictionary() -> DataFrame:
        # A merged holder's first appearance is that of its earliest card.
        card_appearances = find_first_appearances(
            cards.withColumnRenamed("holder", "chid"), ["chid", "cano"]
        )
        appearances = card_appearances.unionByName(
            find_first_appearances(filled, ["mchno", "acqic"])
        )
        return assign_codes(appearances.drop("n_rows")).select(
            "column_name", "code", "id_value"
        )

    id_dictionary = folder.table("id_dictionary", build_id_dictionary)
    cards_per_holder = materialize(
        cards.groupBy("holder").agg(count("*").alias("cards"))
    )
    card_codes = materialize(
        encode_cards(
            join_lookup(cards.drop(POSITION_COLUMN), cards_per_holder, ["holder"]),
            id_dictionary,
        )
    )
    time_cols = {**clock.time_parts(), "mins_loctm": clock.minutes_of_day()}
    encoded = encode_with_merged_holders(
        join_lookup(filled.drop("chid"), card_codes, ["cano"]), id_dictionary, filled
    )
    return encoded.withColumns(time_cols).select(*ROW_KEY, *FIELDS, *time_cols, "cards")


def build_exploration_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the exports for exploration: nulls as -1, merged holders, encoded IDs, time parts and cards per holder.

    The unlabelled export is ordered first, and holders are merged before encoding, so their codes are
    contiguous. Writes `exploration`, its `id_dictionary` and a `preview` of its first rows.
    """
    transactions = read_exports(spark, input_dir, labelled_first=False)
    folder = JobFolder.open(
        spark,
        output_dir,
        "build_exploration_table",
        table_paths(input_dir, EXPORT_TABLES),
    )
    table = folder.table(
        "exploration", lambda: _build_exploration_rows(transactions, folder)
    )
    folder.table(
        "preview",
        lambda: table.orderBy(col("split") == LABELLED_SPLIT, "row_ord").limit(
            PREVIEW_ROWS
        ),
    )
    return table
