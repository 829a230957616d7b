"""Compute days since a card's previous transaction on an out-of-order stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.operators.cards import build_gap_upserts, with_gaps
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import stream_table
from cardsift.streaming.runner import DEFAULT_FILES_PER_BATCH, for_each_batch


def stream_card_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the days between each card's consecutive transactions in the `gaps` table, correcting for late data.

    History is stored in that table because the busiest card's history would not fit in per-card streaming state.
    """
    folder = JobFolder.open(spark, output_dir, "stream_card_gaps")
    order_cols = ["locdt", "loctm", "row_ord"]
    transactions = stream_table(
        spark, input_dir, "txn_labelled", files_per_batch
    ).select("cano", *order_cols)
    schema = transactions.withColumn("diff_locdt", lit(0)).schema
    gaps = KeyedTable.empty(
        folder.subfolder("gaps"), ["row_ord"], schema, sorted_by=["cano"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_txns = materialize(batch_df)
        if batch_id == 0:
            gaps.commit(with_gaps(new_txns, order_cols), batch_id)
        else:
            gaps.commit(
                build_gap_upserts(
                    partial(gaps.matching, before=batch_id),
                    new_txns,
                    ["row_ord"],
                    order_cols,
                ),
                batch_id,
            )

    for_each_batch(transactions, folder, process_batch)
    return gaps.read().select("row_ord", "cano", "locdt", "diff_locdt")
