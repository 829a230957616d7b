"""Streaming jobs that maintain tables from the feed of new and corrected transactions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    max_by,
    struct,
    unix_seconds,
)

from cardsift.functions.payments import channel
from cardsift.operators.deliveries import VERSION, superseded_by, superseding
from cardsift.operators.relational import union_by_name
from cardsift.operators.risk import fraud_rate
from cardsift.schema import FIELDS
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import stream_table
from cardsift.streaming.runner import DEFAULT_FILES_PER_BATCH, for_each_batch

MONITORED_FIELDS = ("etymd", "mcc", "stocn", "scity", "hcefg", "csmcu")

_SECONDS_PER_DAY = 86_400


def _sync_stream_to_table(
    updates: DataFrame, folder: JobFolder, table_name: str, key_cols: list[str]
) -> DataFrame:
    """Upsert a streaming aggregate into the table `table_name` and return its contents."""
    table = KeyedTable.empty(folder.subfolder(table_name), key_cols, updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_version():
            table.commit(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated, or the streaming state would not advance.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(updates, folder, upsert_batch)
    return table.read()


def stream_upsert_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each transaction's latest delivery and earliest receipt time into the `current` table."""
    folder = JobFolder.open(spark, output_dir, "stream_upsert_feed")
    value_cols = [name for name in FIELDS if name != "txkey"]
    transactions = (
        stream_table(spark, input_dir, "txn_feed", files_per_batch)
        .groupBy("txkey")
        .agg(
            max_by(
                struct(*value_cols, "delivery_id", "received_at"), struct(*VERSION)
            ).alias("newest"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return _sync_stream_to_table(
        transactions.select("txkey", "newest.*", "first_received_at"),
        folder,
        "current",
        ["txkey"],
    )


def stream_missing_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain null counts for each monitored field, per acquirer and UTC receipt date, in the `counts` table."""
    folder = JobFolder.open(spark, output_dir, "stream_missing_monitor")
    utc_day = date_from_unix_date(
        floor(unix_seconds("received_at") / _SECONDS_PER_DAY).cast("int")
    )
    counts = (
        stream_table(spark, input_dir, "txn_feed", files_per_batch)
        .filter(col("acqic").isNotNull())
        .select(
            "delivery_id", utc_day.alias("received_day"), "acqic", *MONITORED_FIELDS
        )
        .dropDuplicates(["delivery_id"])
        .groupBy("received_day", "acqic")
        .agg(
            count("*").alias("n_deliveries"),
            *(
                count_if(col(name).isNull()).alias(f"missing_{name}")
                for name in MONITORED_FIELDS
            ),
        )
    )
    return _sync_stream_to_table(counts, folder, "counts", ["received_day", "acqic"])


def stream_daily_channel_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update the fraud rate per day and channel in the `rates` table as labels and corrections arrive.

    A newer version of a transaction retracts the stored version's contribution to the counts.
    """
    folder = JobFolder.open(spark, output_dir, "stream_daily_channel_risk")
    group_cols = ["locdt", "ecfg_3dsmk"]
    count_cols = ["n_txns", "labelled", "frauds"]
    deliveries = stream_table(spark, input_dir, "txn_feed", files_per_batch).select(
        "txkey", *VERSION, "locdt", channel().alias("ecfg_3dsmk"), "label"
    )
    counted_txns = KeyedTable.empty(
        folder.subfolder("counted"), ["txkey"], deliveries.schema
    )
    rates = KeyedTable.empty(
        folder.subfolder("rates"),
        group_cols,
        "locdt int, ecfg_3dsmk int, n_txns bigint, labelled bigint, frauds bigint, fraud_rate double",
    )

    def build_count_deltas(versions: DataFrame, sign: int) -> DataFrame:
        flags = [lit(True), col("label").isNotNull(), col("label").eqNullSafe(1)]
        return versions.select(
            *group_cols,
            *(
                (flag.cast("long") * sign).alias(name)
                for name, flag in zip(count_cols, flags)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts = materialize(
            superseding(
                partial(counted_txns.matching, before=batch_id),
                batch_df,
                *group_cols,
                "label",
            )
        )
        rates_and_deltas = union_by_name(
            rates.read(before=batch_id),
            build_count_deltas(upserts, 1),
            build_count_deltas(superseded_by(upserts), -1),
        )
        totals = rates_and_deltas.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        counted_txns.commit(upserts, batch_id)
        rates.commit(totals.withColumn("fraud_rate", fraud_rate()), batch_id)

    for_each_batch(deliveries, folder, process_batch)
    return rates.read().filter(col("n_txns") > 0)


def _holder_summary_aggregates() -> list[Column]:
    latest_first = struct(
        (-col("first_use.locdt")).alias("minus_day"),
        (-col("first_use.loctm")).alias("minus_time"),
        "cano",
    )
    return [
        count("*").alias("cards"),
        F.min("first_use.locdt").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min(latest_first)["cano"].alias("newest_cano"),
        F.max("first_use.locdt").alias("newest_card_day"),
    ]


def stream_holder_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each cardholder's card count and newest card (by first use) in the `holders` table.

    A late-arriving row can backdate a card's first use, so each batch's holders are re-aggregated over all their cards.
    """
    folder = JobFolder.open(spark, output_dir, "stream_holder_cards")
    card_usage = (
        stream_table(spark, input_dir, "txn_feed", files_per_batch)
        .filter(col("chid").isNotNull())
        .groupBy("chid", "cano")
        .agg(
            F.min(struct("locdt", "loctm")).alias("first_use"),
            F.max("locdt").alias("last_day"),
        )
    )
    cards = KeyedTable.empty(
        folder.subfolder("cards"), ["chid", "cano"], card_usage.schema
    )
    holders = KeyedTable(
        folder.subfolder("holders"),
        ["chid"],
        cards.initial.groupBy("chid").agg(*_holder_summary_aggregates()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_cards = materialize(batch_df)
        cards.commit(updated_cards, batch_id)
        affected_holder_cards = cards.matching(updated_cards.select("chid").distinct())
        holders.commit(
            affected_holder_cards.groupBy("chid").agg(*_holder_summary_aggregates()),
            batch_id,
        )

    for_each_batch(card_usage, folder, process_batch)
    return holders.read()
