"""Jobs that incrementally merge the feed into stored tables.

Each job bootstraps its table from the exports on the first run. Later runs against the same output folder
merge only new feed records, and write nothing if there are none.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cardsift.ml.forest_imputer import ForestSettings
from cardsift.operators.blocks import descending
from cardsift.operators.cards import (
    GAP_COLUMNS,
    get_first_holders,
    build_gap_upserts,
    with_gaps,
)
from cardsift.operators.deliveries import (
    VERSION,
    as_undelivered,
    superseded_by,
    superseding,
)
from cardsift.operators.encoding import (
    encode_cards,
    encode_with_merged_holders,
    fit_id_codes,
    assign_new_id_codes,
    group_rare_locations,
)
from cardsift.operators.lookup import anti_join_candidates, join_lookup
from cardsift.operators.relational import latest_per_key, union_by_name
from cardsift.plans.cleaning.clean import open_training_job, load_or_fit_cleaner
from cardsift.plans.features.table import (
    read_id_dictionary,
    stored_features,
    with_row_features,
)
from cardsift.schema import EXPORT_TABLES, FIELDS, ID_FIELDS, POSITION_COLUMN, ROW_KEY
from cardsift.session import run_concurrently
from cardsift.sources.dictionary import read_field_dictionary
from cardsift.sources.keyed_table import AppendOnlyTable, KeyedTable
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize, materialize_with_count, scratch_scope
from cardsift.sources.tables import read_exports, read_feed, table_paths

FEED = "feed"


def upsert_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving, corrected and newly labelled records into the exports, keeping one row per transaction.

    `origin` records the source of the current version, and `outcome` whether it was kept, inserted or updated.
    """
    transactions = read_exports(spark, input_dir)
    feed = read_feed(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "upsert_feed", table_paths(input_dir, EXPORT_TABLES)
    )

    def build_initial_table(exports: DataFrame) -> DataFrame:
        latest = latest_per_key(exports, ["txkey"], [POSITION_COLUMN])
        return as_undelivered(
            latest.select(
                *FIELDS, col("split").alias("origin"), lit("kept").alias("outcome")
            )
        )

    target = KeyedTable.from_exports(
        folder, ["txkey"], transactions, build_initial_table
    )
    outcome = when(col("stored.outcome") != "inserted", "updated").otherwise("inserted")
    with scratch_scope(spark):
        upserts = superseding(target.matching, feed, "outcome")
        target.merge(upserts.withColumns({"origin": lit(FEED), "outcome": outcome}))
    return target.read().select(*FIELDS, "origin", "delivery_id", "outcome")


def refresh_card_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored gaps (days since the card's previous transaction) as feed records arrive out of order.

    Returns the transactions that are new or whose gap differs from the value computed from the exports.
    """
    transactions = read_exports(spark, input_dir)
    feed = read_feed(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "refresh_card_gaps", table_paths(input_dir, EXPORT_TABLES)
    )
    order = ["locdt", "loctm", "txkey"]

    def build_initial_table(exports: DataFrame) -> DataFrame:
        latest, n_rows = materialize_with_count(
            latest_per_key(exports, ["txkey"], [POSITION_COLUMN]).select("cano", *order)
        )
        return as_undelivered(
            with_gaps(latest, order, n_rows=n_rows).withColumn(
                "old_gap", col("diff_locdt")
            )
        )

    gaps = KeyedTable.from_exports(
        folder, ["txkey"], transactions, build_initial_table, sorted_by=["cano"]
    )
    with scratch_scope(spark):
        upserts = materialize(
            superseding(
                gaps.matching,
                feed.select("cano", *order, *VERSION),
                "old_gap",
                *GAP_COLUMNS
            )
        )
        changes = upserts.select("cano", *order, *VERSION, "stored.old_gap")
        gaps.merge(
            build_gap_upserts(
                gaps.matching, changes, ["txkey"], order, superseded_by(upserts)
            )
        )
    comparison = gaps.read().select(
        "txkey", "cano", "locdt", "old_gap", col("diff_locdt").alias("new_gap")
    )
    return comparison.filter(~col("new_gap").eqNullSafe(col("old_gap")))


def _extend_dictionary(
    base_codes: DataFrame, feed: DataFrame, feed_folder: JobFolder
) -> DataFrame:
    dictionary = AppendOnlyTable(
        feed_folder,
        ["column_name", "code"],
        base_codes.withColumn("is_new", lit(False)),
    )
    with scratch_scope(feed_folder.spark):
        new_codes = assign_new_id_codes(
            dictionary.read(), feed, ID_FIELDS, "delivery_id"
        )
        dictionary.merge(new_codes.withColumn("is_new", lit(True)))
    return dictionary.read()


def extend_id_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign the next available codes to IDs first seen in the feed, leaving existing codes unchanged."""
    transactions = read_exports(spark, input_dir)
    feed = read_feed(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "extend_id_dictionary", table_paths(input_dir, EXPORT_TABLES)
    )
    base_codes = folder.table(
        "from_exports", lambda: fit_id_codes(transactions, ID_FIELDS)
    )
    return _extend_dictionary(base_codes, feed, folder.subfolder("from_feed"))


def _extend_id_codes(
    feature_folder: JobFolder, feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Extend and return the ID dictionary and card codes. Existing cards keep their holder; new cards use the first seen."""
    feed_folder = feature_folder.subfolder("from_feed")
    base_codes = read_id_dictionary(
        feature_folder.spark, feature_folder.path_of("id_dictionary")
    )
    id_dictionary = _extend_dictionary(
        base_codes, feed, feed_folder.subfolder("id_dictionary")
    )
    cards = AppendOnlyTable(
        feed_folder.subfolder("card_codes"), ["cano"], feature_folder.read("card_codes")
    )
    holders = get_first_holders(
        feed.withColumnRenamed("delivery_id", POSITION_COLUMN), skip_null=False
    ).select("cano", "holder")
    new_cards = materialize(
        anti_join_candidates(cards.read(), materialize(holders), ["cano"])
    )
    cards.merge(encode_cards(new_cards, id_dictionary))
    return id_dictionary, cards.read()


def _with_row_keys(upserts: DataFrame, features: KeyedTable) -> DataFrame:
    """Join each feed record to the keys of all stored rows with its `txkey`, assigning a new key if none match."""
    upserts = materialize(upserts)
    is_new = col("stored").isNull()
    updates = upserts.filter(~is_new).drop("stored")
    targets = features.matching(updates.select("txkey")).select(
        *features.key, struct(*GAP_COLUMNS).alias("stored")
    )
    inserts = upserts.filter(is_new).withColumns(
        {"split": lit(FEED), "row_ord": lit(0).cast("long")}
    )
    return materialize(
        union_by_name(
            join_lookup(targets, updates, ["txkey"], "inner"), inserts.drop("stored")
        )
    )


def apply_fitted_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Apply the feature job's fitted transformations to feed records and upsert them into the feature table.

    `output_dir` is shared with `build_feature_table`, which runs first if needed. Nothing is refitted and existing
    codes are unchanged. A feed record updates every row with its `txkey`, or is inserted with split 'feed' and a
    null `row_ord`; the gaps of the card's other rows are recomputed. `txkey` identifies inserted rows and breaks
    timestamp ties between them, so keys and gaps do not depend on how the feed is batched. Returns the full table,
    which is stored under `current`.
    """
    transactions = read_exports(spark, input_dir)
    dictionary = read_field_dictionary(spark, input_dir)
    feed = read_feed(spark, input_dir)
    folder = open_training_job(
        spark, input_dir, output_dir, "build_feature_table", forest
    )
    get_cleaner = cache(
        lambda: load_or_fit_cleaner(transactions, dictionary, folder, forest)
    )
    base_features = stored_features(transactions, lambda _: get_cleaner(), folder)
    # Sorting for a join is fastest when the leading key column has high cardinality.
    key = ["txkey", *ROW_KEY]
    features = KeyedTable.from_exports(
        folder.subfolder("current"), key, base_features, as_undelivered, ["cano"]
    )

    with scratch_scope(spark):
        upserts = materialize(superseding(features.matching, feed))
        cleaned, (id_dictionary, card_codes) = run_concurrently(
            spark,
            lambda: get_cleaner().clean(upserts),
            lambda: _extend_id_codes(folder, feed),
        )
        with_card_codes = join_lookup(cleaned, card_codes, ["cano"], keys_from=upserts)
        encoded = encode_with_merged_holders(
            with_card_codes, id_dictionary, keys_from=upserts
        )
        changes = _with_row_keys(
            group_rare_locations(
                with_row_features(encoded), folder.read("kept_locations")
            ),
            features,
        )
        # Break timestamp ties by input order ('train', 'public', 'feed'), which matches descending split name.
        order = ["locdt", "loctm", descending("split"), "row_ord", "txkey"]
        features.merge(
            build_gap_upserts(
                features.matching,
                changes.drop("stored"),
                key,
                order,
                superseded_by(changes),
            )
        )
    return (
        features.read()
        .withColumn("row_ord", when(col("split") != FEED, col("row_ord")))
        .drop("received_at")
    )
