"""Card segmentation by share of online transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, get, lit

from cardsift.ml.clustering import fit_kmeans, nearest_centre
from cardsift.session import create_small_dataframe
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_labelled, table_path

DEFAULT_SEGMENTS = 3
MAX_SEGMENTS = 9


def _online_shares(labelled: DataFrame) -> DataFrame:
    return materialize(labelled.groupBy("cano").agg(avg("ecfg").alias("online_share")))


def with_segments(
    cards: DataFrame, folder: JobFolder, k: int = DEFAULT_SEGMENTS
) -> DataFrame:
    """Add `segment` and `centre` to a materialized table of each card's `online_share`, and write `centres`."""
    centres = fit_kmeans(cards, "online_share", [k])[k].centres
    folder.table(
        "centres",
        lambda: create_small_dataframe(
            folder.spark, enumerate(centres), "segment int, centre double"
        ),
    )
    segmented = cards.withColumn(
        "segment", nearest_centre(col("online_share"), centres)
    )
    return segmented.withColumn(
        "centre", get(lit(centres).cast("array<double>"), "segment")
    )


def segment_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Segment cards by k-means on their online share, numbering segments in ascending order of that share.

    Writes `card_segments` and `centres`.
    """
    labelled = read_labelled(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "segment_cards", [table_path(input_dir, "txn_labelled")], k=k
    )
    return folder.table(
        "card_segments", lambda: with_segments(_online_shares(labelled), folder, k)
    )


def elbow_of(cards: DataFrame, max_k: int = MAX_SEGMENTS) -> DataFrame:
    """Compute `segment_elbow` from a materialized table of each card's `online_share`."""
    n_cards = cards.count()
    models = fit_kmeans(cards, "online_share", range(1, max_k + 1))
    rows = [(k, n_cards, model.sse, model.centres) for k, model in models.items()]
    return create_small_dataframe(
        cards.sparkSession,
        rows,
        "k int, n_cards bigint, sse double, centres array<double>",
    )


def segment_elbow(
    spark: SparkSession, input_dir: str, max_k: int = MAX_SEGMENTS
) -> DataFrame:
    """Compute the k-means SSE for each k, to choose the number of card segments with the elbow method."""
    return elbow_of(_online_shares(read_labelled(spark, input_dir)), max_k)
