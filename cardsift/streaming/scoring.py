"""Streaming fraud scoring for incoming transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.ml.binned import load_model
from cardsift.ml.boosting import DEFAULT_SEED, DEFAULT_TREES, Booster
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import read_labelled, stream_table
from cardsift.streaming.runner import DEFAULT_FILES_PER_BATCH, run_available_now


def stream_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Score the unlabelled transactions as a stream, appending each exactly once to the `predictions` table.

    The model is trained on the labelled export before the stream first starts, then saved as `model` for later runs.
    """
    folder = JobFolder.open(spark, output_dir, "stream_score", seed=seed, trees=trees)
    booster = Booster(trees, seed)
    model = load_model(
        spark,
        folder.model("model", lambda: booster.fit(read_labelled(spark, input_dir))),
    )
    transactions = stream_table(spark, input_dir, "txn_unlabelled", files_per_batch)
    predictions = booster.score(model, transactions).select(
        "row_ord", "txkey", "score", "prediction"
    )
    run_available_now(
        predictions.writeStream.format("parquet").option(
            "path", folder.path_of("predictions")
        ),
        folder,
    )
    return spark.read.schema(predictions.schema).parquet(folder.path_of("predictions"))
