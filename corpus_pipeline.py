"""Convert raw documents to packed training sequences: `spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR`.

Each stage takes a session, the previous stage's output, and the input directory, whose `documents` and `labels`
tables are used to train the two classifiers. Its output is written as Parquet and read back by the next stage, so a
lost executor only requires retrying one task of one stage, and an interrupted run resumes after the last completed stage.

The first stage drops null and empty texts. Later stages also accept them, treating them as duplicates of each other,
finding no secrets, and packing each as one end token. Duplicate rows remain until the third stage deduplicates them.
Other nulls and extra columns, regardless of name, pass through all but the last stage. Empty input yields empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from cardsift.llm import language, queries, secret_scan, simhash, toxicity
from cardsift.llm.tables import read_documents
from cardsift.session import build_session
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import table_paths


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in a `document` struct so a classifier cannot overwrite them."""
    return docs.select("text", struct("*").alias("document"))


def _get_accepted_documents(classified_docs: DataFrame) -> DataFrame:
    return classified_docs.filter(~col("rejected")).select("document.*")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top two language scores are nearly tied."""
    return _get_accepted_documents(
        language.identify_language(
            _nest_document(docs), queries.train_language_dictionaries(spark, sf_dir)
        )
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of containing a toxic sentence exceeds 0.5."""
    return _get_accepted_documents(
        toxicity.score_toxicity(
            _nest_document(docs), queries.train_toxicity_model(spark, sf_dir)
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for documents whose text changed."""
    redacted_docs = secret_scan.redact_secrets(_nest_document(docs))
    n_chars = when(col("text") != col("document.text"), length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted_docs.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per piece with its token IDs and position."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, write each output under its stage name, and return the final one."""
    folder = JobFolder.open(
        spark,
        output_dir,
        "corpus_pipeline",
        table_paths(sf_dir, ["documents", "labels"]),
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = folder.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("input_dir", help="folder with the tables documents and labels")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir).show()
