"""Readers for the corpus tables, each stored in the input directory as a `<table>.parquet` file or directory.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources.tables import table_path


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")
