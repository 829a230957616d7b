"""Queries that run the corpus operators on an input directory and return compact results that are easy to compare."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from cardsift.llm import (
    byte_bpe,
    language,
    neighbours,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from cardsift.llm.tables import read_corpus_table, read_documents
from cardsift.llm.word_tokenizer import ID_TYPE
from cardsift.sources.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`, or null if the id is null."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _is_language_holdout() -> Column:
    return _in_fold(2, 4)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position, token ids and their checksum."""
    sequences = packing.pack_sequences(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "token_ids",
    )


def pack_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return each piece's position and token id checksum."""
    return build_packed_pieces(read_documents(spark, input_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE; return the token count and digests of the ids and decoded text."""
    round_trip = byte_bpe.round_trip(
        "text", resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    return read_documents(spark, input_dir).select(
        "doc_id",
        (octet_length(round_trip["token_ids"]) / ID_TYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2(round_trip["token_ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the credentials in each text as kind:start:end, with counts and a digest of the strong-rule matches."""
    strong_kinds = [
        kind for kind, rule in secret_scan.RULES.items() if not rule.partners
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 8,
) -> DataFrame:
    """Write the documents in random order to shards of equal row counts, and return each one's shard and slot."""
    path = output_dir or scratch_path(spark, "shards")
    text = coalesce("text", lit(""))
    return sharding.write_shards(
        read_documents(spark, input_dir), path, n_shards
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        # With equal row counts, a shard cannot be added without redistributing all rows.
        lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, input_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def search_embeddings(
    spark: SparkSession, input_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Index all embeddings and find the `k` nearest neighbours of each one whose id is divisible by `every`."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, k
    )


def train_toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, holding out a fifth of the ids for testing."""
    labels = read_corpus_table(spark, input_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return toxicity.fit_toxicity(read_documents(spark, input_dir), labels)


def predict_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity and flag its toxic sentences."""
    return toxicity.score_toxicity(
        read_documents(spark, input_dir), train_toxicity_model(spark, input_dir)
    ).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        col("rejected").cast("int").alias("predicted"),
        "toxic_sentences",
    )


def train_language_dictionaries(
    spark: SparkSession, input_dir: str
) -> dict[str, bytes]:
    """Build a dictionary for each language from the documents, holding out a quarter of the ids for testing."""
    return language.fit_dictionaries(
        read_documents(spark, input_dir).filter(~_is_language_holdout())
    )


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, with the prediction margin and whether it is too low to accept."""
    predictions = language.identify_language(
        read_documents(spark, input_dir), train_language_dictionaries(spark, input_dir)
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )
