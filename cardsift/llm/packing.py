"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(j + 1) and at most 1/j of the capacity has size class j, and a sequence of that class holds
exactly j pieces. Each task keeps one open sequence per class and closes it by piece count alone, so partitions are
packed independently, in one streaming pass with bounded memory. No tokens are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsift.llm.word_tokenizer import ID_TYPE, shared_tokenizer
from cardsift.llm.workers import iter_chunk_slices, prepare_workers, sanitize_text

# Each partition ends with a partially filled sequence, so partitions with very few documents are coalesced.
_MIN_DOCS_PER_WORKER = 256
_SEQUENCE_IDS_PER_WORKER = 2**32
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A slice of `length` token ids from a document, beginning at offset `start`."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def split_document(
    doc_id: Any, token_ids: bytes, capacity: int, max_slack: float
) -> Iterator[Piece]:
    """Split a document into pieces that fit a sequence and leave at most `max_slack` of their slot as padding.

    A piece that is too short for its size class is cut to exactly fill a slot of the next class, and the remaining
    tokens carry over to the next piece.
    """
    id_bytes = ID_TYPE.itemsize
    start, doc_tokens = 0, len(token_ids) // id_bytes
    while start < doc_tokens:
        length = min(doc_tokens - start, capacity)
        size_class = capacity // length
        if length < (1 - max_slack) * (capacity // size_class):
            length = capacity // (size_class + 1)
        yield Piece(
            doc_id,
            start,
            length,
            doc_tokens,
            token_ids[start * id_bytes : (start + length) * id_bytes],
        )
        start += length


def pack_pieces(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield each sequence's size class and pieces. Leftover pieces are packed first-fit decreasing, with class None."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    pending = sorted(
        chain.from_iterable(open_sequences.values()), key=lambda piece: -piece.length
    )
    while pending:
        remaining_capacity = capacity
        packed = []
        deferred = []
        for piece in pending:
            if piece.length <= remaining_capacity:
                remaining_capacity -= piece.length
                packed.append(piece)
            else:
                deferred.append(piece)
        yield None, packed
        pending = deferred


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = 4096,
    max_slack: float = 0.05,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and pack the tokens into sequences. Return one row per sequence:

    - `sequence_id`: unique but not consecutive.
    - `size_class`: the class and number of its pieces; null for a partition's last few sequences, which mix classes.
    - `token_ids`: `capacity` unsigned little-endian 32-bit ids as bytes, padded with `pad_id`.
    - `pieces`: `doc_id`, `start` in the document, `length`, the document's `doc_tokens`, and `offset` in the sequence.

    A lower `max_slack` means less padding but more splits; at 0.5 only documents longer than a sequence are split.
    `tokenizer_path` points to a `tokenizers` file on the submitting machine. Each partition of `docs` is packed
    independently, sorted by id and text, so task retries are deterministic.

    A null or empty text produces just `end_id`. Every row is packed, even with a null or duplicate `doc_id`. Other
    columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    prepare_workers(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes, pad_bytes = (
        np.array(token_id, ID_TYPE).tobytes() for token_id in (end_id, pad_id)
    )
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    schema = StructType.fromDDL(
        "sequence_id long, size_class int, token_ids binary, "
        f"pieces array<struct<doc_id: {doc_id_type}, start: long, length: long, doc_tokens: long, offset: long>>"
    )
    row_type = to_arrow_type(schema)

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        tokenizer = shared_tokenizer(tokenizer_json)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                encoded = tokenizer.encode(batch["text"][chunk])
                for doc_id, token_ids in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded
                ):
                    yield from split_document(
                        doc_id, token_ids + end_bytes, capacity, max_slack
                    )

    def build_row(
        sequence_id: int, size_class: int | None, pieces: list[Piece]
    ) -> tuple:
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        token_ids = b"".join(piece.token_ids for piece in pieces) + pad_bytes * (
            capacity - n_tokens
        )
        metadata = [
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ]
        return sequence_id, size_class, token_ids, metadata

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        first_id = first_batch["worker"][0].as_py() * _SEQUENCE_IDS_PER_WORKER
        sequences = pack_pieces(
            tokenize_and_split(chain([first_batch], batches)), capacity
        )
        rows = (
            build_row(sequence_id, *sequence)
            for sequence_id, sequence in enumerate(sequences, first_id)
        )
        while batch := list(islice(rows, math.ceil(_TOKENS_PER_BATCH / capacity))):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    partitioned = texts.coalesce(
        max(1, docs.count() // _MIN_DOCS_PER_WORKER)
    ).sortWithinPartitions("doc_id", "text")
    return partitioned.withColumn("worker", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its `sequence_id`, `size_class` and its own `token_ids`."""
    pieces = sequences.select(
        "sequence_id", "size_class", "token_ids", inline("pieces")
    )
    byte_offset, n_bytes = (
        (col(name) * ID_TYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn(
        "token_ids", substring("token_ids", byte_offset + 1, n_bytes)
    )
