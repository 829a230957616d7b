import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsift.llm import word_tokenizer
from cardsift.llm.packing import Piece, split_document, pack_pieces, pack_sequences
from cardsift.llm.queries import WORD_TOKENIZER, pack_documents, resolve_tokenizer_path
from tests.comparison import executed_plan, read_input, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows


def reference_token_ids(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    ("name", "is_word_level"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_when_cache_overflows(
    monkeypatch, name, is_word_level
):
    monkeypatch.setattr(word_tokenizer, "_CACHED_WORDS", 4)
    tokenizer = word_tokenizer.WordTokenizer(
        resolve_tokenizer_path(name).read_text(encoding="utf-8")
    )
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] * 2)
    chunks = (texts[start : start + 2] for start in range(0, len(texts), 2))
    encoded = [
        np.frombuffer(ids, "<u4").tolist()
        for chunk in chunks
        for ids in tokenizer.encode(chunk)
    ]
    assert (tokenizer.is_word_level, encoded) == (
        is_word_level,
        reference_token_ids(EDGE_CASE_TEXTS, name) * 2,
    )


@given(st.integers(1, 3000), st.integers(1, 700), st.sampled_from([0, 0.05, 0.5]))
def test_split_document_preserves_tokens_and_respects_max_slack(
    n_tokens, capacity, max_slack
):
    token_ids = np.arange(n_tokens, dtype="<u4").tobytes()
    pieces = list(split_document(7, token_ids, capacity, max_slack))
    assert b"".join(piece.token_ids for piece in pieces) == token_ids
    assert all(
        piece.length >= (1 - max_slack) * (capacity // (capacity // piece.length))
        for piece in pieces
    )
    assert max_slack < 0.5 or len(pieces) == -(-n_tokens // capacity)


@given(st.lists(st.integers(1, 60), max_size=200))
def test_pack_pieces_groups_by_size_class(lengths):
    pieces = [
        Piece(doc_id, 0, length, length, b"") for doc_id, length in enumerate(lengths)
    ]
    sequences = list(pack_pieces(pieces, 60))
    assert sorted(piece for _, packed in sequences for piece in packed) == pieces
    assert all(
        0 < sum(piece.length for piece in packed) <= 60 for _, packed in sequences
    )
    assert all(
        [60 // piece.length for piece in packed] == [j] * j
        for j, packed in sequences
        if j
    )
    leftover_counts = Counter(
        60 // piece.length for j, packed in sequences if j is None for piece in packed
    )
    assert all(count < j for j, count in leftover_counts.items())


def test_edge_case_rows_round_trip_through_packing(odd_docs):
    sequences = pack_sequences(
        odd_docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        capacity=100,
        pad_id=9,
    ).collect()
    packed = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.token_ids, "<u4").tolist(), sum(
            piece.length for piece in sequence.pieces
        )
        assert len(ids) == 100 and set(ids[n_tokens:]) <= {9}
        for piece in sequence.pieces:
            piece_tokens = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            packed.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
    doc_ids, texts = zip(*make_edge_case_rows())
    expected = zip(doc_ids, reference_token_ids(texts))
    assert packed == Counter(
        (doc_id, len(ids) + 1, *token)
        for doc_id, ids in expected
        for token in enumerate([*ids, 2])
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert (
        pack_sequences(
            no_docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
        ).collect()
        == []
    )


def test_pack_documents_achieves_high_fill_rate_without_shuffle(
    spark, medium_dir, tmp_path
):
    docs = read_input(medium_dir, "documents")
    (tmp_path / "documents.parquet").mkdir()
    for part in range(5):
        docs[part::5].to_parquet(
            tmp_path / f"documents.parquet/{part}.parquet", index=False
        )
    result = pack_documents(spark, str(tmp_path))
    assert "Exchange" not in executed_plan(result)

    pieces = to_pandas(result).sort_values(["sequence_id", "offset"])
    assert (
        pieces.offset + pieces.length == pieces.groupby("sequence_id").length.cumsum()
    ).all()
    fill_rates = pieces.groupby("sequence_id").length.sum() / 4096
    assert (
        fill_rates.max() <= 1
        and fill_rates.mean() > 0.97
        and len(set(fill_rates.index // 2**32)) > 1
    )

    token_ids_by_doc = dict(zip(docs.doc_id, reference_token_ids(docs.text)))
    token_counts = defaultdict(int)
    for piece in pieces.sort_values("start").itertuples():
        ids = np.array([*token_ids_by_doc[piece.doc_id], 2], "<u4")
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids_by_doc.items()
    }
