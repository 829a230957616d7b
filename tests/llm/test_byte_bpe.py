import base64
import hashlib
import random
import sys

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, decode, encode
from cardsift.llm.queries import BYTE_RANKS, encode_documents, resolve_tokenizer_path
from cardsift.llm.workers import MemoCache
from tests.comparison import executed_plan, read_input
from tests.llm.corpus import to_sorted_tuples, make_edge_case_rows


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(resolve_tokenizer_path(BYTE_RANKS).read_bytes())


@pytest.fixture(scope="module")
def library_ids(codec):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.rank_of, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def make_rank_file(*tokens: bytes) -> bytes:
    vocabulary = [*(bytes([byte]) for byte in range(256)), *tokens]
    return b"\n".join(
        b"%b %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(vocabulary)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aeinrst", max_size=80)
    | st.text("a.'s 0\n")
)
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, text):
    assert codec.round_trip(text) == (library_ids(text), text.encode())


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_numbers(
    codec, library_ids
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or number.
    texts = (f"{character}'s" for character in characters)
    assert [text for text in texts if codec.encode(text) != library_ids(text)] == []


def test_repeated_characters_merge_left_to_right(codec, library_ids):
    for text in (
        character * length for character in "a.0 é😀" for length in range(1, 40)
    ):
        assert codec.encode(text) == library_ids(text)


def test_cache_lookups_scale_linearly_with_piece_length(codec, monkeypatch):
    class CountingCache(MemoCache):
        lookups = 0

        def __getitem__(self, pair):
            self.lookups += 1
            return super().__getitem__(pair)

    for length in (1_000, 100_000):
        monkeypatch.setattr(
            codec, "compatible", CountingCache(codec.compatible.function, 100)
        )
        codec.encode("".join(random.Random(length).choices("aeinrst", k=length)))
        assert codec.compatible.lookups < 2 * length and len(codec.compatible) <= 100


def test_lower_rank_merge_takes_precedence_over_longest_match():
    assert np.frombuffer(
        ByteCodec(make_rank_file(b"bc", b"ab")).encode("abc"), "<u4"
    ).tolist() == [ord("a"), 256]


def test_rejects_invalid_vocabulary_and_unknown_token_id(codec):
    with pytest.raises(ValueError, match="cannot be merged"):
        ByteCodec(make_rank_file(b"abc"))
    with pytest.raises(ValueError, match="256 bytes"):
        ByteCodec(b"YQ== 0")
    with pytest.raises(ValueError, match="no token 99999"):
        codec.decode((99_999).to_bytes(4, "little"))


def test_edge_case_rows_round_trip(odd_docs, no_docs, library_ids):
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    encoded_docs = odd_docs.select("doc_id", encode("text", ranks_path).alias("ids"))
    expected = [
        (doc_id, library_ids(text), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        encoded_docs.withColumn("bytes", decode("ids", ranks_path)).collect()
    ) == to_sorted_tuples(expected)
    assert no_docs.select(encode("text", ranks_path)).collect() == []


def test_encode_documents_uses_single_python_udf_pass(spark, small_dir, library_ids):
    def compute_count_and_digests(text):
        ids = library_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = encode_documents(spark, small_dir)
    docs = read_input(small_dir, "documents")
    assert executed_plan(result).count("ArrowEvalPython") == 1
    expected = [
        (row.doc_id, *compute_count_and_digests(row.text)) for row in docs.itertuples()
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
