"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible: encoding the
pair's bytes in isolation yields the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore picks
the longest matching token that is compatible with the previous one, and backtracks if there is none.

Token ids are packed as little-endian unsigned 32-bit integers: `numpy.frombuffer(token_ids, "<u4")`.
"""

import base64
import math
import struct
import sys
import unicodedata
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from cardsift.llm.workers import MemoCache, map_column_values, sanitize_text

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_CACHE_SIZE = 500_000
_PAIR_CACHE_SIZE = 500_000


class _PreTokenizer:
    """Regex pre-tokenizer that classifies letters and numbers the same way as tokenizer libraries.

    The `regex` package is fast but uses a newer Unicode version, so it matches thousands of characters as letters
    that those libraries treat as symbols. The rare texts with recently added characters fall back to `tokenizers`.
    """

    def __init__(self, pattern: str):
        self.find_all = regex.compile(pattern).findall
        self.matches = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        word_chars = regex.findall(r"[\p{L}\p{M}\p{N}]", all_chars)
        self.recent = frozenset(
            char for char in word_chars if unicodedata.category(char) == "Cn"
        )

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self.recent.isdisjoint(text):
            return self.find_all(text)
        return [piece for piece, _ in self.matches.pre_tokenize_str(text)]


class ByteCodec:
    """BPE encoder and decoder built from a rank file with one base64-encoded token and its rank per line."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        fields = rank_file.split()
        self.rank_of = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        if any(bytes([byte]) not in self.rank_of for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.bytes_of = {rank: token for token, rank in self.rank_of.items()}

        self.halves = {
            rank: self._last_merge(token)
            for token, rank in self.rank_of.items()
            if len(token) > 1
        }
        self.merged = {pair: rank for rank, pair in self.halves.items()}
        self.next_shorter = {
            rank: self._longest_prefix(self.bytes_of[rank]) for rank in self.halves
        }
        # The automaton matches strings, so use Latin-1 to map each byte to the code point of the same value.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.rank_of.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        self.automaton.make_automaton()

        self.split = _PreTokenizer(split_pattern)
        self.compatible = MemoCache(self._are_compatible, _PAIR_CACHE_SIZE)
        self.ids_of = MemoCache(self._encode_piece, _PIECE_CACHE_SIZE)

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the ranks of the two tokens joined by the final BPE merge that produces `token`."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min(
                (self.rank_of.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank > self.rank_of[token]:
                raise ValueError(
                    f"Token {token!r} cannot be merged from tokens of lower rank"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.rank_of[parts[0]], self.rank_of[parts[1]]

    def _longest_prefix(self, token: bytes) -> int:
        return next(
            self.rank_of[token[:size]]
            for size in range(len(token) - 1, 0, -1)
            if token[:size] in self.rank_of
        )

    def _are_compatible(self, pair: tuple[int, int]) -> bool:
        """Check that no merge across the token boundary takes priority, undoing each side's merges in reverse order."""
        left, right = pair
        rank_limit = math.inf
        while self.merged.get((left, right), math.inf) >= rank_limit:
            if left in self.halves and (left > right or right not in self.halves):
                rank_limit, left = left, self.halves[left][1]
            elif right in self.halves:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self.halves[right][0]
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        longest_matches = [None] * (len(piece_bytes) + 1)
        for last_index, (token, offset) in self.automaton.iter(
            piece_bytes.decode("latin-1")
        ):
            longest_matches[last_index - offset] = token

        # Every prefix has a unique encoding, so failed positions never need to be retried.
        tokens = []
        failed_positions = set()
        position = 0
        token = longest_matches[0]
        while position < len(piece_bytes):
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position -= len(self.bytes_of[token])
            end = position + len(self.bytes_of[token])
            if end not in failed_positions and (
                not tokens or self.compatible[tokens[-1], token]
            ):
                tokens.append(token)
                position, token = end, longest_matches[end]
            else:
                token = self.next_shorter.get(token)
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.ids_of.__getitem__, self.split(text)))

    def decode(self, token_ids: bytes) -> bytes:
        try:
            return b"".join(
                map(self.bytes_of.__getitem__, np.frombuffer(token_ids, "<u4").tolist())
            )
        except KeyError as error:
            raise ValueError(f"The vocabulary has no token {error}") from None

    def round_trip(self, text: str) -> tuple[bytes, bytes]:
        token_ids = self.encode(text)
        return token_ids, self.decode(token_ids)


@lru_cache(maxsize=2)
def _get_cached_codec(rank_file: bytes, split_pattern: str) -> ByteCodec:
    """Return a codec cached per Python worker, so that it and its memoized results are reused across tasks."""
    return ByteCodec(rank_file, split_pattern)


def encode(
    text: Column | str, ranks_path: str | Path, split_pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode each text as packed token ids, without truncation. Null or empty text yields no tokens.

    Special tokens are treated as ordinary text. `ranks_path` is read on the submitting machine.
    Letters and numbers are classified according to the Unicode version of the `tokenizers` package.

    Like `decode` and `round_trip`, this is a single-column expression: it requires no shuffle and is unaffected by
    other columns, duplicate rows or empty input.
    """
    rank_file = Path(ranks_path).read_bytes()
    return map_column_values(
        lambda: _get_cached_codec(rank_file, split_pattern).encode,
        sanitize_text(text),
        "binary",
    )


def decode(token_ids: Column | str, ranks_path: str | Path) -> Column:
    """Decode packed token ids to bytes. Null is treated as empty, and an unknown id raises an error.

    The result is not cast to string because a slice of token ids can split a multi-byte character.
    """
    rank_file = Path(ranks_path).read_bytes()
    non_null_ids = coalesce(token_ids, lit(b""))
    return map_column_values(
        lambda: _get_cached_codec(rank_file, SPLIT_PATTERN).decode,
        non_null_ids,
        "binary",
    )


def round_trip(
    text: Column | str, ranks_path: str | Path, split_pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode and decode in a single Python UDF, returning a struct of `token_ids` and `decoded`."""
    rank_file = Path(ranks_path).read_bytes()
    result_schema = "token_ids binary, decoded binary"
    return map_column_values(
        lambda: _get_cached_codec(rank_file, split_pattern).round_trip,
        sanitize_text(text),
        result_schema,
    )
