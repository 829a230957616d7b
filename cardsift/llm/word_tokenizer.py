"""Tokenizer wrapper with a per-word cache, since most words in a corpus are repeats."""

import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 128
_SEPARATOR = "`"
_PROBE_TEXT = "Two words,\n\t and  2 more."


class WordTokenizer:
    """Encodes texts with a `tokenizers` definition, returning bytes with one `ID_TYPE` value per token.

    If the tokenizer drops whitespace and encodes words independently, token IDs are cached per distinct word.
    Otherwise, texts are encoded in full. In both cases the IDs match the underlying library's output.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A columnar cache uses a quarter of the memory of a dict.
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self.uses = np.zeros(0, np.int32)
        self.separator, text_ids, *word_ids = self._encode(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.is_word_level = (
            text_ids == b"".join(word_ids) and len(self.separator) == ID_TYPE.itemsize
        )

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode the words as one delimited string for speed, or individually if any contains the separator."""
        (ids,) = self._encode([f" {_SEPARATOR} ".join(words)])
        sep_offsets = (
            np.flatnonzero(
                np.frombuffer(ids, ID_TYPE) == np.frombuffer(self.separator, ID_TYPE)
            )
            * ID_TYPE.itemsize
        )
        if len(sep_offsets) != len(words) - 1:
            return self._encode(words)
        starts = [0, *(sep_offsets + ID_TYPE.itemsize).tolist()]
        ends = [*sep_offsets.tolist(), len(ids)]
        return [ids[start:end] for start, end in zip(starts, ends)]

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(-self.uses, kind="stable")[: _CACHED_WORDS * 3 // 4]
        self.words, self.ids, self.uses = (
            self.words.take(top_indices),
            self.ids.take(top_indices),
            (self.uses[top_indices] + 1) // 2,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for an array of distinct words, encoding and caching any cache misses."""
        if len(self.words) >= _CACHED_WORDS:
            self._forget_rare_words()
        input_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        self.uses[hits] += 1

        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = pa.array(
            [ids for batch in batches for ids in self._encode_words(batch)], pa.binary()
        )
        self.words, self.ids = pa.concat_arrays([self.words, misses]), pa.concat_arrays(
            [self.ids, encoded]
        )
        self.uses = np.pad(self.uses, (0, len(misses)))
        # Each copy of the cache is slightly larger than the last, so the allocator cannot reuse the freed buffers.
        pa.default_memory_pool().release_unused()
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each text, without adding special tokens. Texts must be non-null."""
        if not self.is_word_level:
            return self._encode(texts.to_pylist())
        split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split_texts.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(split_texts.offsets, ids), b""
        ).to_pylist()


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """Return this Python worker's tokenizer, reusing it and its word cache across tasks."""
    return WordTokenizer(definition)
