"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary: plain text that the compressor can back-reference.
A text is assigned the language whose dictionary compresses it best, and is rejected if the margin is too small.
"""

import string
import zlib
from collections.abc import Mapping, Sequence
from functools import partial

import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsift.llm.training_sample import (
    collect_texts,
    count_labels,
    downsample_by_label,
)
from cardsift.llm.workers import fields, map_column_values, sanitize_text

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_NORMALIZATION_TABLE = bytes.maketrans(
    _PUNCTUATION_AND_DIGITS, b" " * len(_PUNCTUATION_AND_DIGITS)
)
_COMPRESSION_LEVEL = 5
_MIN_MATCH_BYTES = 4
_PASSAGE_BYTES = 256
_SAMPLED_CHARS_PER_BYTE = 4
# Compress in segments; otherwise a long text would mostly back-reference itself instead of the dictionary.
_SEGMENT_BYTES = 4096
# Barely compressible input is stored raw regardless of the dictionary. Trailing zeros prevent this for short texts.
_ZERO_PADDING = bytes(64)


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and strip digits, punctuation and extra whitespace, which carry no language signal."""
    return b" ".join(text.lower().encode().translate(_NORMALIZATION_TABLE).split())


def _split_bytes(content: bytes, chunk_size: int) -> list[bytes]:
    return [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]


def _build_dictionary(texts: Sequence[str], max_bytes: int) -> bytes:
    """Build a dictionary from deduplicated passages in hash order, so that no single text or boilerplate dominates."""
    lines = (line for text in texts for line in text.splitlines())
    passages = {
        passage
        for line in lines
        for passage in _split_bytes(_normalize_text(line), _PASSAGE_BYTES)
    }
    return b" ".join(
        sorted(passages, key=lambda passage: (zlib.crc32(passage), passage))
    )[:max_bytes]


def fit_dictionaries(
    docs_df: DataFrame, dictionary_bytes: int = 2**18, max_texts: int = 1_000
) -> dict[str, bytes]:
    """Build one dictionary of at most `dictionary_bytes` per `lang` from the `text` column.

    Sampling is independent of row order and capped at roughly `max_texts` texts per language.
    Rows with no language or no words are ignored, and duplicate texts count once.
    """
    examples_df = docs_df.select(
        col("lang").alias("label"), "doc_id", sanitize_text("text").alias("text")
    )
    sample_df = downsample_by_label(examples_df, count_labels(examples_df), max_texts)
    texts = collect_texts(sample_df, _SAMPLED_CHARS_PER_BYTE * dictionary_bytes)
    return {
        lang: content
        for lang in sorted(texts)
        if (content := _build_dictionary(texts[lang], dictionary_bytes))
    }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH_BYTES,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.compressors = {
            lang: _build_compressor(content).compress
            for lang, content in dictionaries.items()
        }

    def __call__(self, text: str) -> tuple[str, float]:
        if not self.compressors or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        segments = [
            b" %b %b" % (segment, _ZERO_PADDING)
            for segment in _split_bytes(_normalize_text(text), _SEGMENT_BYTES)
        ]
        sizes = sorted(
            (sum(map(len, map(compress, segments))), lang)
            for lang, compress in self.compressors.items()
        )
        (best_size, lang), *runners_up = sizes
        return lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0


def identify_language(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add language prediction columns based on each row's full `text`, in one pass without a shuffle.

    - `lang_pred`: the language with the smallest compressed size; ties are broken alphabetically.
    - `score`: the margin, defined as the relative reduction in compressed size compared with the runner-up. It is
      1 if there is only one dictionary.
    - `rejected`: whether the margin is below `min_margin` or the language is undetermined.

    The prediction is 'und' with score 0 if the text is null or has no letters, or if there are no dictionaries.
    All rows are kept, including duplicates. Existing columns with these three names are replaced; others pass through.
    """
    prediction = map_column_values(
        partial(_LanguageClassifier, dictionaries),
        sanitize_text("text"),
        "lang_pred string, score double",
    )
    is_rejected = (prediction["score"] < min_margin) | (
        prediction["lang_pred"] == UNDETERMINED
    )
    return docs_df.withColumns(
        {**fields(prediction, ["lang_pred", "score"]), "rejected": is_rejected}
    )
