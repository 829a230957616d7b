"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from cardsift.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1234 ?!",
    "one",
    "Two  WORDS",
    "It's they're I'LL `quoted` ` 3.14159\n\n\tindented   \n",
    "\x00nul\x1f and\x85next line\xa0space",
    "é é İstanbul ΣΑΣ J̌ ſ K",
    "日本語のテキスト 😀👩‍👩‍👧 \ufeffمرحبا",
    "a <|endoftext|> b",
    "x" * 20_000,
    " ".join(f"word{i % 977} and more." for i in range(40_000)),
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "score rejected lang_pred toxic_sentences secrets label share key record member leader fingerprint component_id "
    "shard slot bucket ticket position copy task worker start length offset site at entry action blocked interval "
    "document code floor _salt _block"
).split()


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate eight-word sentences from a fixed vocabulary derived from `alphabet`."""
    words = [
        "".join(random.Random(rng.randrange(300)).choices(alphabet, k=5))
        for _ in range(n_words)
    ]
    return " ".join(f"{word}." if i % 8 == 7 else word for i, word in enumerate(words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` rows."""
    full_rows = [
        (doc_id, text, *(lang or [None]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus three identical rows, two texts sharing an ID, and two rows with null IDs."""
    extra_rows = [(100, "the same row again")] * 3 + [
        (101, "first of two texts"),
        (101, "another under that id"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_rows,
        (None, "a text without an id"),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit("mine")
        for name in [*CLASHING_NAMES, "with.dot"]
        if name not in df.columns
    }
    return df.withColumns({**extra_cols, "tags": create_map(lit("kind"), lit("test"))})


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
