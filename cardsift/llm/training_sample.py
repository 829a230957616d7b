"""Deterministic, size-bounded sampling of labeled texts for classifier training."""

from collections import Counter, defaultdict
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, lit, pmod, xxhash64

from cardsift.session import create_small_dataframe
from cardsift.sources.scratch import materialize

MAX_LABELS = 1_000
_SAMPLING_BUCKETS = 2**53


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS


def count_labels(df: DataFrame) -> dict[Hashable, int]:
    """Count rows per non-null `label`. Raise ValueError if there are more than `MAX_LABELS` distinct labels."""
    counts_df = df.filter(col("label").isNotNull()).groupBy("label").count()
    counts = dict(counts_df.orderBy("label").limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels to learn")
    return counts


def downsample_by_label(
    df: DataFrame, counts: dict[Hashable, int], max_rows: int
) -> DataFrame:
    """Sample up to about `max_rows` distinct rows per `label` by content hash. Smaller classes are kept in full."""
    schema = f"label {df.schema['label'].dataType.simpleString()}, share double"
    fractions = create_small_dataframe(
        df.sparkSession,
        [(label, max_rows / count) for label, count in counts.items()],
        schema,
    )
    return (
        df.join(broadcast(fractions), "label")
        .filter(draw(*df.columns) < col("share"))
        .drop("share")
    )


def collect_texts(sample: DataFrame, max_chars: int) -> dict[Hashable, list[str]]:
    """Collect distinct, untruncated texts from a downsampled DataFrame, up to `max_chars` characters per `label`."""
    distinct = sample.filter(col("text") != "").select("label", "text").distinct()
    candidates = materialize(
        distinct.withColumns(
            {"lot": xxhash64("label", "text"), "chars": length("text")}
        )
    )

    chars_by_label, selected_hashes = Counter(), []
    for row_hash, label, n_chars in sorted(
        candidates.select("lot", "label", "chars").collect()
    ):
        if chars_by_label[label] + n_chars <= max_chars:
            chars_by_label[label] += n_chars
            selected_hashes.append((row_hash,))

    selected = candidates.join(
        broadcast(
            create_small_dataframe(sample.sparkSession, selected_hashes, "lot long")
        ),
        "lot",
        "left_semi",
    )
    texts = defaultdict(list)
    for _, label, text in sorted(selected.select("lot", "label", "text").collect()):
        texts[label].append(text)
    return dict(texts)
