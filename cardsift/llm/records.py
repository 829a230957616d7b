"""Content-hash row keys for tables whose ids can be null or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, isnull, lit, struct, xxhash64

from cardsift.operators.lookup import hashable_columns, join_lookup


def to_keyed_records(df: DataFrame) -> DataFrame:
    """Wrap each row in a `record` struct to avoid column name collisions, and add a 128-bit content hash as `key`."""
    columns = hashable_columns(df)
    # xxhash64 skips nulls, so without the null flags the rows (null, x) and (x, null) would collide.
    hash_inputs = [*columns, *map(isnull, columns)]
    key = struct(
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )
    return df.select(key.alias("key"), struct("*").alias("record"))


def join_deduplicated_records(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Join the materialized `keys` to one `record` each. Partial aggregation drops duplicates within each task first."""
    return (
        join_lookup(records, keys, ["key"], "inner")
        .groupBy(*keys.columns)
        .agg(first("record").alias("record"))
    )
