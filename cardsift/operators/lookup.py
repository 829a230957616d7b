"""Join a large, skewed table to a lookup table of unknown size.

The lookup's size is estimated first. A small lookup is broadcast, which avoids shuffling the large table.
Otherwise both sides are shuffled, and hot keys are salted to spread their rows over several tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cardsift.operators.blocks import SAMPLES_PER_BLOCK, sample_for_blocks
from cardsift.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.cardsift.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
# Log2 of the maximum number of 64-bit words in the Bloom filter, regardless of the number of keys.
_SIEVE_WORD_BITS = 19


def bytes_of(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size in bytes of a value of the given type."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            bytes_of(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value, lit(8), lambda acc, item: acc + bytes_of(item, kind.elementType)
        )
    elif isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    else:
        return lit(8)
    return 8 + coalesce(payload_bytes, lit(0))


def hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns in a form Spark can hash, serializing those that contain maps to JSON."""
    columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    ]
    return [to_json(column) if "map<" in dtype else column for column, dtype in columns]


def _fits_broadcast(df: DataFrame) -> Column:
    """Build an aggregate expression that checks whether the aggregated rows fit within the broadcast limit."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = sum(
        (bytes_of(col(field.name), field.dataType) for field in df.schema),
        _ROW_OVERHEAD_BYTES,
    )
    return coalesce(F.sum(row_bytes), lit(0)) <= limit


def _join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [
        (
            col(left_key).eqNullSafe(col(right_key))
            if null_safe
            else col(left_key) == col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    keys_from: DataFrame,
) -> DataFrame:
    sample_counts = sample_for_blocks(keys_from.select(*on)).groupBy(*on).count()
    hot_keys = sample_counts.filter(col("count") > SAMPLES_PER_BLOCK)
    hot_keys = materialize(
        hot_keys.select(*on, ceil(col("count") / SAMPLES_PER_BLOCK).alias("_ways"))
    )
    if hot_keys.isEmpty():
        # Skip salting, which hashes every column and so prevents column pruning.
        return _join(rows, lookup.hint("merge"), on, how, null_safe)
    # Safe to broadcast: at most one row per sample block, regardless of table size.
    broadcast_hot_keys = broadcast(hot_keys)
    n_salts = col("_ways")
    zero = lit(0).cast("long")

    # The salt is a hash of the row, so partitioning is deterministic across task retries.
    salt = when(n_salts.isNull(), zero).otherwise(
        pmod(xxhash64(*hashable_columns(rows)), n_salts)
    )
    all_salts = explode(sequence(zero, coalesce(n_salts - 1, zero)))
    rows = (
        _join(rows, broadcast_hot_keys, on, "left", True)
        .withColumn("_salt", salt)
        .drop("_ways")
    )
    lookup = (
        _join(lookup, broadcast_hot_keys, on, "left", True)
        .withColumn("_salt", all_salts)
        .drop("_ways")
    )
    return _join(rows, lookup.hint("merge"), [*on, "_salt"], how, null_safe).drop(
        "_salt"
    )


def _bloom_filter_rows(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` without a shuffle, using a Bloom filter with two bits per `lookup` key. May keep false positives."""
    key_hash = xxhash64(*on)
    word_index = shiftrightunsigned(key_hash, 64 - _SIEVE_WORD_BITS)
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = broadcast(
        materialize(
            lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    return rows.join(
        bloom_filter,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `lookup` using the join keys `on`; `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    With `null_safe`, null keys match each other. `lookup` is read twice, so materialize it if it is expensive.
    Rows that share a key should differ in another column, because the salt is a hash of the row. Hot keys are
    detected by sampling `rows`, or `keys_from` if a cheaper table with the same keys is provided.
    """
    if lookup.agg(_fits_broadcast(lookup)).first()[0]:
        return _join(rows, broadcast(lookup), on, how, null_safe)
    # String keys are expensive to shuffle and, unlike mixed numeric types, hash identically on both sides.
    all_string_keys = all(
        dtype == "string" for df in (rows, lookup) for _, dtype in df.select(*on).dtypes
    )
    candidates = (
        _bloom_filter_rows(rows, lookup, on)
        if how == "left_semi" and all_string_keys
        else rows
    )
    return _salted_join(
        candidates, lookup, on, how, null_safe, rows if keys_from is None else keys_from
    )


def anti_join_candidates(
    df: DataFrame, candidates: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of the materialized `candidates` with no null-safe key match in `df`.

    Use when `df` is much larger: it is first filtered by the candidate keys, whereas a plain anti join would shuffle it.
    """
    matched_keys = join_lookup(
        df.select(*on), candidates.select(*on), on, "left_semi", null_safe=True
    )
    return join_lookup(
        candidates, materialize(matched_keys), on, "left_anti", null_safe=True
    )


def get_broadcastable_mappings(
    mapping_df: DataFrame, key: str, value: str, names: Sequence[str]
) -> list[str]:
    """Return the `column_name` values in `names` whose mappings `map_columns` can broadcast."""
    entries = mapping_df.filter(col("column_name").isin(list(names)))
    broadcastable = dict(
        entries.groupBy("column_name")
        .agg(_fits_broadcast(mapping_df.select(key, value)))
        .collect()
    )
    return [name for name in names if broadcastable.get(name, True)]


def map_columns(
    rows: DataFrame,
    mapping_df: DataFrame,
    key: str,
    value: str,
    columns: Mapping[str, tuple[str, str]],
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Map several columns using one materialized `mapping_df` of `column_name`, `key` and `value`.

    `columns` maps each `column_name` to a source column in `rows` and a target column for the result,
    which may be the same. Unmatched keys map to null. See `join_lookup` for the remaining parameters.
    """
    broadcastable = get_broadcastable_mappings(mapping_df, key, value, list(columns))
    mapped_df = rows
    for name, (source, target) in columns.items():
        entries = mapping_df.filter(col("column_name") == name)
        lookup = entries.select(
            col(key).alias(source), col(value).alias(f"_mapped_{target}")
        )
        if name in broadcastable:
            mapped_df = _join(mapped_df, broadcast(lookup), [source], "left", null_safe)
        else:
            mapped_df = _salted_join(
                mapped_df,
                lookup,
                [source],
                "left",
                null_safe,
                rows if keys_from is None else keys_from,
            )
    temp_cols = {target: f"_mapped_{target}" for _, target in columns.values()}
    return mapped_df.withColumns(
        {target: col(temp_col) for target, temp_col in temp_cols.items()}
    ).drop(*temp_cols.values())


def build_in_place_mapping(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Build a `columns` argument for `map_columns` that overwrites each column with its mapped value."""
    return {name: (name, name) for name in columns}
