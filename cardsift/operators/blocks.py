"""Range-partition long ordered histories into consecutive blocks of roughly equal size.

A window partitioned by card sends all of the card's rows to one task; partitioning by card and block avoids
that skew. Block boundaries are sampled from the full sort order, so blocks stay balanced even when a single
day, or a single second, holds most of the rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    desc_nulls_last,
    from_json,
    get,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cardsift.session import shuffle_partitions, create_small_dataframe

BLOCK = "_block"
IS_SPLIT = "_is_cut"

SAMPLES_PER_BLOCK = 16
# Keyed blocks are hash-partitioned, so balancing takes many per partition; unkeyed blocks are assigned directly.
_HASHED_BLOCKS_PER_PARTITION = 16
_PLACED_BLOCKS_PER_PARTITION = 2
_SMALL_BLOCK_ROWS = 10_000
_TINY_BLOCK_ROWS = 100
_MIN_BLOCKS = 32
_MAX_BLOCKS = 32_768
_MAX_SAMPLE_ROWS = 4_000_000
_KEY_HASH = "_key_hash"
_DESCENDING_SUFFIX = ":desc"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. Nulls come last in either direction."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return (
            desc_nulls_last(self.name) if self.descending else asc_nulls_last(self.name)
        )

    def reversed_column(self) -> Column:
        return (
            asc_nulls_first(self.name)
            if self.descending
            else desc_nulls_first(self.name)
        )


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


def parse_sort_keys(order_by: Sequence[str | SortKey]) -> list[SortKey]:
    """Parse column names into sort keys: ascending by default, or descending with a suffix as in 'conam:desc'."""
    return [
        (
            key
            if isinstance(key, SortKey)
            else SortKey(
                key.removesuffix(_DESCENDING_SUFFIX), key.endswith(_DESCENDING_SUFFIX)
            )
        )
        for key in order_by
    ]


@dataclass(frozen=True)
class BlockPartitioner:
    """Assigns rows to blocks. `cut_hashes` holds the key hash of each block boundary, in order.

    `place` adds `BLOCK` and `IS_SPLIT` to any DataFrame that has the key and sort columns.
    """

    keys: Sequence[str]
    cut_hashes: Sequence[int]
    place: Callable[[DataFrame], DataFrame]

    def __len__(self) -> int:
        return len(self.cut_hashes) + 1

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a DataFrame with the same key columns to every `BLOCK` of its key."""
        key_blocks = {
            (key_hash, index + offset)
            for index, key_hash in enumerate(self.cut_hashes)
            for offset in (0, 1)
        }
        # Safe to broadcast: the number of boundaries is capped.
        blocks_df = broadcast(
            create_small_dataframe(
                df.sparkSession, sorted(key_blocks), f"{_KEY_HASH} long, {BLOCK} int"
            )
        )
        replicated_df = df.withColumn(_KEY_HASH, _key_hash(self.keys)).join(
            blocks_df, _KEY_HASH, "left"
        )
        return replicated_df.fillna({BLOCK: 0}).drop(_KEY_HASH)


def _key_hash(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so without the null flags the keys (null, x) and (x, null) would collide.
    return xxhash64(*keys, *map(isnull, keys)) if keys else lit(0)


def sample_for_blocks(
    df: DataFrame,
    samples_per_block: int = SAMPLES_PER_BLOCK,
    blocks_per_partition: int = _HASHED_BLOCKS_PER_PARTITION,
    n_rows: int | None = None,
) -> DataFrame:
    """Return a bounded sample with about `samples_per_block` rows for each block.

    Targets `blocks_per_partition` blocks per shuffle partition, or fewer if they would be small. Partitions go without
    blocks only if the blocks would be tiny. Triggers a count unless `n_rows` gives an approximate row count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = shuffle_partitions(df.sparkSession)
    min_parallel_blocks = min(
        _PLACED_BLOCKS_PER_PARTITION * n_partitions, n_rows // _TINY_BLOCK_ROWS
    )
    target_blocks = max(
        min(blocks_per_partition * n_partitions, n_rows // _SMALL_BLOCK_ROWS),
        min_parallel_blocks,
    )
    sample_size = min(
        min(max(target_blocks, _MIN_BLOCKS), _MAX_BLOCKS) * samples_per_block,
        _MAX_SAMPLE_ROWS,
    )
    return df.sample(fraction=min(1.0, sample_size / max(n_rows, 1)), seed=0)


def _as_structs(sort_keys: Sequence[SortKey]) -> dict[SortKey, Column]:
    """Pack consecutive sort keys with the same direction into structs, giving the same order with fewer keys."""
    structs = {}
    for group_index, (is_descending, group) in enumerate(
        groupby(sort_keys, lambda key: key.descending)
    ):
        # Nulls sort lowest inside a struct, so prefix each value with a flag that sorts them last.
        exprs = [
            expr
            for key in group
            for expr in (col(key.name).isNull() != is_descending, col(key.name))
        ]
        fields = (
            expr.alias(f"f{field_index}") for field_index, expr in enumerate(exprs)
        )
        structs[SortKey(f"_run{group_index}", is_descending)] = struct(*fields)
    return structs


def _at_or_after(boundary: Column, sort_keys: Sequence[SortKey]) -> Column:
    key, *rest = sort_keys
    low, high = (
        (col(key.name), boundary[key.name])
        if key.descending
        else (boundary[key.name], col(key.name))
    )
    return (
        (low < high) | ((low == high) & _at_or_after(boundary, rest))
        if rest
        else low <= high
    )


def _choose_boundaries(
    sample_df: DataFrame, sort_keys: Sequence[SortKey], stride: int
) -> list[Row]:
    """Collect every `stride`-th sampled row of each key as JSON `text`, sorted by key hash and position."""
    row_index = (
        row_number().over(
            Window.partitionBy(_KEY_HASH).orderBy(*(key.column() for key in sort_keys))
        )
        - 1
    )
    boundaries_df = sample_df.withColumn("place", row_index).filter(
        (col("place") > 0) & (col("place") % stride == 0)
    )
    boundary_json = to_json(
        struct(*(key.name for key in sort_keys)), _LOSSLESS_JSON_OPTIONS
    )
    return sorted(
        boundaries_df.select(_KEY_HASH, "place", boundary_json.alias("text")).collect()
    )


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | SortKey],
    min_rows: int = 1,
    n_rows: int | None = None,
) -> tuple[DataFrame, BlockPartitioner]:
    """Add `BLOCK` and `IS_SPLIT` (whether the key spans several blocks); return the result and its partitioner.

    `order_by` must be unique within a key. A key's blocks are numbered consecutively in that order, and all
    but the last hold at least `min_rows` rows. Keys smaller than a block are not split and go to block 0.
    Group or partition by `BLOCK`, but do not filter on it: Spark would inline the whole binary search into the predicate.
    """
    structs = _as_structs([SortKey(_KEY_HASH), *parse_sort_keys(order_by)])
    struct_keys = list(structs)
    struct_names = [key.name for key in structs]

    def with_sort_structs(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(_KEY_HASH, _key_hash(keys)).withColumns(
            dict(zip(struct_names, structs.values()))
        )

    sort_values_df = with_sort_structs(df).select(_KEY_HASH, *struct_names)
    stride = max(SAMPLES_PER_BLOCK, min_rows)
    blocks_per_partition = (
        _HASHED_BLOCKS_PER_PARTITION if keys else _PLACED_BLOCKS_PER_PARTITION
    )
    boundaries = _choose_boundaries(
        sample_for_blocks(sort_values_df, stride, blocks_per_partition, n_rows),
        struct_keys,
        stride,
    )
    split_hashes_sql = ", ".join(
        map(str, sorted({boundary[_KEY_HASH] for boundary in boundaries}))
    )
    is_split = F.expr(f"{_KEY_HASH} IN ({split_hashes_sql})" if boundaries else "false")
    boundaries_schema = ArrayType(sort_values_df.select(*struct_names).schema)

    def assign_blocks(input_df: DataFrame) -> DataFrame:
        input_df = with_sort_structs(input_df).withColumns(
            {IS_SPLIT: is_split, BLOCK: lit(0)}
        )
        # Binary search over the boundaries, with one projection per level to stay within whole-stage codegen.
        for level in reversed(range(len(boundaries).bit_length())):
            level_json = ",".join(
                boundary.text
                for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
            )
            boundary = get(
                from_json(
                    lit(f"[{level_json}]"), boundaries_schema, _LOSSLESS_JSON_OPTIONS
                ),
                col(BLOCK),
            )
            is_past_boundary = when(
                col(IS_SPLIT) & _at_or_after(boundary, struct_keys), 1
            ).otherwise(0)
            input_df = input_df.withColumn(BLOCK, col(BLOCK) * 2 + is_past_boundary)
        return input_df.drop(_KEY_HASH, *struct_names)

    return assign_blocks(df), BlockPartitioner(
        keys, [boundary[_KEY_HASH] for boundary in boundaries], assign_blocks
    )
