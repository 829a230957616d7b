"""Near-duplicate detection with SimHash (Charikar, 2002), using a segment-popcount embedding.

Each 64-bit fingerprint is split into 32 segments, whose popcounts form the coordinates of a point. The Manhattan
distance between two points is a lower bound on the Hamming distance between their fingerprints. Points within
distance d differ on at most d axes, so if the axes are partitioned into g groups, the points share a cell in the grid
formed by some g - d of those groups. The range join therefore reduces to a group-by on the cell in each grid.
Candidate pairs within a cell are filtered by the Manhattan bound, then verified by exact Hamming distance. There
are no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from cardsift.llm.records import to_keyed_records, join_deduplicated_records
from cardsift.llm.workers import map_column_values, prepare_workers, sanitize_text
from cardsift.operators.graph import connected_components
from cardsift.operators.lookup import join_lookup
from cardsift.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_POINTS = 512

_BITS = 64
_AXES = 32
_SEGMENT_MASK = 0b11
_SEGMENT_LOW_BITS_MASK = 0x5555_5555_5555_5555
_EQUAL_COUNT_PROBABILITY = 3 / 8
_COMPARISONS_PER_SHUFFLED_ROW = 64
_SAMPLES_PER_BLOCK = 16
_SHINGLE_BATCH_SIZE = 2**15


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and ASCII whitespace.
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII whitespace and
    only A-Z are lowercased. A shingle is `shingle_words` consecutive words joined by spaces, weighted by frequency.
    Shorter texts form a single shingle; null or blank texts return 0.
    """
    return map_column_values(
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words),
        sanitize_text(text),
        "long",
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Pack the popcounts of a fingerprint's segments into a long.

    Counts are unary-encoded (00, 01 or 11), so the Hamming distance between two packed points equals their
    Manhattan distance.
    """
    low, high = (
        bits.bitwiseAND(_SEGMENT_LOW_BITS_MASK)
        for bits in (fingerprint, shiftrightunsigned(fingerprint, 1))
    )
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the bits that identify a point's cell.

    More axis groups give more grids but fewer points per cell. Recall is unaffected, so the group count with the
    lowest estimated cost is used. Each grid spans at least two groups, because one group has too few cells to
    distribute across a cluster.
    """

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _AXES * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_SHUFFLED_ROW + points_per_cell
        )

    if not 0 <= max_distance <= _AXES - 2:
        raise ValueError(f"The distance must be from 0 to {_AXES - 2} bits")
    n_groups = min(range(max_distance + 2, _AXES + 1), key=estimate_cost)
    group_masks = [
        sum(_SEGMENT_MASK << 2 * axis for axis in range(group, _AXES, n_groups))
        for group in range(n_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_tiles(
    fingerprints: DataFrame, max_distance: int, block_points: int
) -> DataFrame:
    """Build tiles (bounded-size `points` arrays) such that any two points sharing a cell also share a tile.

    Each cell becomes one tile unless sampling shows it is skewed. Points in a skewed cell are hash-partitioned
    into blocks, and each pair of blocks becomes a tile.
    """
    masks = lit(grid_masks(fingerprints.count(), max_distance)).cast("array<long>")
    embedded = fingerprints.select(
        "fingerprint", embed_fingerprint(col("fingerprint")).alias("point")
    )

    def assign_cells(points: DataFrame) -> DataFrame:
        exploded = points.withColumn("mask", explode(masks))
        return exploded.withColumn(
            "cell", xxhash64("mask", col("point").bitwiseAND(col("mask")))
        ).drop("mask")

    sample_modulus = max(1, block_points // _SAMPLES_PER_BLOCK)
    sampled = assign_cells(
        embedded.filter(xxhash64("fingerprint") % sample_modulus == 0)
    )
    cell_sizes = sampled.groupBy("cell").agg(
        ceil(count("*") * sample_modulus / block_points).alias("n_blocks")
    )
    points = join_lookup(
        assign_cells(embedded),
        materialize(cell_sizes.filter(col("n_blocks") > 2)),
        ["cell"],
    )

    # Non-skewed cells default to two blocks, which produce a single tile.
    n_blocks = coalesce("n_blocks", lit(2))
    points = points.withColumn("ahead", explode(sequence(lit(1), n_blocks - 1)))
    block = pmod(xxhash64("cell", "fingerprint"), n_blocks)
    other_block = (block + col("ahead")) % n_blocks
    tile = xxhash64(
        "cell", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    members = points.select(
        tile, struct("fingerprint", "point").alias("member")
    ).repartition("tile")
    tiles = members.groupBy("tile").agg(collect_list("member").alias("points"))
    return tiles.filter(size("points") > 1).drop("tile")


def _union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components joined by edges (`src`, `dst`) and return the lowest index in each node's component."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile's near-duplicate fingerprints, so a tile has fewer edges than points."""
    for batch in batches:
        tile_ids = batch["points"].value_parent_indices().to_numpy()
        fingerprints, points = (
            values.to_numpy() for values in batch["points"].flatten().flatten()
        )
        order = np.lexsort((fingerprints, tile_ids))
        fingerprints = fingerprints[order].view(np.uint64)
        points = points[order].view(np.uint64)

        indices = np.arange(len(tile_ids))
        remaining_in_tile = (
            np.searchsorted(tile_ids, tile_ids, side="right") - indices - 1
        )
        root, left = indices.copy(), indices
        for offset in range(1, remaining_in_tile.max(initial=0) + 1):
            left = left[remaining_in_tile[left] >= offset]
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            root = _union_components(root, matches, matches + offset)

        has_parent = root != indices
        signed_fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {
                "a": signed_fingerprints[has_parent],
                "b": signed_fingerprints[root[has_parent]],
            }
        )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each `fingerprint` that is within `max_distance` bits of another, with its connected `component`.

    The input must be materialized and contain distinct fingerprints. Pairwise comparisons within a task are
    limited to groups of a few times `block_points` fingerprints.
    """
    prepare_workers(fingerprints.sparkSession)
    tiles = build_tiles(fingerprints, max_distance, block_points)
    edges = tiles.mapInArrow(
        lambda batches: _build_spanning_edges(batches, max_distance), "a long, b long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Add `leader`, the minimum member of the component, to each (`member`, `fingerprint`) row."""
    members = materialize(members)
    # Deduplicate fingerprints first so that exact duplicates add no cost to the search.
    distinct = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), count("*").alias("n")
        )
    )
    clustered = distinct.join(
        cluster_fingerprints(distinct, max_distance), "fingerprint", "left"
    )
    duplicates = clustered.filter(col("component").isNotNull() | (col("n") > 1))
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint")).drop(
            "n"
        )
    )
    representatives = join_lookup(
        duplicates,
        duplicates.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    assignments = join_lookup(
        members,
        materialize(representatives.select("fingerprint", "leader")),
        ["fingerprint"],
    )
    return assignments.withColumn("leader", coalesce("leader", "member"))


def _member_struct(doc_id: Column, *tiebreakers: str) -> Column:
    return struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("doc_id"), *tiebreakers
    ).alias("member")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and `component_id`, the lowest ID in its group.

    Texts whose fingerprints differ by at most `max_distance` bits are grouped transitively. Null and blank texts
    have fingerprint 0 and are grouped like any other. Duplicate rows are preserved. Null IDs sort last, so
    `component_id` is null only if every ID in the group is. Other columns are ignored; empty input returns no rows.
    """
    members = docs.select(
        _member_struct(col("doc_id")),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    assignments = _with_representatives(members, max_distance)
    return assignments.select(
        "member.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each group from `find_near_duplicate_groups`, with all its columns.

    Ties are broken by row hash, and identical rows are deduplicated. `docs` is scanned more than once.
    """
    records = to_keyed_records(docs)
    fingerprint = simhash("record.text", shingle_words).alias("fingerprint")
    assignments = _with_representatives(
        records.select(_member_struct(col("record.doc_id"), "key"), fingerprint),
        max_distance,
    )
    is_representative = col("member.key") == col("leader.key")
    key_counts = assignments.groupBy(
        col("member.key").alias("key"), is_representative.alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))

    deduplicated = join_lookup(
        records, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    duplicated_representatives = duplicate_keys.filter("leads").select("key")
    if duplicated_representatives.count():
        deduplicated = deduplicated.unionByName(
            join_deduplicated_records(records, duplicated_representatives)
        )
    return deduplicated.select("record.*")
