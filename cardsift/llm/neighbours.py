"""Approximate nearest neighbours by cosine similarity, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector's binary code is split into m substrings, and each substring is the key of one hash table. A code within
Hamming radius r of a query is, for some table t, within (r - t) / m of it in that table's substring. Probing those
few keys therefore retrieves every such code, and the candidates are then ranked by exact cosine similarity.

Each table is sharded by key prefix. A query first searches its primary shard in each table, the one containing its own
key. The neighbours found there determine its search radius, and a second pass probes only the shards within it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from cardsift.llm.binary_codes import Coder, normalize_vectors
from cardsift.llm.training_sample import draw
from cardsift.llm.workers import prepare_workers
from cardsift.operators.lookup import join_lookup
from cardsift.sources.scratch import materialize

BLOCK_ROWS = 16_384

_SUBSTRING_BITS = 16
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard id, a block of its rows and a block of its queries; returns the matched ids and scores for each query.
SearchFunction = Callable[
    [int, pa.Table, pa.Table], list[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class Layout:
    """How codes of `n_bits` are split into hash table keys, and tables are sharded by a key prefix of `shard_bits`."""

    n_bits: int
    shard_bits: int

    @classmethod
    def for_rows(cls, n_bits: int, n_rows: int, block_rows: int) -> "Layout":
        min_key_bits = n_bits // math.ceil(n_bits / _SUBSTRING_BITS)
        return cls(
            n_bits, min(min_key_bits, (max(n_rows - 1, 0) // block_rows).bit_length())
        )

    @property
    def n_tables(self) -> int:
        return math.ceil(self.n_bits / _SUBSTRING_BITS)

    def bits(self, table: int) -> range:
        return range(
            self.n_bits * table // self.n_tables,
            self.n_bits * (table + 1) // self.n_tables,
        )

    def mask(self, table: int) -> np.uint64:
        return np.uint64(sum(1 << bit for bit in self.bits(table)))

    def shard(self, codes: np.ndarray, table: int) -> np.ndarray:
        """Return the shard id of each code in `table`: the table index followed by the key prefix."""
        prefix = (codes >> (self.bits(table).stop - self.shard_bits)) & (
            2**self.shard_bits - 1
        )
        return prefix.astype(np.int64) | (table << self.shard_bits)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` of `vec_id`, `embedding` and `code`, with their encoder and shard layout."""

    rows: DataFrame
    coder: Coder
    layout: Layout
    block_rows: int


@cache
def _masks_by_popcount(n_bits: int) -> list[np.ndarray]:
    """Return all masks of `n_bits` bits, grouped by their number of set bits."""
    masks = np.arange(2**n_bits)
    return [
        masks[np.bitwise_count(masks) == popcount] for popcount in range(n_bits + 1)
    ]


class ShardTable:
    """A hash table of one shard's codes, indexed by the key bits after the shard prefix."""

    def __init__(self, layout: Layout, shard: int, codes: np.ndarray):
        self.layout = layout
        self.shard = shard
        self.table = shard >> layout.shard_bits
        self.key_bits = len(layout.bits(self.table)) - layout.shard_bits
        self.other_masks = {
            table: layout.mask(table)
            for table in range(layout.n_tables)
            if table != self.table
        }
        self.order = np.argsort(self._key(codes), kind="stable")
        self.codes = codes[self.order]
        self.sizes = np.bincount(self._key(codes), minlength=2**self.key_bits)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _key(self, codes: np.ndarray) -> np.ndarray:
        return (
            (codes >> self.layout.bits(self.table).start) & (2**self.key_bits - 1)
        ).astype(np.int64)

    def rings(self, code: np.uint64) -> list[tuple[int, np.ndarray]]:
        """Return the probe sequence for `code` as (minimum search radius, key XOR masks) pairs, nearest first."""
        prefix_distance = int(
            self.layout.shard(code, self.table) ^ self.shard
        ).bit_count()
        mask_groups = enumerate(_masks_by_popcount(self.key_bits), prefix_distance)
        return [
            (distance * self.layout.n_tables + self.table, flip_masks)
            for distance, flip_masks in mask_groups
        ]

    def probe(
        self, code: np.uint64, ring: tuple[int, np.ndarray], radius: int
    ) -> np.ndarray:
        """Return the row indices in `ring` within `radius` of `code`, skipping rows that another table probes first."""
        min_radius, flip_masks = ring
        keys = self._key(code) ^ flip_masks
        sizes = self.sizes[keys]
        candidates = np.repeat(
            self.starts[keys] - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        diff_bits = self.codes[candidates] ^ code
        is_match = np.bitwise_count(diff_bits) <= radius
        for table, mask in self.other_masks.items():
            is_match &= (
                np.bitwise_count(diff_bits & mask) * self.layout.n_tables + table
                > min_radius
            )
        return self.order[candidates[is_match]]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores by descending score, breaking ties by lowest id."""
    if len(scores) > k:
        is_top_k = scores >= np.partition(scores, -k)[-k]
        if len(set(ids[is_top_k].tolist())) >= k:
            ids, scores = ids[is_top_k], scores[is_top_k]
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _cosine_similarities(unit_vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, einsum rounds the same way at every row position, so equal vectors tie exactly.
    return np.einsum("ij,j->i", unit_vectors, query).clip(-1, 1)


def _make_multi_probe_search(
    coder: Coder, layout: Layout, k: int, confidence: float
) -> SearchFunction:
    def search(
        shard: int, rows: pa.Table, queries: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        ids = rows["vec_id"].to_numpy()
        unit_vectors = normalize_vectors(rows["embedding"])
        table = ShardTable(layout, shard, rows["code"].to_numpy().view(np.uint64))

        def find_top_k(
            query_id: int, query: np.ndarray, code: np.uint64, min_score: float
        ) -> tuple[np.ndarray, np.ndarray]:
            top_ids, scores = ids[:0], np.empty(0)
            radius = coder.radius(query, min_score, confidence)
            for ring in table.rings(code):
                if ring[0] > radius:
                    break
                hits = table.probe(code, ring, radius)
                hit_scores = _cosine_similarities(unit_vectors[hits], query)
                is_match = (hit_scores >= min_score) & (ids[hits] != query_id)
                if is_match.any():
                    top_ids = np.append(top_ids, ids[hits[is_match]])
                    scores = np.append(scores, hit_scores[is_match])
                    top_ids, scores = _top_k(top_ids, scores, k)
                    if len(top_ids) == k:
                        min_score = scores[-1]
                        radius = coder.radius(query, min_score, confidence)
            return top_ids, scores

        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        codes = queries["code"].to_numpy().view(np.uint64)
        return list(
            map(
                find_top_k,
                query_ids,
                normalize_vectors(queries["embedding"]),
                codes,
                min_scores,
            )
        )

    return search


def _make_brute_force_search(k: int) -> SearchFunction:
    def search(
        _: int, rows: pa.Table, queries: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        ids = rows["vec_id"].to_numpy()
        unit_vectors = normalize_vectors(rows["embedding"])
        query_rows = zip(
            queries["vec_id"].to_numpy(), normalize_vectors(queries["embedding"])
        )
        return [
            _top_k(
                ids[ids != query_id],
                _cosine_similarities(unit_vectors, query)[ids != query_id],
                k,
            )
            for query_id, query in query_rows
        ]

    return search


def _search_blocks(
    rows: DataFrame, queries: DataFrame, search: SearchFunction
) -> DataFrame:
    """Hash-partition each `shard` into `row_blocks` and its queries into `query_blocks`; search every block pair."""

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted = df.withColumn(
            f"{side}_block", pmod(xxhash64("vec_id", "embedding"), f"{side}_blocks")
        )
        other_block_ids = sequence(lit(0).cast("long"), col(f"{other_side}_blocks") - 1)
        replicated = salted.withColumn(f"{other_side}_block", explode(other_block_ids))
        return replicated.drop("row_blocks", "query_blocks").groupBy(
            "shard", "row_block", "query_block"
        )

    def search_block_pair(
        key: tuple, row_block: pa.Table, query_block: pa.Table
    ) -> pa.Table:
        if not row_block.num_rows or not query_block.num_rows:
            return _MATCH_SCHEMA.empty_table()
        ids, scores = zip(*search(key[0].as_py(), row_block, query_block))
        query_ids = np.repeat(query_block["vec_id"].to_numpy(), list(map(len, ids)))
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_MATCH_SCHEMA,
        )

    block_pairs = group_by_block_pair(rows, "row", "query").cogroup(
        group_by_block_pair(queries, "query", "row")
    )
    return block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score double"
    )


def _search_shards(
    rows: DataFrame, queries: DataFrame, search: SearchFunction, block_rows: int
) -> DataFrame:
    """Run `search` on the rows and queries of each `shard`, split into blocks of at most about `block_rows`."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("shard").agg(ceil(count("*") / block_rows).alias(alias))

    block_counts = materialize(
        count_blocks(rows, "row_blocks").join(
            count_blocks(queries, "query_blocks"), "shard"
        )
    )
    return _search_blocks(
        *(join_lookup(df, block_counts, ["shard"], "inner") for df in (rows, queries)),
        search,
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    best_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    vectors: DataFrame, n_dimensions: int | None = None
) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = vectors.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    return (
        rows if n_dimensions is None else rows.filter(size("embedding") == n_dimensions)
    )


def _encode_vectors(vectors: DataFrame, coder: Coder) -> DataFrame:
    """Deduplicate the valid vectors, add their binary `code` and materialize the result."""
    prepare_workers(vectors.sparkSession)

    @arrow_udf("long")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(coder.codes(normalize_vectors(embeddings)))

    return materialize(
        _filter_valid_vectors(vectors, len(coder.centre))
        .distinct()
        .withColumn("code", encode("embedding"))
    )


def _primary_shards(layout: Layout) -> Column:
    def get_shard_id(table: int) -> Column:
        shifted = shiftrightunsigned(
            "code", layout.bits(table).stop - layout.shard_bits
        )
        return shifted.bitwiseAND(2**layout.shard_bits - 1).bitwiseOR(
            table << layout.shard_bits
        )

    return array(*map(get_shard_id, range(layout.n_tables)))


def _additional_probe_shards(coder: Coder, layout: Layout, confidence: float) -> Column:
    """Return the non-primary shards within the search radius implied by a query's minimum score, `floor`."""

    def find_shards_in_radius(
        query: np.ndarray, code: np.uint64, min_score: float
    ) -> np.ndarray:
        radius = coder.radius(query, min_score, confidence)
        shards = [
            layout.shard(code, table) ^ flip_masks
            for table in range(layout.n_tables)
            for flip_masks in _masks_by_popcount(layout.shard_bits)[
                1 : (radius - table) // layout.n_tables + 1
            ]
        ]
        return np.concatenate([np.empty(0, np.int64), *shards])

    @arrow_udf("array<long>")
    def route_queries(
        embeddings: pa.Array, codes: pa.Array, min_scores: pa.Array
    ) -> pa.Array:
        shards = map(
            find_shards_in_radius,
            normalize_vectors(embeddings),
            codes.to_numpy().view(np.uint64),
            min_scores.to_numpy(),
        )
        return pa.array(list(shards), pa.list_(pa.int64()))

    return route_queries("embedding", "code", "floor")


def build_index(
    vectors: DataFrame,
    max_sample: int = 10_000,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> VectorIndex:
    """Fit the rotation on at most about `max_sample` rows of `vec_id` and `embedding`, then encode all rows.

    A row is skipped if its id is null, or its vector is null, zero, has a null or non-finite component, or does not
    have the most common dimension (the larger on a tie). Rows are deduplicated, and other columns are ignored.
    No task holds much more than `block_rows` rows and as many queries at a time.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    n_rows, n_dimensions = length_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 1)
    is_sampled = draw(lit(seed), "embedding") * n_rows < max_sample
    sample = (
        _filter_valid_vectors(vectors, n_dimensions)
        .filter(is_sampled)
        .select("embedding")
        .distinct()
    )
    train_vectors = (
        sample.withColumn("lot", xxhash64("embedding"))
        .toArrow()
        .sort_by("lot")["embedding"]
    )
    coder = Coder.fit(
        (
            normalize_vectors(train_vectors)
            if len(train_vectors)
            else np.zeros((1, n_dimensions))
        ),
        seed,
    )
    return VectorIndex(
        _encode_vectors(vectors, coder),
        coder,
        Layout.for_rows(coder.n_bits, n_rows, block_rows),
        block_rows,
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, confidence: float = 0.95
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    The search radius is chosen to include, with the given `confidence`, a vector as close as the query's k-th
    neighbour. Recall is typically above `confidence`; at 1 the search is exact.

    `queries` has the same columns as the indexed table, and invalid rows are skipped in the same way. A query never
    matches its own id, and gets all other rows if there are fewer than `k`. Ties are broken by lowest id. Different
    vectors that share an id count as one query or one neighbour, with the best score among them.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    coder, layout = index.coder, index.layout
    search = _make_multi_probe_search(coder, layout, k, confidence)
    rows = index.rows.withColumn("shard", explode(_primary_shards(layout)))
    queries = _encode_vectors(queries, coder)

    primary_probes = queries.withColumn("floor", lit(-math.inf)).withColumn(
        "shard", explode(_primary_shards(layout))
    )
    primary_matches = _rank_matches(
        _search_shards(rows, primary_probes, search, index.block_rows), k
    )
    if not layout.shard_bits:
        return primary_matches

    primary_matches = materialize(primary_matches)
    min_scores = primary_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    bounded_queries = queries.join(min_scores, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    routed_queries = materialize(
        bounded_queries.withColumn(
            "shards", _additional_probe_shards(coder, layout, confidence)
        )
    )
    additional_probes = routed_queries.withColumn("shard", explode("shards")).drop(
        "shards"
    )
    return _rank_matches(
        primary_matches.drop("rank").unionByName(
            _search_shards(rows, additional_probes, search, index.block_rows)
        ),
        k,
    )


def find_exact_neighbours(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Compute the exact result that `find_nearest_neighbours` approximates, using a blocked brute-force search."""
    valid_queries = _filter_valid_vectors(queries, len(index.coder.centre)).distinct()
    row_blocks, query_blocks = (
        lit(df.count() // index.block_rows + 1) for df in (index.rows, valid_queries)
    )
    block_columns = {
        "shard": lit(0),
        "row_blocks": row_blocks,
        "query_blocks": query_blocks,
    }
    return _rank_matches(
        _search_blocks(
            index.rows.withColumns(block_columns),
            valid_queries.withColumns(block_columns),
            _make_brute_force_search(k),
        ),
        k,
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `approximate`, or 1 if `exact` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]
