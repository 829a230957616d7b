"""Random forest classifier for binned features. Each Spark job grows one level of every tree.

Each task builds histograms of its partition for a subset of the trees. The histograms are shuffled by tree to find
the best splits, and only the splits are collected to the driver. The histograms stay cached on the executors for one
more level to allow histogram subtraction: only the smaller sibling is counted, and the larger one is derived by
subtracting it from the parent.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from cardsift.ml.binned import (
    BinnedRows,
    BinnedTrees,
    sample_predictors,
    root_only,
    add_child_nodes,
)
from cardsift.ml.histograms import (
    BINS,
    Block,
    Origins,
    add_deep_trees,
    sample_bootstrap_counts,
    select_histograms,
    class_histograms,
    complete_histograms,
    distinct_split_conditions,
    make_rng,
    build_split_bitmaps,
    find_best_gini_splits,
    encode_top_levels,
)

# Limits task memory. A level with more nodes than this allows is processed in several jobs.
_CELLS_PER_TREE = 32_000_000
_MAX_ROWS_PER_PARTITION = 2_000_000
_MIN_PARTITIONS = 4
# Limits the lineage of the cached histograms. After this many jobs, the next builds its histograms from scratch.
_CHAINED_JOBS = 12


class BinnedForestModel(BinnedTrees):
    """Forest model whose `prediction` is the class with the highest mean probability across a row's leaves."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        accumulate = partial(
            add_deep_trees,
            tops=[
                encode_top_levels(splits, len(self.edges)) for splits, _ in self.trees
            ],
        )
        return dataset.withColumn(
            "prediction",
            self._from_sums(dataset, lambda scores: scores.argmax(1), accumulate),
        )


def forest_partition_count(n_rows: int) -> int:
    """Return the number of partitions for the binned rows.

    The count is kept low because each partition shuffles its own histograms. Parallelizing over trees uses the
    remaining cores.
    """
    return max(math.ceil(n_rows / _MAX_ROWS_PER_PARTITION), _MIN_PARTITIONS)


def _class_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


@dataclass
class _GrowingTree:
    """Training state of a single tree.

    `waiting` is the queue of nodes to split, and `has_class` marks the classes that may occur in each queued node.
    `sizes` and `parents` cover all nodes.
    """

    random: np.random.Generator
    has_class: np.ndarray
    splits: np.ndarray = field(default_factory=root_only)
    shares: list[np.ndarray] = field(default_factory=list)
    waiting: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(1, int))
    parents: np.ndarray = field(default_factory=lambda: np.full(1, -1))

    def next_nodes(self, n_predictors: int, predictor_share: float) -> np.ndarray:
        """Return the next batch of queued nodes that fits in one job's memory budget."""
        max_nodes = _CELLS_PER_TREE // (
            math.ceil(predictor_share * n_predictors) * self.has_class.shape[1] * BINS
        )
        cumulative_cells = (
            self.has_class[:max_nodes].sum(1).cumsum() * n_predictors * BINS
        )
        return self.waiting[
            : max(np.count_nonzero(cumulative_cells <= _CELLS_PER_TREE), 1)
        ]

    def to_count(
        self, nodes: np.ndarray, cached_nodes: Sequence[int]
    ) -> tuple[np.ndarray, Origins]:
        """Plan histogram subtraction for `nodes`, given the nodes whose histograms are cached.

        Returns the nodes to count directly and the origins used to derive the histograms of `nodes` from them.
        """
        siblings = np.where(nodes > 0, ((nodes - 1) ^ 1) + 1, 0)
        is_larger = self.sizes[nodes] + (nodes > siblings) > self.sizes[siblings]
        is_derived = is_larger & np.isin(self.parents[nodes], cached_nodes)
        nodes_to_count, source_indices = np.unique(
            np.where(is_derived, siblings, nodes), return_inverse=True
        )
        has_class = (
            np.concatenate(self.shares)[nodes_to_count] > 0
            if self.shares
            else self.has_class
        )
        return nodes_to_count, (
            has_class,
            source_indices,
            np.where(
                is_derived, np.searchsorted(cached_nodes, self.parents[nodes]), -1
            ),
        )

    def split(self, candidates: np.ndarray, best_splits: tuple, max_depth: int) -> None:
        """Apply the result of `find_best_gini_splits` to the nodes at the front of the queue."""
        best_candidates, thresholds, child_counts = best_splits
        self.shares = self.shares or [_class_probabilities(child_counts.sum(1))]
        to_split = np.flatnonzero((best_candidates >= 0) & (max_depth > 0))
        counts = child_counts[to_split].reshape(-1, child_counts.shape[2])
        first_child = len(self.splits)
        self.splits = add_child_nodes(
            self.splits,
            self.waiting[to_split],
            candidates[best_candidates[to_split], to_split],
            thresholds[to_split],
        )
        self.shares.append(_class_probabilities(counts))
        self.sizes = np.concatenate([self.sizes, counts.sum(1, dtype=np.int64)])
        self.parents = np.concatenate([self.parents, self.waiting[to_split].repeat(2)])
        is_splittable = (self.splits[first_child:, 3] < max_depth) & (
            np.count_nonzero(counts, axis=1) > 1
        )
        self.waiting = np.concatenate(
            [
                self.waiting[len(best_candidates) :],
                first_child + np.flatnonzero(is_splittable),
            ]
        )
        self.has_class = np.concatenate(
            [self.has_class[len(best_candidates) :], counts[is_splittable] > 0]
        )


def _find_splits(
    rows: BinnedRows,
    level_plans: Broadcast,
    previous_rdd: RDD,
    min_leaf: int,
    seed: int,
) -> RDD:
    """Return each tree's best splits and histograms to cache, keyed by tree and co-partitioned with `previous_rdd`.

    A tree's level plan holds its splits, the nodes to count and origins from `to_count`, and the remaining
    arguments of `select_histograms`.
    """
    sc = rows.blocks.context
    predictors = range(len(rows.edges))
    tree_ids = list(level_plans.value)

    def build_histogram_rdd(group_tree_ids: list[int]) -> RDD:
        def build_partition_histograms(blocks: Iterator[Block]) -> Iterator[tuple]:
            blocks, conditions = list(blocks), distinct_split_conditions(
                level_plans.value[tree_id][0] for tree_id in group_tree_ids
            )
            split_bitmaps = [
                build_split_bitmaps(bins, conditions) for _, bins, _ in blocks
            ]
            for tree_id in group_tree_ids:
                splits, nodes, (has_class, _, _), *_ = level_plans.value[tree_id]
                bootstrap_counts = (
                    sample_bootstrap_counts(make_rng(seed, tree_id, *key), len(labels))
                    for key, _, labels in blocks
                )
                yield tree_id, (
                    None,
                    class_histograms(
                        zip(blocks, bootstrap_counts),
                        splits,
                        nodes,
                        predictors,
                        has_class,
                        split_bitmaps,
                    ),
                )

        return rows.blocks.mapPartitions(build_partition_histograms)

    def find_tree_splits(grouped: tuple) -> tuple:
        tree_id, entries = grouped
        partial_histograms = [
            counts for best_splits, counts in entries if best_splits is None
        ]
        parent_histograms = next(
            (counts for best_splits, counts in entries if best_splits is not None), None
        )
        _, _, origins, candidates, has_class, keep_histograms = level_plans.value[
            tree_id
        ]
        by_predictor = complete_histograms(
            partial_histograms, origins, has_class, parent_histograms
        )
        candidate_histograms, histograms_to_cache = select_histograms(
            by_predictor, candidates, has_class, keep_histograms
        )
        return tree_id, (
            find_best_gini_splits([candidate_histograms], has_class, min_leaf),
            histograms_to_cache,
        )

    # Trees in the same task share its bitmaps, so create only enough tasks to use all cores.
    n_groups = min(
        math.ceil(sc.defaultParallelism / rows.blocks.getNumPartitions()), len(tree_ids)
    )
    histogram_rdd = sc.union(
        [build_histogram_rdd(tree_ids[group::n_groups]) for group in range(n_groups)]
    )
    n_partitions = previous_rdd.getNumPartitions()
    return (
        histogram_rdd.partitionBy(n_partitions)
        .union(previous_rdd)
        .groupByKey(n_partitions)
        .map(find_tree_splits, preservesPartitioning=True)
    )


def fit_binned_forest(
    rows: BinnedRows,
    n_classes: int,
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    predictor_share: float,
    seed: int,
) -> BinnedForestModel:
    """Fit a forest with the rows' tags as labels, bootstrapping rows per tree and sampling predictors per node."""
    if n_trees < 1 or max_depth < 0 or min_leaf < 1 or not 0 < predictor_share <= 1:
        raise ValueError(
            "A forest needs trees >= 1, max_depth >= 0, min_leaf >= 1 and 0 < predictor_share <= 1"
        )
    trees = [
        _GrowingTree(make_rng(seed, tree_id), np.ones((1, n_classes), bool))
        for tree_id in range(n_trees)
    ]
    sc = rows.blocks.context
    n_predictors = len(rows.edges)

    def build_level_plan(
        tree: _GrowingTree, nodes: np.ndarray, cached_nodes: Sequence[int]
    ) -> tuple:
        candidates = sample_predictors(
            tree.random, len(nodes), n_predictors, predictor_share
        ).T.copy()
        keep_histograms = tree.splits[nodes[0], 3] + 1 < max_depth
        return (
            tree.splits,
            *tree.to_count(nodes, cached_nodes),
            candidates,
            tree.has_class[: len(nodes)],
            keep_histograms,
        )

    def get_active_tree_ids() -> list[int]:
        return [tree_id for tree_id, tree in enumerate(trees) if len(tree.waiting)]

    while get_active_tree_ids():
        previous_rdd, cached_by_tree, broadcasts = (
            sc.emptyRDD().partitionBy(min(sc.defaultParallelism, n_trees)),
            {},
            [],
        )
        while get_active_tree_ids() and len(broadcasts) < _CHAINED_JOBS:
            nodes_by_tree = {
                tree_id: trees[tree_id].next_nodes(n_predictors, predictor_share)
                for tree_id in get_active_tree_ids()
            }
            level_plans = {
                tree_id: build_level_plan(
                    trees[tree_id], nodes, cached_by_tree.get(tree_id, ())
                )
                for tree_id, nodes in nodes_by_tree.items()
            }
            broadcasts.append(sc.broadcast(level_plans))
            current_rdd = _find_splits(
                rows, broadcasts[-1], previous_rdd, min_leaf, seed
            ).persist(StorageLevel.MEMORY_AND_DISK)
            for tree_id, best_splits in current_rdd.mapValues(
                lambda result: result[0]
            ).collect():
                trees[tree_id].split(level_plans[tree_id][3], best_splits, max_depth)
            previous_rdd.unpersist()
            previous_rdd, cached_by_tree = current_rdd, nodes_by_tree
        previous_rdd.unpersist()
        # Destroy the broadcasts only now: recomputing histograms after an executor loss could need any of them.
        for broadcast in broadcasts:
            broadcast.destroy()
    return BinnedForestModel(
        rows.edges, [(tree.splits, np.concatenate(tree.shares)) for tree in trees]
    )
