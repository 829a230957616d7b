"""Executor-side routines for blocks of binned rows: tree traversal and histograms by node, class and bin.

A block is `(key, bins, tags)`, with `bins` indexed by predictor and row, and one tag per row. A tree is
`(splits, values)`, both indexed by node in level order. Each row of `splits` holds the predictor, threshold (the
last bin that goes left), left child and depth. The right child directly follows the left child. A leaf is its own
left child and routes every row left.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

Block = tuple[tuple[int, int], np.ndarray, np.ndarray]
Tree = tuple[np.ndarray, np.ndarray]
SparseCounts = tuple[np.ndarray, np.ndarray]
NodeCounts = tuple[np.ndarray, list[SparseCounts]]
Origins = tuple[np.ndarray, np.ndarray, np.ndarray]
Bundle = dict[int, int]
TopLevels = tuple[list[np.ndarray], np.ndarray]

BINS = 32
# Up to this many nodes, evaluating every split on all rows is faster than looking up each row's split.
_N_TOP_NODES = 31
# With bitmaps (one bit per row), the same holds for this many levels, and a row's decision path fits in a byte.
_BITMAP_LEVELS = 8
# Multiples of this step sum exactly, so results do not depend on task completion order.
_QUANTIZATION_STEP = 2.0**-20
# Maximum number of bin combinations for predictors that share a joint histogram, built in one pass over the rows.
_JOINT_CELLS = 2 * BINS**2


def to_feature_matrix(features: pa.Array, n_predictors: int) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, n_predictors).T


def to_bins(features: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(*pair)
            for pair in zip(edges, to_feature_matrix(features, len(edges)))
        ],
        np.uint8,
    )


def make_rng(seed: int, *stream_keys: int) -> np.random.Generator:
    return np.random.default_rng([len(stream_keys), *stream_keys, seed % 2**64])


def _traverse_top_nodes(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return a uint8 node index per row: its leaf, or the first node it reaches beyond the top `_N_TOP_NODES`."""
    subtree_results = {}
    for node, (predictor, threshold, left, _) in reversed(
        list(enumerate(splits[:_N_TOP_NODES].tolist()))
    ):
        if left != node:
            left_result, right_result = (
                subtree_results.pop(child, np.uint8(child))
                for child in (left, left + 1)
            )
            subtree_results[node] = (bins[predictor] > threshold).view(np.uint8)
            subtree_results[node] *= left_result ^ right_result
            subtree_results[node] ^= left_result
    return subtree_results[0] if subtree_results else np.zeros(bins.shape[1], np.uint8)


def _descend_to_leaves(
    bins: np.ndarray,
    splits: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the leaves that `rows` reach from `nodes`, which must be leaves or at least `depth` levels deep."""
    predictors, thresholds, left_children, depths = splits.T.astype(np.intp, order="C")
    offsets = predictors * bins.shape[1]
    thresholds = thresholds.astype(np.uint8)
    for _ in range(depth, depths[-1]):
        nodes = left_children.take(nodes) + (
            bins.take(offsets.take(nodes) + rows) > thresholds.take(nodes)
        )
    return nodes


def find_leaf_nodes(
    bins: np.ndarray, splits: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index of every row, or only of `rows` if given."""
    nodes = _traverse_top_nodes(bins, splits)
    nodes = (nodes if rows is None else nodes.take(rows)).astype(np.intp)
    if len(splits) <= _N_TOP_NODES:
        return nodes
    return _descend_to_leaves(
        bins,
        splits,
        np.arange(len(nodes)) if rows is None else rows,
        nodes,
        splits[_N_TOP_NODES, 3],
    )


def add_trees(sums: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """Add each row's leaf values to `sums` in place."""
    for splits, values in trees:
        sums += values.take(find_leaf_nodes(bins, splits), 0)
    return sums


def encode_top_levels(splits: np.ndarray, n_predictors: int) -> TopLevels:
    """Index a tree's top levels by decision path, using one bit per branch.

    Returns the split condition IDs at each level and the node where each path ends.
    """
    condition_ids, nodes = [], np.zeros(1, np.intp)
    for _ in range(min(splits[-1, 3], _BITMAP_LEVELS)):
        predictors, thresholds, left_children = splits[nodes, :3].T.astype(np.intp)
        condition_ids.append(thresholds * n_predictors + predictors)
        nodes = np.concatenate([left_children, left_children + (thresholds < BINS)])
    return condition_ids, nodes


def distinct_split_conditions(trees: Iterable[np.ndarray]) -> set[tuple[int, int]]:
    """Return the distinct (predictor, threshold) pairs in the top levels of `trees`, given as `splits` arrays."""
    return {
        tuple(condition)
        for splits in trees
        for condition in splits[splits[:, 3] < _BITMAP_LEVELS, :2].tolist()
    }


def build_split_bitmaps(
    bins: np.ndarray, conditions: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Build a bitmap of the rows that each split condition routes right, indexed by its `encode_top_levels` ID."""
    bitmaps = np.empty((BINS + 1, len(bins), math.ceil(bins.shape[1] / 8)), np.uint8)
    for predictor, threshold in conditions:
        bitmaps[threshold, predictor] = np.packbits(bins[predictor] > threshold)
    return bitmaps.reshape(-1, bitmaps.shape[2])


def _compute_decision_paths(
    passing: np.ndarray, condition_ids: Sequence[np.ndarray], n_rows: int
) -> np.ndarray:
    """Return each row's decision path through a tree's top levels, using the block's split bitmaps in `passing`."""
    path_bitmaps = np.empty((2 ** len(condition_ids), passing.shape[1]), np.uint8)
    paths = np.zeros(n_rows, np.uint8)
    path_bitmaps[0] = 0xFF
    for level in condition_ids:
        left = path_bitmaps[: len(level)]
        right = path_bitmaps[len(level) : 2 * len(level)]
        left ^= np.bitwise_and(left, passing.take(level, 0, right, "clip"), out=right)
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows) * np.uint8(
            len(level)
        )
    return paths


def add_deep_trees(
    sums: np.ndarray, bins: np.ndarray, trees: Iterable[Tree], tops: Iterable[TopLevels]
) -> np.ndarray:
    """Add leaf values to `sums` like `add_trees`, optimized for many deep trees.

    `tops` holds each tree's `encode_top_levels` output. Every possible split condition is precomputed as a bitmap.
    """
    rows = np.arange(len(sums))
    bitmaps = np.concatenate(
        [np.packbits(bins > threshold, 1) for threshold in range(BINS + 1)]
    )
    for (splits, values), (condition_ids, end_nodes) in zip(trees, tops):
        sums += values.take(
            _descend_to_leaves(
                bins,
                splits,
                rows,
                end_nodes.take(
                    _compute_decision_paths(bitmaps, condition_ids, len(rows))
                ),
                len(condition_ids),
            ),
            0,
        )
    return sums


def _node_positions(splits: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    positions = np.full(len(splits), -1)
    positions[nodes] = np.arange(len(nodes))
    return positions


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def loss_sums(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the total log loss for each of the two classes, on MLlib's scale."""
    return np.bincount(
        labels, _quantize(2 * np.logaddexp(0, (2.0 - 4.0 * labels) * margins)), 2
    )


def residuals(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the pseudo-residuals: the negative gradient of each row's loss with respect to its margin."""
    return _quantize(4.0 * labels - 4 / (1 + np.exp(np.minimum(-2 * margins, 700))))


def select_rows_in_nodes(
    bins: np.ndarray, splits: np.ndarray, nodes: np.ndarray, is_sampled: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sampled rows that reach one of `nodes`, and the position of each row's node in `nodes`."""
    if len(splits) <= _N_TOP_NODES:
        leaves = _traverse_top_nodes(bins, splits)
        rows = np.flatnonzero(
            is_sampled
            & reduce(np.logical_or, (leaves == node for node in nodes.tolist()))
        )
        return rows, _node_positions(splits, nodes).take(leaves.take(rows))
    rows = np.flatnonzero(is_sampled)
    positions = _node_positions(splits, nodes).take(find_leaf_nodes(bins, splits, rows))
    matched = np.flatnonzero(positions >= 0)
    return rows.take(matched), positions.take(matched)


def bundle_predictors(n_bins: Sequence[int]) -> list[Bundle]:
    """Group predictors into bundles that share a joint histogram. A bundle maps predictors to their number of bins."""
    bundles = []
    for predictor, size in sorted(enumerate(n_bins), key=lambda pair: -pair[1]):
        eligible_bundles = [
            bundle
            for bundle in bundles
            if math.prod(bundle.values()) * size <= _JOINT_CELLS
        ]
        if eligible_bundles and size > 1:
            eligible_bundles[0][predictor] = size
        else:
            bundles.append({predictor: size})
    return bundles


def init_joint_histograms(bundles: Sequence[Bundle], n_groups: int) -> list[np.ndarray]:
    """Create an empty joint histogram for each bundle, indexed by group and by each predictor's bin.

    The real part holds the row count and the imaginary part holds the target sum.
    """
    return [np.zeros((n_groups, *bundle.values()), complex) for bundle in bundles]


def update_joint_histograms(
    joint_histograms: Sequence[np.ndarray],
    bundles: Sequence[Bundle],
    bins: np.ndarray,
    groups: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Accumulate rows in place into the histograms from `init_joint_histograms`."""
    increments = np.ones(len(targets), complex)
    increments.imag, groups = targets, groups.astype(
        np.min_scalar_type(len(joint_histograms[0]) * _JOINT_CELLS)
    )
    for joint, bundle in zip(joint_histograms, bundles):
        flat_indices = groups
        for predictor, size in bundle.items():
            flat_indices = flat_indices * size + bins[predictor]
        np.add.at(joint.reshape(-1), flat_indices.astype(np.intp), increments)


def residual_histograms(
    joint_histograms: Sequence[np.ndarray], bundles: Sequence[Bundle]
) -> np.ndarray:
    """Marginalize joint histograms into an array indexed by group, statistic (count, target sum), predictor and bin."""
    histograms = np.zeros(
        (len(joint_histograms[0]), sum(map(len, bundles)), BINS), complex
    )
    for joint, bundle in zip(joint_histograms, bundles):
        for predictor, size in bundle.items():
            joint = joint.reshape(len(joint), size, -1)
            histograms[:, predictor, :size], joint = joint.sum(2), joint.sum(1)
    return np.stack([histograms.real, histograms.imag], 1)


def _build_poisson_table() -> np.ndarray:
    scaled_cdf = np.rint(
        2**16 * np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
    ).astype(int)
    return np.repeat(
        np.arange(len(scaled_cdf), dtype=np.uint8), np.diff(scaled_cdf, prepend=0)
    )


_POISSON_TABLE = _build_poisson_table()


def sample_bootstrap_counts(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    """Sample each row's bootstrap count from a Poisson(1) distribution, using a lookup table."""
    return _POISSON_TABLE.take(
        rng.bit_generator.random_raw(math.ceil(n_rows / 4)).view(np.uint16)[:n_rows]
    )


def _to_sparse_counts(counts: np.ndarray) -> SparseCounts:
    nonzero_counts = counts.compress(is_nonzero := counts.reshape(-1) > 0)
    return np.packbits(is_nonzero), nonzero_counts.astype(
        np.min_scalar_type(-1 - nonzero_counts.max(initial=0))
    )


def _sum_sparse_counts(
    partial_counts: Iterable[SparseCounts], n_hist_rows: int
) -> np.ndarray:
    counts = np.zeros((n_hist_rows, BINS), np.int64)
    for bitmap, nonzero_counts in partial_counts:
        counts.reshape(-1)[
            np.flatnonzero(np.unpackbits(bitmap).view(bool))
        ] += nonzero_counts
    return counts


def _histogram_row_indices(has_class: np.ndarray) -> np.ndarray:
    """Map each (node, class) pair to its histogram row of `BINS` cells, or to -1 if it has none."""
    return np.where(has_class, has_class.cumsum().reshape(has_class.shape) - 1, -1)


def class_histograms(
    drawn: Iterable[tuple[Block, np.ndarray]],
    splits: np.ndarray,
    nodes: np.ndarray,
    predictors: Sequence[int],
    has_class: np.ndarray,
    passing: Sequence[np.ndarray] = (),
) -> list[SparseCounts]:
    """Build histograms by node, class and bin from the (block, bootstrap counts) pairs in `drawn`.

    Returns one sparse histogram per predictor: a bitmap of non-zero cells and their counts. A node has cells only
    for the classes marked in `has_class`, of which deep nodes have few. To reuse split bitmaps across trees, pass
    each block's `build_split_bitmaps` output in `passing`.
    """
    counts = np.zeros((len(predictors), np.count_nonzero(has_class) * BINS), np.int32)
    cell_offsets = _histogram_row_indices(has_class) * BINS
    n_classes = has_class.shape[1]
    node_positions = _node_positions(splits, nodes)
    for block_index, ((_, bins, labels), weights) in enumerate(drawn):
        if not block_index:
            condition_ids, end_nodes = encode_top_levels(splits, len(bins))
            is_candidate_path = (node_positions[end_nodes] >= 0) | (
                splits[end_nodes, 2] != end_nodes
            )
        bitmaps = (
            passing[block_index]
            if passing
            else build_split_bitmaps(bins, distinct_split_conditions([splits]))
        )
        paths = _compute_decision_paths(bitmaps, condition_ids, len(labels))
        rows = np.flatnonzero(is_candidate_path.take(paths) & (weights > 0))
        positions = node_positions.take(
            _descend_to_leaves(
                bins, splits, rows, end_nodes.take(paths.take(rows)), len(condition_ids)
            )
        )
        if splits[-1, 3] > len(condition_ids):
            rows, positions = rows.compress(
                is_matched := positions >= 0
            ), positions.compress(is_matched)
        offsets = cell_offsets.take(positions * n_classes + labels.take(rows))
        weights = weights.take(rows).astype(np.int32)
        for histogram, predictor in zip(counts, predictors):
            np.add.at(histogram, offsets + bins[predictor].take(rows), weights)
    return [_to_sparse_counts(histogram) for histogram in counts]


def complete_histograms(
    partial_histograms: Iterable[list[SparseCounts]],
    origins: Origins,
    has_class: np.ndarray,
    parent_histograms: NodeCounts | None,
) -> Iterator[np.ndarray]:
    """Merge partial `class_histograms` results and derive the remaining nodes by histogram subtraction.

    Yields one array per predictor, with a row for each (node, class) pair marked in `has_class`.

    `origins` holds the class mask used to build the partial histograms, plus a source and a parent index per node.
    For a directly counted node, these are its own index among the counted nodes and -1. For a derived node, they
    are its sibling's index among the counted nodes and its parent's index in `parent_histograms`.
    """
    (source_has_class, source_indices, parent_indices), (node, label) = (
        origins,
        np.nonzero(has_class),
    )
    source_rows = _histogram_row_indices(source_has_class)[source_indices[node], label]
    derived_rows = np.flatnonzero(parent_indices[node] >= 0)
    if len(derived_rows):
        parent_has_class, sparse_parent_counts = parent_histograms
        parent_rows = _histogram_row_indices(parent_has_class)[
            parent_indices[node[derived_rows]], label[derived_rows]
        ]
    for predictor, partial_counts in enumerate(zip(*partial_histograms)):
        # The extra all-zero row (index -1) is used for classes that are absent from the sibling.
        counts = _sum_sparse_counts(
            partial_counts, np.count_nonzero(source_has_class) + 1
        ).take(source_rows, 0)
        if len(derived_rows):
            parent_counts = _sum_sparse_counts(
                [sparse_parent_counts[predictor]], np.count_nonzero(parent_has_class)
            )
            counts[derived_rows] = parent_counts.take(parent_rows, 0) - counts.take(
                derived_rows, 0
            )
        yield counts


def select_histograms(
    by_predictor: Iterable[np.ndarray],
    candidates: np.ndarray,
    has_class: np.ndarray,
    keep: bool,
) -> tuple[list[SparseCounts], NodeCounts]:
    """Select the candidate predictors' histograms from the output of `complete_histograms`.

    Each row of `candidates` specifies one predictor per node and produces one histogram. If `keep` is true, the
    second result holds the histograms of all predictors, for deriving child histograms by subtraction.
    """
    candidates = candidates.take(np.nonzero(has_class)[0], 1)
    histograms_to_cache = []
    selected = np.empty((*candidates.shape, BINS), np.int64)
    for predictor, counts in enumerate(by_predictor):
        candidate, hist_row = np.nonzero(candidates == predictor)
        selected[candidate, hist_row] = counts.take(hist_row, 0)
        if keep:
            histograms_to_cache.append(_to_sparse_counts(counts))
    return [_to_sparse_counts(counts) for counts in selected], (
        has_class,
        histograms_to_cache,
    )


def find_best_gini_splits(
    partial_histograms: Iterable[list[SparseCounts]],
    has_class: np.ndarray,
    min_leaf: int,
) -> tuple:
    """Find the split that most reduces each node's Gini impurity, given all `class_histograms` of one tree.

    Returns each node's best candidate index (-1 if no split reduces impurity), its threshold, and the class counts
    of its two children.
    """
    (n_nodes, n_classes), (node, label) = has_class.shape, np.nonzero(has_class)
    best_purity = np.zeros(n_nodes)
    best_candidates = np.full(n_nodes, -1)
    thresholds = np.zeros(n_nodes, int)
    child_counts = np.zeros((n_nodes, 2, n_classes), np.int64)
    node_offsets = np.flatnonzero(np.diff(node, prepend=-1))
    for candidate, partial_counts in enumerate(zip(*partial_histograms)):
        left = _sum_sparse_counts(partial_counts, len(node)).cumsum(1).astype(float)
        if not candidate:
            child_counts[node, 0, label] = totals = left[:, -1]
            size = np.add.reduceat(totals, node_offsets)
            sum_squares = np.add.reduceat(np.square(totals), node_offsets)
            best_purity = sum_squares / np.maximum(size, 1) * (1 + 1e-12)
        right, purity = left[:, -1:] - left, 0
        for child in (left, right):
            size = np.add.reduceat(child, node_offsets)
            sum_squares = np.add.reduceat(np.square(child), node_offsets)
            purity += np.where(
                size >= min_leaf, sum_squares / np.maximum(size, 1), -np.inf
            )
        is_better = purity.max(1) > best_purity
        best_purity[is_better], best_candidates[is_better] = (
            purity.max(1)[is_better],
            candidate,
        )
        thresholds[is_better] = purity.argmax(1)[is_better]
        changed = np.flatnonzero(is_better[node])
        for child_index, child in enumerate((left, right)):
            child_counts[node[changed], child_index, label[changed]] = child[
                changed, thresholds[node[changed]]
            ]
    return (
        best_candidates,
        thresholds,
        child_counts.astype(np.min_scalar_type(child_counts.max())),
    )
