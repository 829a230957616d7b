"""Tests for random forests on binned features, which are used for large training samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, floor, lit, pmod, xxhash64

from cardsift.ml import binned_forest
from cardsift.ml.binned import bin_rows
from cardsift.ml.histograms import (
    BINS,
    sample_bootstrap_counts,
    make_rng,
    find_leaf_nodes,
)

pytestmark = pytest.mark.usefixtures("every_set_is_large")


def test_nodes_have_optimal_splits_and_correct_class_probabilities(spark, monkeypatch):
    # Limit each job to 12 nodes so that the deepest levels require multiple jobs.
    monkeypatch.setattr(binned_forest, "_CELLS_PER_TREE", 12 * 3 * 4 * BINS)
    a, b, c, noise = (
        pmod(xxhash64("id", lit(size)), lit(size)) * 1.0 for size in (8, 50, 5, 3)
    )
    columns = {
        "features": array(a, b, c),
        "tag": floor(a / 2 + b / 20 + noise / 2) % 4,
        "weight": lit(1.0),
    }
    binned_rows = bin_rows(spark.range(2_000).withColumns(columns), ["id"], 2_000, 3)
    forest = binned_forest.fit_binned_forest(
        binned_rows, 4, n_trees=2, max_depth=6, min_leaf=3, predictor_share=1, seed=7
    )
    blocks = binned_rows.blocks.collect()
    _, bins, labels = map(np.hstack, zip(*blocks))
    assert len(labels) == 2_000

    def compute_purity(*node_weights):
        class_counts = [
            np.bincount(labels, row_weights, 4) for row_weights in node_weights
        ]
        return sum(
            np.square(counts).sum() / counts.sum() if counts.sum() >= 3 else -np.inf
            for counts in class_counts
        )

    for tree, (splits, probabilities) in enumerate(forest.trees):
        weights_by_node = {
            0: np.hstack(
                [
                    sample_bootstrap_counts(make_rng(7, tree, *key), len(block_labels))
                    for key, _, block_labels in blocks
                ]
            )
        }
        assert (
            len(splits) > 63
            and weights_by_node[0].mean()
            == pytest.approx(1, abs=0.1)
            == weights_by_node[0].var()
        )
        for node, (predictor, threshold, left, depth) in enumerate(splits):
            weights = weights_by_node[node]
            assert probabilities[node] == pytest.approx(
                np.bincount(labels, weights, 4) / weights.sum()
            )
            best_purity = max(
                compute_purity(weights * (column <= i), weights * (column > i))
                for column in bins
                for i in range(BINS)
            )
            if left == node:
                assert depth == 6 or best_purity <= compute_purity(weights) + 1e-9
                assert set(find_leaf_nodes(bins, splits)[weights > 0]) == {node}
            else:
                weights_by_node[left], weights_by_node[left + 1] = weights * (
                    bins[predictor] <= threshold
                ), weights * (bins[predictor] > threshold)
                assert compute_purity(
                    weights_by_node[left], weights_by_node[left + 1]
                ) == pytest.approx(best_purity)
