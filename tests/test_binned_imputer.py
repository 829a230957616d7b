"""Tests for imputing a single field with a random forest trained on binned features."""

import numpy as np
import pytest
from pyspark import SparkContext

from cardsift.ml.binned import root_only, add_child_nodes
from cardsift.ml.forest_imputer import ForestSettings
from cardsift.ml.histograms import BINS, add_deep_trees, encode_top_levels
from cardsift.plans.cleaning.imputers import impute_field
from tests.builders import make_transaction, write_inputs
from tests.comparison import index_by_row_key


def test_imputation_is_independent_of_parallelism_and_row_order(
    spark, tmp_path, monkeypatch, every_set_is_large
):
    rows = [
        make_transaction(row_ord=i, conam=float(i), mcc=i // 300) for i in range(1_200)
    ]

    def run_imputation(parallelism, input_rows):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        input_dir = write_inputs(tmp_path / str(parallelism), txn_labelled=input_rows)
        return index_by_row_key(
            impute_field(
                spark, input_dir, "mcc", 1.0, ForestSettings(3, 3, predictor_share=1)
            )
        )

    baseline = run_imputation(1, rows)
    assert (
        baseline.equals(run_imputation(6, rows[::-1]))
        and (baseline.predicted_code == baseline.recorded_code).mean() > 0.9
    )


@pytest.mark.parametrize(
    ("depth", "n_rows"), [(0, 5), (3, 0), (3, 1), (8, 203), (12, 203)]
)
def test_bitmap_traversal_matches_recursive_traversal(depth, n_rows):
    rng, splits = np.random.default_rng(0), root_only()
    for level in range(depth):
        nodes = np.delete(np.flatnonzero(splits[:, 3] == level), slice(2, None, 7))
        splits = add_child_nodes(
            splits,
            nodes,
            rng.integers(5, size=len(nodes)),
            rng.integers(31, size=len(nodes)),
        )
    bins = rng.integers(BINS, size=(5, n_rows), dtype=np.uint8)
    values = rng.random((len(splits), 3))

    def find_leaf(row, node=0):
        predictor, threshold, left, _ = splits[node]
        return (
            node
            if left == node
            else find_leaf(row, left + (row[predictor] > threshold))
        )

    sums = add_deep_trees(
        np.zeros((n_rows, 3)),
        bins,
        [(splits, values)] * 2,
        [encode_top_levels(splits, 5)] * 2,
    )
    assert np.array_equal(sums, 2 * values[[find_leaf(row) for row in bins.T]])
