"""Tests for imputing the transaction feed with random forests trained on binned features."""

from types import SimpleNamespace

import numpy as np

from cardsift.ml.binned import root_only
from cardsift.ml.forest_imputer import TARGET_COVERAGE, ForestSettings
from cardsift.ml.histograms import BINS, class_histograms, find_best_gini_splits
from cardsift.plans.cleaning.clean import load_or_fit_cleaner
from cardsift.sources.dictionary import read_field_dictionary
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import read_exports, read_feed
from tests.builders import make_edge_case_tables, write_inputs


def test_reloaded_forests_impute_feed_identically(spark, tmp_path, every_set_is_large):
    tables = make_edge_case_tables()
    tables["txn_feed"] = [
        row | dict.fromkeys(TARGET_COVERAGE) for row in tables["txn_feed"]
    ]
    input_dir = write_inputs(tmp_path / "in", **tables)
    folder = JobFolder(spark, tmp_path / "out")
    exports = read_exports(spark, input_dir)
    dictionary = read_field_dictionary(spark, input_dir)

    def impute_feed():
        cleaner = load_or_fit_cleaner(
            exports, dictionary, folder, ForestSettings(trees=3, max_depth=2)
        )
        return sorted(
            cleaner.clean(read_feed(spark, input_dir))
            .select("delivery_id", *TARGET_COVERAGE)
            .collect()
        )

    first_result = impute_feed()
    assert impute_feed() == first_result and len(first_result) == len(
        tables["txn_feed"]
    )
    for target in TARGET_COVERAGE:
        assert {row[target] for row in first_result} <= {
            row[0] for row in exports.select(target).dropna().collect()
        }


def test_binned_forests_train_concurrently():
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert ForestSettings().forests_at_once(fake_spark, 10**8) >= len(TARGET_COVERAGE)


def test_histograms_only_include_classes_present_in_node():
    block = (0, 0), np.array([[0, 0, 5]], np.uint8), np.array([7, 7, 300], np.uint16)
    has_class = np.isin(np.arange(500), [7, 300])[None]
    root = np.array([0])
    candidates = np.array([[0]])
    histograms = class_histograms(
        [(block, np.array([1, 2, 4]))], root_only(), root, candidates, has_class
    )
    assert [len(np.unpackbits(bitmap)) for bitmap, _ in histograms] == [2 * BINS]
    best_candidates, thresholds, child_counts = find_best_gini_splits(
        [histograms], has_class, 1
    )
    assert (
        best_candidates[0],
        thresholds[0],
        child_counts[0, 0, 7],
        child_counts[0, 1, 300],
        child_counts.sum(),
    ) == (0, 0, 3, 4, 7)
