"""Tests that operations on large tables avoid redundant counts, scans and shuffles. All keys are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, least, lit, nullif, raise_error

from cardsift.ml import binned_forest
from cardsift.ml.binned import BinnedRows
from cardsift.operators import lookup
from cardsift.operators.cards import with_gaps
from cardsift.sources.scratch import materialize
from tests.scenarios import disable_lookup_broadcast


def test_sibling_histogram_subtraction_produces_same_forest(spark, monkeypatch):
    rng = np.random.default_rng(0)
    sc = spark.sparkContext
    bins = rng.integers(8, size=(4, 3_001), dtype=np.uint8)
    labels = (bins[0] // 2 + bins[1] // 3 + rng.integers(2, size=3_001)).astype(
        np.uint8
    )
    binned_rows = BinnedRows(
        sc.parallelize([((0, 0), bins, labels)], 1), [list(range(7))] * 4
    )
    original_class_histograms = binned_forest.class_histograms

    def fit_and_count_histograms():
        histogram_counter = sc.accumulator(0)

        def spy_class_histograms(sample, splits, nodes, *args):
            histogram_counter.add(len(nodes))
            return original_class_histograms(sample, splits, nodes, *args)

        monkeypatch.setattr(binned_forest, "class_histograms", spy_class_histograms)
        forest = binned_forest.fit_binned_forest(
            binned_rows,
            7,
            n_trees=1,
            max_depth=10,
            min_leaf=1,
            predictor_share=0.5,
            seed=7,
        )
        return *forest.trees[0], histogram_counter.value

    splits, class_probs, n_histograms = fit_and_count_histograms()
    assert (
        splits[-1, 3] == 10
        and n_histograms <= 1 + np.count_nonzero(splits[:, 3] < 10) // 2
    )
    monkeypatch.setattr(binned_forest, "_CHAINED_JOBS", 1)
    baseline_splits, baseline_class_probs, n_baseline_histograms = (
        fit_and_count_histograms()
    )
    assert (
        n_baseline_histograms > n_histograms
        and np.array_equal(splits, baseline_splits)
        and np.array_equal(class_probs, baseline_class_probs)
    )


def test_with_gaps_evaluates_input_once_when_outline_is_provided(spark):
    columns = {"cano": least(col("id") % 50, lit(20)), "locdt": floor(col("id") / 70)}
    df = materialize(spark.range(3_000).withColumns(columns))
    row_counter = spark.sparkContext.accumulator(0)

    def count_evaluated_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    actual = with_gaps(
        df.mapInArrow(count_evaluated_rows, df.schema), ["locdt", "id"], outline=df
    ).collect()
    assert row_counter.value == 3_000
    assert sorted(actual) == sorted(with_gaps(df, ["locdt", "id"]).collect())


def test_large_lookup_without_hot_keys_prunes_unused_columns(spark):
    df = spark.range(1_000).withColumn(
        "unused", raise_error(col("id").cast("string")).cast("string")
    )
    with disable_lookup_broadcast(spark):
        matched_df = lookup.join_lookup(
            df, spark.range(0, 2_000, 2), ["id"], "left_semi"
        )
    assert sorted(row.id for row in matched_df.select("id").collect()) == list(
        range(0, 1_000, 2)
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_unmatched_string_keys_are_filtered_before_shuffle(
    spark, monkeypatch, null_safe
):
    key_col = nullif(col("id"), lit(0)).cast("string").alias("key")
    df = spark.range(5_000).select(key_col)
    lookup_df = spark.range(0, 10_000, 50).select(key_col)
    original_salted_join = lookup._salted_join
    shuffled_row_counts = []

    def spy_salted_join(candidates_df, *args):
        shuffled_row_counts.append(candidates_df.count())
        return original_salted_join(candidates_df, *args)

    def count_matched_keys():
        with disable_lookup_broadcast(spark):
            matched_df = lookup.join_lookup(
                df, lookup_df, ["key"], "left_semi", null_safe
            )
        return Counter(row.key for row in matched_df.collect())

    monkeypatch.setattr(lookup, "_salted_join", spy_salted_join)
    expected = Counter([*map(str, range(50, 5_000, 50)), *[None] * null_safe])
    assert count_matched_keys() == expected and shuffled_row_counts[-1] < 110
    # An undersized Bloom filter yields many false positives but does not change the result.
    monkeypatch.setattr(lookup, "_SIEVE_WORD_BITS", 1)
    assert count_matched_keys() == expected and shuffled_row_counts[-1] > 1_000
