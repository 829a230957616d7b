"""Tests for training set partitioning and memory-based limits on concurrent model fits."""

import time
from types import SimpleNamespace

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import lit

from cardsift.ml import training
from cardsift.ml.forest_imputer import ForestSettings
from cardsift.plans.cleaning.clean import clean_transactions
from cardsift.plans.cleaning.imputers import forest_imputer_check
from cardsift.plans.modelling.evaluation import backtest_by_week

SMALL_FOREST = ForestSettings(trees=3, max_depth=3)


def test_partition_count_scales_with_training_set_size(spark):
    df = spark.range(1_000).withColumn("label", lit(0))
    row_counts = (100, 100_000, 1_000_000, 10_000_000, 60_000_000)
    partition_counts = [
        training.build_training_set(df, ["id"], n_rows).rdd.getNumPartitions()
        for n_rows in row_counts
    ]
    assert partition_counts == [1, 4, 12, 12, 60]


def test_max_concurrent_fits_decreases_as_row_count_grows():
    spark_stub = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=12))
    assert [
        training.max_concurrent_fits(spark_stub, n_rows, 17)
        for n_rows in (0, 10**6, 10**7, 10**8)
    ] == [16, 16, 2, 1]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (clean_transactions, {"forest": SMALL_FOREST}),
        (forest_imputer_check, {"forest": SMALL_FOREST}),
        (backtest_by_week, {"trees": 1}),
    ],
)
def test_fits_run_sequentially_when_memory_is_limited(
    spark, awkward_dir, monkeypatch, job, options
):
    original_fit, intervals = JavaEstimator._fit, []

    def timed_fit(self, df):
        start = time.monotonic()
        model = original_fit(self, df)
        intervals.append((start, time.monotonic()))
        return model

    monkeypatch.setattr(JavaEstimator, "_fit", timed_fit)
    monkeypatch.setattr(training, "_CACHE_BYTES_PER_CORE", 1)
    job(spark, awkward_dir, **options)
    assert len(intervals) > 1 and all(
        end <= start for (_, end), (start, _) in zip(intervals, intervals[1:])
    )
