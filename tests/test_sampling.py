import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from cardsift.operators import sampling
from cardsift.operators.sampling import (
    is_in_sample,
    sample_share,
    assign_stratified_fold,
)
from cardsift.plans.missing.overview import sample_null_check
from tests.comparison import to_pandas


def ids_of(df):
    return {row.id for row in df.collect()}


def assert_uniform_sample(population_pdf, sampled_row_ords):
    """Assert that sample counts per day, label and card are within sampling error of their expected values."""
    is_sampled = population_pdf.row_ord.isin(sampled_row_ords)
    for column in ("locdt", "label", "cano"):
        expected = population_pdf.groupby(column).size() * is_sampled.mean()
        assert (
            (is_sampled.groupby(population_pdf[column]).sum() - expected).abs()
            <= 5 * expected**0.5 + 3
        ).all()


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(0, 0), (1, 0), (2, 1), (5, 2), (15, 4), (25, 8), (1001, 300)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n_rows, expected):
    assert sample_share(spark.range(n_rows), ["id"], 0.3, seed=1).count() == expected


def test_sample_depends_on_seed_not_partitioning_or_row_order(spark):
    df = spark.range(3000)
    sampled_ids = ids_of(sample_share(df, ["id"], 0.5, seed=1))
    assert (
        ids_of(
            sample_share(
                df.repartition(7).sortWithinPartitions(desc("id")), ["id"], 0.5, seed=1
            )
        )
        == sampled_ids
    )
    assert 600 < len(ids_of(sample_share(df, ["id"], 0.5, seed=2)) & sampled_ids) < 900


def test_multi_pass_fold_assignment_matches_single_pass(spark, monkeypatch):
    df = spark.range(20_000).withColumn(
        "label", when(col("id") % 10 > 0, (col("id") % 10 == 1).cast("int"))
    )
    single_pass_fold = assign_stratified_fold(df, ["id"], 3, seed=5)
    monkeypatch.setattr(sampling, "_MAX_LISTED_DRAWS", 1)
    assert df.where(
        single_pass_fold != assign_stratified_fold(df, ["id"], 3, seed=5)
    ).isEmpty()
    fold_stats_df = (
        df.groupBy("label", single_pass_fold)
        .count()
        .groupBy("label")
        .agg(count("*"), F.max("count") - F.min("count"))
    )
    assert [tuple(row[1:]) for row in fold_stats_df.collect()] == [(3, 1)] * 3


def test_rejects_oversized_sample_and_non_unique_keys(spark):
    with pytest.raises(ValueError, match="more than there are"):
        is_in_sample(spark.range(3), ["id"], lambda _: 4, seed=1)
    with pytest.raises(ValueError, match="do not identify"):
        is_in_sample(
            spark.range(5000).withColumn("id", lit(1)), ["id"], lambda _: 4, seed=1
        )
