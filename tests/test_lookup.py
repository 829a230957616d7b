from collections import Counter

import pytest
from pyspark.sql.functions import array, col, repeat, spark_partition_id, struct, when

from cardsift.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    anti_join_candidates,
    join_lookup,
)
from cardsift.session import create_small_dataframe
from tests.comparison import executed_plan
from tests.scenarios import disable_lookup_broadcast, setting


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame whose join key is 0 in a third of the rows and null in another third."""
    key_col = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(9000).withColumn("key", key_col)


@pytest.fixture(scope="module")
def lookup(spark):
    entries = [(key, f"value{key}") for key in [None, *range(0, 1200, 2)]] + [
        (0, "second")
    ]
    return create_small_dataframe(spark, entries, "key bigint, value string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(
    spark, rows, lookup, how, null_safe
):
    join_condition = (
        rows.key.eqNullSafe(lookup.key) if null_safe else rows.key == lookup.key
    )
    expected = Counter(
        rows.join(lookup, join_condition, how).drop(lookup.key).collect()
    )
    assert (
        Counter(join_lookup(rows, lookup, ["key"], how, null_safe).collect())
        == expected
    )
    with disable_lookup_broadcast(spark):
        assert (
            Counter(join_lookup(rows, lookup, ["key"], how, null_safe).collect())
            == expected
        )


def test_broadcast_depends_on_lookup_value_size(spark, rows, lookup):
    with setting(spark, BROADCAST_LIMIT_SETTING, "100000"):
        assert "SortMergeJoin" not in executed_plan(join_lookup(rows, lookup, ["key"]))
        nested_lookup_df = lookup.withColumn(
            "value", array(struct(repeat("value", 100)))
        )
        assert "SortMergeJoin" in executed_plan(
            join_lookup(rows, nested_lookup_df, ["key"])
        )


def test_hot_keys_are_spread_across_partitions(spark, rows, lookup):
    with disable_lookup_broadcast(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        partition_sizes = Counter(
            row[0]
            for row in join_lookup(rows, lookup, ["key"])
            .select(spark_partition_id())
            .collect()
        )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_anti_join_candidates_is_null_safe(spark, lookup):
    candidates_df = create_small_dataframe(spark, [(None,), (0,), (1,)], "key bigint")
    assert anti_join_candidates(lookup, candidates_df, ["key"]).collect() == [(1,)]
