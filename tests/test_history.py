import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from cardsift.operators.blocks import BLOCK, descending, with_blocks
from cardsift.operators.cards import with_gaps
from cardsift.operators.history import (
    LookupColumns,
    RowNumber,
    RunningAggregate,
    RunningDistinct,
    RunningMode,
    TrailingMean,
    add_history_features,
)
from cardsift.plans.intake.exports import sort_transactions
from cardsift.session import create_small_dataframe
from tests.comparison import executed_plan, run_sql


def collect_ordered_column(df, column):
    return [row[column] for row in df.orderBy("turn").collect()]


def make_indexed_df(spark, values, data_type):
    return create_small_dataframe(
        spark, enumerate(values), f"turn int, value {data_type}"
    )


@pytest.fixture(scope="module")
def skewed_rows():
    """Return rows with two hot keys, one of them null, and many low-frequency keys."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["busy", None, f"card{rng.randrange(40)}"]),
            i,
            rng.choice([None, "a", "b", "B", f"shop{rng.randrange(50)}"]),
            None if rng.random() < 0.05 else float(rng.randrange(100)),
        )
        for i in range(1500)
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_history_features_match_row_by_row_reference(
    spark, skewed_rows, include_current
):
    df = create_small_dataframe(
        spark, skewed_rows, "card string, turn int, shop string, amount double"
    ).repartition(5)
    result_df = add_history_features(
        df,
        ["card"],
        ["turn"],
        RowNumber("number"),
        RunningAggregate(
            {"total": (F.sum, col("amount")), "least": (F.min, col("amount"))},
            include_current,
        ),
        TrailingMean("mean", "amount", 3),
        RunningDistinct("shops", "shop", include_current),
        RunningMode("usual", "shop", include_current),
    )

    histories = defaultdict(list)
    for (card, _, shop, amount), actual in zip(
        skewed_rows, result_df.orderBy("turn").collect(), strict=True
    ):
        trailing_amounts = [
            value for _, value in histories[card][-3:] if value is not None
        ]
        histories[card].append((shop, amount))
        window_rows = histories[card] if include_current else histories[card][:-1]
        amounts = [value for _, value in window_rows if value is not None]
        shop_counts = Counter(name for name, _ in window_rows if name is not None)
        assert actual.number == len(histories[card])
        assert (actual.total, actual.least) == (
            (sum(amounts), min(amounts)) if amounts else (None, None)
        )
        assert actual.mean == (
            sum(trailing_amounts) / 3 if len(trailing_amounts) == 3 else None
        )
        assert actual.shops == (len(shop_counts) or None)
        assert actual.usual == min(
            shop_counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0)
        )


def test_lookup_columns_propagate_to_every_block(spark):
    df = spark.range(900).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 100).alias("key"), "id"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(key, f"name{key}") for key in range(0, 200, 2)],
        "key bigint, name string",
    )
    result_df = add_history_features(df, ["key"], ["id"], LookupColumns(lookup_df))
    assert sorted(result_df.collect()) == sorted(
        df.join(lookup_df, "key", "left").collect()
    )


def test_hot_key_with_tied_timestamps_is_split_into_even_blocks(spark):
    card_col = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(90_000).select(
        card_col.alias("card"), lit(7).alias("second"), "id"
    )
    blocked_df, _ = with_blocks(df, ["card"], ["second", "id"])
    block_sizes = blocked_df.groupBy("card", BLOCK).count().collect()
    assert max(size for _, _, size in block_sizes) < 90_000 / 12
    assert {block for card, block, _ in block_sizes if card != -1} == {0}


def test_features_share_one_shuffle_and_avoid_single_partition(spark):
    df = spark.range(2000).select(
        (col("id") % 2).alias("key"), "id", (col("id") % 7).alias("value")
    )
    for keys in (["key"], []):
        features = (
            RunningMode("mode", "value"),
            RowNumber("number"),
            TrailingMean("mean", "value", 2),
        )
        plan = executed_plan(add_history_features(df, keys, ["id"], *features))
        assert plan.split("Union")[0].count("Exchange") == 1
        assert "SinglePartition" not in plan.split("Union")[0]


def test_trailing_mean_requires_full_window(spark):
    df = make_indexed_df(spark, [10, 20, 30, None, 50, 60, 70], "int")
    result_df = add_history_features(df, [], ["turn"], TrailingMean("mean", "value", 2))
    assert collect_ordered_column(result_df, "mean") == [
        None,
        None,
        15,
        25,
        None,
        None,
        55,
    ]


def test_trailing_mean_with_window_larger_than_typical_block_and_close_timestamps(
    spark,
):
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    df = make_indexed_df(
        spark, [start + timedelta(microseconds=i) for i in range(300)], "timestamp"
    )
    result_df = add_history_features(
        df, [], ["value"], TrailingMean("mean", "turn", 50)
    )
    assert collect_ordered_column(result_df, "mean") == [None] * 50 + [
        i - 25.5 for i in range(50, 300)
    ]


def test_running_mode_breaks_ties_by_lowest_value(spark):
    result_df = add_history_features(
        make_indexed_df(spark, "baba", "string"),
        [],
        ["turn"],
        RunningMode("mode", "value"),
    )
    assert collect_ordered_column(result_df, "mode") == [
        ("b", 1),
        ("a", 1),
        ("b", 2),
        ("a", 2),
    ]


def test_running_distinct_counts_repeated_card_once(spark):
    transactions = [
        ("ann", "x", 1.0),
        ("ann", "y", 4.0),
        ("ann", "z", 9.0),
        ("ann", "y", 2.5),
        ("bo", "x", 1.0),
    ]
    schema = "turn int, chid string, cano string, day double"
    df = create_small_dataframe(
        spark, [(i, *txn) for i, txn in enumerate(transactions)], schema
    )
    result_df = add_history_features(
        df, ["chid"], ["day"], RunningDistinct("cards", "cano"), RowNumber("number")
    )
    assert collect_ordered_column(result_df, "cards") == [1, 2, 3, 2, 1]
    assert collect_ordered_column(result_df, "number") == [1, 3, 4, 2, 1]


def test_rejects_unsupported_aggregate_and_duplicate_column_name(spark):
    with pytest.raises(ValueError, match="can be carried"):
        RunningAggregate({"mean": (avg, col("value"))})
    with pytest.raises(ValueError, match="already has"):
        add_history_features(spark.range(3), [], ["id"], RowNumber("id"))


def test_gaps_are_days_since_previous_transaction(spark):
    df = make_indexed_df(spark, [2, 2, 5], "int").select(
        "turn", col("value").alias("locdt"), lit("x").alias("cano")
    )
    assert collect_ordered_column(with_gaps(df, ["locdt", "turn"]), "diff_locdt") == [
        -1,
        0,
        3,
    ]


def test_output_files_are_globally_sorted_by_custom_keys_and_directions(
    spark, awkward_dir, tmp_path
):
    sort_transactions(
        spark,
        awkward_dir,
        str(tmp_path),
        order=[descending("mchno"), "etymd", descending("conam")],
    )
    output_rows = [
        row
        for file in sorted(tmp_path.glob("sorted/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    expected = run_sql(
        """
        SELECT split, row_ord
        FROM (SELECT 'train' AS split, * FROM txn_labelled
              UNION ALL BY NAME SELECT 'public' AS split, * FROM txn_unlabelled)
        ORDER BY mchno DESC NULLS LAST, etymd NULLS LAST, conam DESC NULLS LAST, split DESC, row_ord
        """,
        awkward_dir,
    )
    assert [
        {"split": row["split"], "row_ord": row["row_ord"]} for row in output_rows
    ] == expected.to_pylist()
    assert [row["sort_position"] for row in output_rows] == list(
        range(1, len(output_rows) + 1)
    )
