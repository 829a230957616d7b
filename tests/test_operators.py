"""Operator unit tests covering boundaries, ties and nulls, with hand-computed expected results."""

from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pandas_udf, struct

from cardsift.functions import clock
from cardsift.functions.ratios import format_percent, rounded_ratio, scale_threshold
from cardsift.operators import encoding
from cardsift.operators.cards import compute_modes, with_canonical_holder
from cardsift.operators.counts import count_rows, top_codes_by_coverage, frequent_values
from cardsift.operators.imputation import fill_constant, fill_sentinels, fit_sentinels
from cardsift.operators.relational import (
    add_derived_columns,
    apply_per_group,
    drop_string_columns,
    split_by_null,
    update_where,
)
from cardsift.operators.risk import fraud_rate_by, sweep_rare_code_thresholds
from cardsift.operators.statistics import correlations, describe, histogram, quantiles
from cardsift.schema import POSITION_COLUMN
from cardsift.session import create_small_dataframe
from tests.scenarios import setting


@pytest.fixture(scope="module")
def table(spark):
    """Return a factory that builds DataFrames with rows numbered in input order."""

    def build_df(schema, *rows):
        indexed_rows = [
            (i, *row) if isinstance(row, tuple) else (i, row)
            for i, row in enumerate(rows)
        ]
        return create_small_dataframe(
            spark, indexed_rows, f"{POSITION_COLUMN} bigint, {schema}"
        )

    return build_df


def values(df, column):
    return [row[0] for row in df.orderBy(POSITION_COLUMN).select(column).collect()]


def test_hhmmss_times_are_parsed_even_when_invalid(table):
    times_df = table("loctm int", 917, 235959, 240000, 235960)
    time_parts = struct(
        clock.hour(), clock.minute(), clock.second(), clock.is_valid_time()
    )
    assert values(times_df, time_parts) == [
        (0, 9, 17, True),
        (23, 59, 59, True),
        (24, 0, 0, False),
        (23, 59, 60, False),
    ]


def test_ratios_round_half_to_even(table):
    df = table(
        "part bigint, total bigint",
        (1, 800),
        (3, 800),
        (1, 20000),
        (2, 3),
        (50, 4),
        (10**15, 8),
        (1, 0),
    )
    numerator = col("part")
    denominator = col("total")
    percentages = values(df, format_percent(numerator, denominator))
    assert percentages == [
        "0.12%",
        "0.38%",
        "0.00%",
        "66.67%",
        "1250.00%",
        "12500000000000000.00%",
        None,
    ]
    assert values(df, rounded_ratio(numerator, denominator, 4)) == [
        0.0012,
        0.0038,
        0.0,
        0.6667,
        12.5,
        1.25e14,
        None,
    ]


def test_thresholds_scale_down_only_for_small_tables():
    assert [
        scale_threshold(1000, n_rows) for n_rows in (999, 11_000, 10**6, 10**12)
    ] == [0, 11, 1000, 1000]


@pytest.mark.parametrize(
    ("proportion", "codes"), [(1.0, [1, 2, 3]), (0.8, [1, 2]), (0.79, [1]), (0.4, [])]
)
def test_top_codes_include_only_codes_at_or_below_coverage_threshold(
    table, proportion, codes
):
    df = table("mcc int", *[1] * 5, *[2] * 3, *[3] * 2, None)
    assert (
        sorted(
            row.code for row in top_codes_by_coverage(df, {"mcc": proportion}).collect()
        )
        == codes
    )


def test_frequent_and_rare_thresholds_are_exclusive(table):
    df = table("stocn int, label int", *[(1, 0)] * 3, (2, 1), (2, None), (None, 1))
    assert frequent_values(count_rows(df, "stocn"), "stocn", 2).collect() == [(1, 3)]
    fraud_rates_df = fraud_rate_by(df, "stocn")
    assert sweep_rare_code_thresholds(
        fraud_rates_df, "stocn", {20: 2, 30: 3, 40: 4}
    ).collect() == [(20, 0, 0), (30, 1, 1), (40, 4, 1)]


@pytest.mark.parametrize(
    ("more_than", "separate_rest", "expected"),
    [
        (1, False, [-1] * 3 + [-2] * 4),
        (1, True, [-1] * 3 + [-2] * 2 + [-3] * 2),
        (3, False, [-1] * 7),
    ],
)
def test_fill_sentinels_replaces_nulls_and_is_idempotent(
    table, more_than, separate_rest, expected
):
    df = table(
        "acqic string, csmcu int",
        *[("a", None)] * 3,
        *[("b", None)] * 2,
        ("c", None),
        (None, None),
        ("c", 7),
    )
    sentinels = fit_sentinels(df, ["csmcu"], more_than)
    filled_df = fill_sentinels(df, sentinels, ["csmcu"], separate_rest=separate_rest)
    assert (
        values(filled_df, "csmcu")
        == values(fill_sentinels(filled_df, sentinels, ["csmcu"]), "csmcu")
        == [*expected, 7]
    )


def test_fill_constant_preserves_column_types(table):
    df = table("a string, b int, c double", (None, None, None))
    filled_df = fill_constant(df, ["a", "b", "c"])
    assert (filled_df.dtypes, filled_df.collect()) == (df.dtypes, [(0, "-1", -1, -1.0)])


def test_groups_rare_locations(table):
    domestic_rows = [
        *[(0, 1, 1)] * 5,
        *[(0, 2, 1)] * 3,
        (0, 3, 1),
        (0, None, 1),
        (0, 4, None),
    ]
    df = table(
        "stocn int, scity int, label int", *domestic_rows, (9, 3, 1), (None, None, 1)
    )
    result_df = encoding.group_rare_locations(
        df, encoding.fit_retained_locations(df, min_country_rows=1)
    )
    assert values(result_df, "new_scity") == [*[1] * 5, *[2] * 3, -1, -1, -1, 3, None]
    assert values(result_df, "new_stocn") == [*[0] * 11, -1, -1]


def test_id_encoding_uses_first_seen_order_and_round_trips(table):
    df = table("mchno string", "z", "a", None, "z")
    dictionary_df = encoding.fit_id_codes(df, ["mchno"])
    encoded_df = encoding.encode_ids(df, dictionary_df, ["mchno"])
    assert values(encoded_df, "mchno") == [0, 1, 2, 0]
    assert values(
        encoding.decode_ids(encoded_df, dictionary_df, ["mchno"]), "mchno"
    ) == ["z", "a", None, "z"]
    assert values(
        encoding.decode_ids(table("mchno bigint", 7, None), dictionary_df, ["mchno"]),
        "mchno",
    ) == [None, None]


def test_fitted_encoders_apply_to_new_data(table):
    train_df = table("mcc int", 5, 5, 5, 2, None)
    new_df = table("mcc int", 2, 5, 9, None)
    frequencies = encoding.fit_frequencies(train_df, ["mcc"])
    vocabulary = encoding.fit_vocabulary(train_df, ["mcc"])
    assert values(encoding.encode_frequencies(new_df, frequencies, ["mcc"]), "mcc") == [
        0.25,
        0.75,
        None,
        None,
    ]
    assert values(encoding.encode_one_hot(new_df, vocabulary, ["mcc"]), "hot") == [
        [0],
        [1],
        [],
        [],
    ]


def test_scaling_of_varying_constant_and_all_null_columns(table):
    scales = encoding.fit_scales(
        table("a int, b double, c int", (1, 0.1, None), (3, 0.1, None)), ["a", "b", "c"]
    )
    scaled_df = encoding.apply_scaling(
        table("a int, b double, c int", (1, 0.1, 1), (5, 2.1, 1), (None, None, 1)),
        scales,
    )
    assert values(scaled_df, struct("a", "b", "c")) == [
        (-1, 0, None),
        (3, 2, None),
        (None, None, None),
    ]


def test_canonical_holder_is_first_non_null_holder(table):
    df = table(
        "cano string, chid string", ("c", None), ("c", "y"), ("c", "x"), ("d", None)
    )
    assert values(with_canonical_holder(df), "holder") == ["y", "y", "y", None]


def test_modes_keep_all_ties(table):
    df = table(
        "cano string, mchno string",
        *(("c", merchant) for merchant in ["b", "a", "b", "a", "z", None, None, None]),
    )
    assert sorted(compute_modes(df, "cano", "mchno").collect()) == [
        ("c", "a", 2),
        ("c", "b", 2),
    ]


def test_quantiles_interpolate(table):
    df = table("key string, x int", *(("k", x) for x in (4, 1, None, 3, 2)), (None, 7))
    quartiles_df = quantiles(df, ["key"], "x", {"q1": 0.25, "q3": 0.75})
    assert set(quartiles_df.collect()) == {("k", 4, 1.75, 3.25), (None, 1, 7, 7)}


def test_describe_is_exact_for_constant_large_offset_single_value_and_all_null_columns(
    table,
):
    rows = [(0.1, 1e15 + step, 5 if step == 1 else None, None) for step in (1, 2, 3)]
    df = table("flat double, offset double, single int, absent int", *rows)
    assert sorted(describe(df, ["flat", "offset", "single", "absent"]).collect()) == [
        ("absent", 0, *[None] * 7),
        ("flat", 3, 0.1, 0, *[0.1] * 5),
        ("offset", 3, 1e15 + 2, 1, *(1e15 + step for step in (1, 1.5, 2, 2.5, 3))),
        ("single", 1, 5, None, *[5] * 5),
    ]


def test_histogram_includes_upper_bound_and_uses_one_bin_for_constant_values(table):
    df = table(
        "series string, x int",
        *(("spread", x) for x in range(5)),
        ("flat", 3),
        ("flat", 3),
        ("none", None),
    )
    assert sorted(histogram(df, ["series"], "x", 2).collect()) == [
        ("flat", 0, 3, 3, 2),
        ("spread", 0, 0, 2, 2),
        ("spread", 1, 2, 4, 3),
    ]


def test_correlation_with_constant_column_is_null(table):
    correlations_df = correlations(
        table("x int, y double", (1, 0.1), (2, 0.1), (3, 0.1), (None, 5.0)),
        [],
        ["x", "y"],
    )
    assert sorted(correlations_df.collect()) == [
        ("x", "x", 3, 1),
        ("x", "y", 3, None),
        ("y", "x", 3, None),
        ("y", "y", 4, 1),
    ]


def test_row_and_column_helpers(table):
    df = table("name string, x int", ("a", 1), ("b", None), ("c", 3))
    assert drop_string_columns(df).columns == [POSITION_COLUMN, "x"]
    assert [values(split_df, "name") for split_df in split_by_null(df, "x")] == [
        ["a", "c"],
        ["b"],
    ]
    assert values(update_where(df, col("x") > 1, {"name": lit("big")}), "name") == [
        "a",
        "b",
        "big",
    ]


def test_derived_columns_support_pandas_udfs(table):
    @pandas_udf("long")
    def square(x: pd.Series) -> pd.Series:
        return x * x

    derived_df = add_derived_columns(
        table("x int", 2, 3), lambda df: {"square": square(df.x), "twice": df.x * 2}
    )
    assert values(derived_df, struct("square", "twice")) == [(4, 4), (9, 6)]


def test_apply_per_group_passes_complete_sorted_groups_across_arrow_batches(
    spark, table
):
    group_sizes = {"long": 23, "one": 1, None: 4, "four": 4, "dropped": 2}
    df = table(
        "key string, x int",
        *((key, x) for key, size in group_sizes.items() for x in reversed(range(size))),
    )

    def select_first_and_last(group: pd.DataFrame) -> pd.DataFrame:
        return group.iloc[[] if len(group) == 2 else [0, -1]].assign(size=len(group))[
            ["key", "x", "size"]
        ]

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        actual = apply_per_group(
            df,
            ["key"],
            select_first_and_last,
            "key string, x int, size int",
            order=["x"],
        ).collect()
    expected = [
        (key, x, size)
        for key, size in group_sizes.items()
        if size != 2
        for x in (0, size - 1)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("batch_rows", [1, 4, 10_000])
def test_apply_per_group_resets_index_and_supports_batch_iterators(
    spark, table, batch_rows
):
    df = table("key int, x int", *((i % 7 % 4, -i) for i in range(40)))

    def add_row_numbers(group: pd.DataFrame) -> pd.DataFrame:
        return group[["key", "x"]].assign(
            n=pd.Series(range(len(group))), first=group["x"][0]
        )

    def add_row_numbers_in_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        offset, first_value = 0, None
        for batch in batches:
            assert len(batch) <= batch_rows
            first_value = batch["x"][0] if first_value is None else first_value
            yield batch[["key", "x"]].assign(
                n=range(offset, offset + len(batch)), first=first_value
            )
            offset += len(batch)

    groups = df.toPandas().sort_values("x").groupby("key")
    expected = sorted(
        tuple(row)
        for _, group in groups
        for row in add_row_numbers(group.reset_index()).to_numpy()
    )
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        for group_func in (add_row_numbers, add_row_numbers_in_batches):
            result_df = apply_per_group(
                df, ["key"], group_func, "key int, x int, n int, first int", order=["x"]
            )
            assert sorted(result_df.collect()) == expected
