import pandas as pd
import pytest

from cardsift.plans.profile.estimates import (
    approx_frequent_ids,
    approx_distinct_ids,
    approx_quartiles,
)
from cardsift.schema import ID_FIELDS
from tests.builders import make_transaction, write_inputs
from tests.comparison import read_both_exports


@pytest.fixture(scope="module")
def nulls_dir(tmp_path_factory):
    rows = [make_transaction(row_ord=1, conam=None, chid=None, mchno="")]
    return write_inputs(
        tmp_path_factory.mktemp("nulls"), txn_labelled=rows, txn_unlabelled=rows
    )


@pytest.fixture(params=["large_dir", "awkward_dir", "nulls_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error_bound(spark, input_dir):
    transactions_pdf = read_both_exports(input_dir)
    estimates = approx_quartiles(spark, input_dir).collect()
    assert (
        len({(row.column_name, row.quartile) for row in estimates})
        == len(estimates)
        == 18
    )
    for row in estimates:
        values = transactions_pdf[row.column_name].dropna()
        probability = row.quartile / 4
        assert row.n_known == len(values)
        if values.empty:
            assert row.estimate is None
        else:
            assert (values < row.estimate).sum() <= (probability + 0.001) * len(
                values
            ) + 1
            assert (values <= row.estimate).sum() >= (probability - 0.001) * len(
                values
            ) - 1
            assert values.min() <= row.estimate <= values.max()


def test_approx_distinct_counts_are_within_five_percent(spark, input_dir):
    transactions_pdf = read_both_exports(input_dir)
    estimates = approx_distinct_ids(spark, input_dir).collect()
    assert len(estimates) == 3 * transactions_pdf.locdt.nunique()
    for column in ("chid", "cano", "mchno"):
        daily_counts = transactions_pdf.groupby("locdt")[column].agg(
            ["count", "nunique"]
        )
        first_seen_days = transactions_pdf.groupby(column).locdt.min()
        for row in (row for row in estimates if row.column_name == column):
            assert row.n_known == daily_counts["count"][row.locdt]
            assert row.distinct_day == pytest.approx(
                daily_counts["nunique"][row.locdt], rel=0.05
            )
            assert row.distinct_to_date == pytest.approx(
                (first_seen_days <= row.locdt).sum(), rel=0.05
            )


def test_approx_frequent_ids_include_all_heavy_hitters_and_exclude_rare_ids(
    spark, input_dir
):
    transactions_pdf = read_both_exports(input_dir)
    estimates = approx_frequent_ids(spark, input_dir).collect()
    for column in ID_FIELDS:
        exact_counts = transactions_pdf[column].value_counts()
        column_estimates = [row for row in estimates if row.column_name == column]
        approx_counts = pd.Series(
            {row.id_value: row.estimated_rows for row in column_estimates},
            dtype="int64",
        )
        assert set(
            exact_counts.index[exact_counts > 0.005 * exact_counts.sum()]
        ) <= set(approx_counts.index)
        assert (
            exact_counts.loc[approx_counts.index] >= 0.004 * exact_counts.sum()
        ).all()
        assert (
            (exact_counts.loc[approx_counts.index] - approx_counts).abs()
            <= 0.001 * exact_counts.sum()
        ).all()
        assert all(row.n_known == exact_counts.sum() for row in column_estimates)
