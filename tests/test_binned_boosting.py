"""Tests for boosting on binned features, which is used for large training sets."""

import numpy as np
import pandas as pd
import pytest

from cardsift.ml import binned
from cardsift.ml.binned import compute_bin_edges
from tests.comparison import to_pandas

PREDICTORS = ("a", "b", "c")


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(12, size=(3_000, 3)), columns=PREDICTORS)
    pdf["label"] = (
        rng.random(len(pdf)) < 0.05 + pdf.a * pdf.b / 300 + (pdf.c == 3) / 4
    ).astype("int32")
    return spark.createDataFrame(pdf.reset_index(names="row_ord")).coalesce(2).cache()


def scores(booster, model, df):
    return list(to_pandas(booster.score(model, df)).sort_values("row_ord").score)


def test_frequent_value_does_not_collapse_bin_edges():
    for frequent_value in (0, 50, 99):
        values = np.concatenate([np.arange(100.0), np.full(5_000, frequent_value)])
        edges = compute_bin_edges(values, np.ones(len(values)))
        assert edges == sorted(set(edges)) and len(edges) == 31
    assert (
        compute_bin_edges(np.array([3.0, 1, 1]), np.ones(3)) == [2]
        and compute_bin_edges(np.ones(2), np.ones(2)) == []
    )
