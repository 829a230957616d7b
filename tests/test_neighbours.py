import math

import numpy as np
import pytest
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from cardsift.plans.cleaning.imputers import approx_hot_deck
from cardsift.schema import MEASURE_FIELDS
from tests.comparison import read_input, to_pandas

COORDINATES = st.one_of(st.integers(-2, 2).map(float), st.floats(-1e300, 1e300))


def brute_force_neighbours(query, points, ids, k, power):
    with np.errstate(over="ignore"):
        costs = sum(np.abs(points - query).T ** power)
    return sorted(zip(costs.tolist(), ids.tolist()))[:k]


@pytest.fixture(scope="module")
def cloud():
    """Return donors along a line (a third identical), their IDs, and queries on the line, off it and in a far cluster."""
    rng = np.random.default_rng(3)
    x_coords = np.exp(rng.normal(4, 2, 3000)).round()
    donors = np.column_stack([x_coords, x_coords + rng.integers(0, 3, 3000)])
    donors[::3] = 50.0
    queries = np.concatenate(
        [donors[:50], rng.integers(0, 400, (150, 2)) / 2, rng.normal(-1e5, 1, (900, 2))]
    )
    return donors, rng.permutation(3000), queries


@pytest.mark.parametrize("inputs", ["large_dir", "awkward_dir"])
def test_approx_hot_deck_imputes_every_null_from_approximate_nearest_neighbour(
    spark, request, inputs
):
    input_dir = request.getfixturevalue(inputs)
    labelled_pdf = read_input(input_dir, "txn_labelled").set_index("row_ord")
    measures_pdf = labelled_pdf[list(MEASURE_FIELDS)]
    scaled_pdf = (
        (measures_pdf - measures_pdf.mean()) / measures_pdf.std(ddof=0).replace(0, 1)
    ).fillna(0)
    result_pdf = to_pandas(approx_hot_deck(spark, input_dir))
    assert sorted(result_pdf.row_ord) == sorted(
        labelled_pdf.index[labelled_pdf.csmcu.isna()]
    )
    assert list(result_pdf.csmcu) == list(labelled_pdf.csmcu[result_pdf.donor_row_ord])

    queries = scaled_pdf.loc[result_pdf.row_ord].to_numpy()
    donors = scaled_pdf[labelled_pdf.csmcu.notna()].to_numpy()
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(
            queries - scaled_pdf.loc[result_pdf.donor_row_ord].to_numpy(), axis=1
        ),
    )
    squared_norms = (donors**2).sum(axis=1)
    min_squared_distances = np.array(
        [
            (squared_norms - 2 * (donors @ query)).min() + query @ query
            for query in queries
        ]
    )
    assert (result_pdf.distance**2 <= 1.5**2 * min_squared_distances + 1e-9).all()
