import numpy as np
import pytest

from cardsift.ml.clustering import fit_kmeans
from cardsift.plans.cards.segments import segment_cards, segment_elbow
from cardsift.session import create_small_dataframe
from tests.comparison import read_input, to_pandas


def optimal_squared_errors(values, max_k):
    """Return the optimal 1-D k-means SSE for k = 1..max_k, using dynamic programming over the sorted values."""
    values = np.sort(values)
    prefix_sums, prefix_sq_sums = (
        np.concatenate([[0], np.cumsum(values**power)]) for power in (1, 2)
    )
    min_sse = np.array([0.0] + [np.inf] * len(values))
    errors = []
    for _ in range(max_k):
        for end in range(len(values), 0, -1):
            last_cluster_sse = (
                prefix_sq_sums[end]
                - prefix_sq_sums[:end]
                - (prefix_sums[end] - prefix_sums[:end]) ** 2 / (end - np.arange(end))
            )
            min_sse[end] = (min_sse[:end] + last_cluster_sse).min()
        errors.append(min_sse[-1])
    return errors


def sum_squared_error(values, centres):
    return ((np.asarray(values)[:, None] - np.asarray(centres)) ** 2).min(axis=1).sum()


@pytest.mark.parametrize("inputs", ["medium_dir", "awkward_dir"])
def test_segment_cards_finds_optimal_centres(spark, request, inputs, tmp_path):
    input_dir = request.getfixturevalue(inputs)
    online_shares = read_input(input_dir, "txn_labelled").groupby("cano").ecfg.mean()
    cards_pdf = (
        to_pandas(segment_cards(spark, input_dir, str(tmp_path)))
        .set_index("cano")
        .sort_index()
    )
    centres = [
        row.centre
        for row in spark.read.parquet(str(tmp_path / "centres"))
        .orderBy("segment")
        .collect()
    ]
    assert cards_pdf.online_share.to_dict() == pytest.approx(online_shares.to_dict())
    assert (
        centres
        == sorted(centres)
        == pytest.approx(list(cards_pdf.groupby("segment").online_share.mean()))
    )
    assert list(cards_pdf.centre) == [centres[segment] for segment in cards_pdf.segment]
    assert ((cards_pdf.online_share - cards_pdf.centre) ** 2).sum() == pytest.approx(
        optimal_squared_errors(online_shares, 3)[2]
    )


def test_elbow_curve_matches_optimal_sse(spark, medium_dir):
    online_shares = read_input(medium_dir, "txn_labelled").groupby("cano").ecfg.mean()
    curve = segment_elbow(spark, medium_dir).orderBy("k").collect()
    assert [(row.k, len(row.centres), row.n_cards) for row in curve] == [
        (k, k, len(online_shares)) for k in range(1, 10)
    ]
    assert [row.sse for row in curve] == pytest.approx(
        [sum_squared_error(online_shares, row.centres) for row in curve]
    )
    assert [row.sse for row in curve] == pytest.approx(
        optimal_squared_errors(online_shares, 9)
    )


def test_kmeans_is_near_optimal_with_more_distinct_values_than_bins(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([rng.beta(1, 30, 3000), [0.0] * 1500, [0.9, 1.0]])
    models = fit_kmeans(
        create_small_dataframe(spark, zip(values.tolist()), "value double"),
        "value",
        [1, 3, 6],
    )
    optimal_sse = optimal_squared_errors(values, 6)
    for k, model in models.items():
        assert len(model.centres) == k
        assert model.sse == pytest.approx(sum_squared_error(values, model.centres))
        assert model.sse <= 1.01 * optimal_sse[k - 1]


def test_kmeans_uses_distinct_values_as_centres_when_fewer_than_k(spark):
    df = create_small_dataframe(
        spark, [(1 / 3,)] * 7 + [(0.1,)] * 3 + [(None,)], "value double"
    )
    model = fit_kmeans(df, "value", [3])[3]
    assert (model.centres, model.sse) == ([0.1, 1 / 3], 0.0)


def test_segmentation_handles_empty_input(spark, empty_dir):
    assert segment_cards(spark, empty_dir).isEmpty()
    assert segment_elbow(spark, empty_dir).collect() == [
        (k, 0, 0.0, []) for k in range(1, 10)
    ]
