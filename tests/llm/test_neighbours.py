import math

import numpy as np
import pytest

from cardsift.llm.binary_codes import Coder
from cardsift.llm.neighbours import (
    Layout,
    ShardTable,
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from cardsift.llm.queries import search_embeddings
from cardsift.session import create_small_dataframe
from tests.comparison import read_input
from tests.llm.corpus import with_clashing_columns


def make_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(vectors, query_ids, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        for rank, vec_id in enumerate(ranked_ids[:k], 1):
            rows.append(
                (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-12))
            )
    return rows


@pytest.fixture(scope="module")
def clustered():
    """Return clustered vectors offset from the origin, with a third of the rows set to the same vector."""
    rng = np.random.default_rng(0)
    vectors = (
        1
        + rng.normal(size=(30, 80))[rng.integers(30, size=1_500)]
        + 0.5 * rng.normal(size=(1_500, 80))
    )
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(("n_bits", "shard_bits"), [(64, 0), (64, 3), (37, 2), (5, 5)])
@pytest.mark.parametrize("radius", [0, 3, 10, 30])
def test_probing_returns_each_code_within_hamming_radius_once(
    n_bits, shard_bits, radius
):
    rng = np.random.default_rng(radius)
    layout = Layout(n_bits, shard_bits)
    bits = rng.random((600, n_bits)) < np.linspace(0, 0.5, 600)[:, None]
    codes = (
        (bits ^ (rng.random(n_bits) < 0.5)).astype(np.uint64)
        << np.arange(n_bits, dtype=np.uint64)
    ).sum(axis=1)
    matches = []
    for shards in (
        layout.shard(codes, table_id) for table_id in range(layout.n_tables)
    ):
        for shard in np.unique(shards).tolist():
            row_indices = np.flatnonzero(shards == shard)
            table = ShardTable(layout, shard, codes[row_indices])
            rings = [ring for ring in table.rings(codes[0]) if ring[0] <= radius]
            matches += [
                row
                for ring in rings
                for row in row_indices[table.probe(codes[0], ring, radius)]
            ]
    assert (
        sorted(matches)
        == np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius).tolist()
    )


def test_fitted_rotation_reduces_quantization_error(clustered):
    unit_vectors = clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    initial_coder = Coder.fit(unit_vectors, iterations=0)
    fitted_coder = Coder.fit(unit_vectors)
    assert fitted_coder.rotation.T @ fitted_coder.rotation == pytest.approx(np.eye(64))
    before, after = (
        np.abs((unit_vectors - coder.centre) @ coder.rotation).mean()
        for coder in (initial_coder, fitted_coder)
    )
    assert after > 1.2 * before


def test_sharded_index_is_exact_at_full_confidence_and_has_high_recall_by_default(
    spark, clustered
):
    vectors = make_embeddings_df(spark, enumerate(clustered.tolist()))
    index = build_index(vectors, max_sample=500, block_rows=100)
    queries = vectors.filter("vec_id % 5 = 0")
    assert index.layout.shard_bits == 4
    exact_neighbours = find_exact_neighbours(index, queries, 5)
    expected = brute_force_neighbours(clustered, range(0, 1_500, 5), 5)
    assert sorted(exact_neighbours.collect()) == expected
    assert (
        sorted(find_nearest_neighbours(index, queries, 5, confidence=1).collect())
        == expected
    )
    assert recall(find_nearest_neighbours(index, queries, 5), exact_neighbours) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [1e300, 1e300]),
        (3, [1e-300, 1e-300]),
        (4, [-1, 0]),
        (4, [0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 0, 0],
    ]
    rows = [
        *valid_rows,
        (5, [2e300, 2e300]),
        *enumerate(invalid_vectors, 10),
        (None, [1, 0]),
    ]
    vectors = with_clashing_columns(make_embeddings_df(spark, rows))
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 1 or vec_id >= 10"), 9
    ).collect()
    ranks = {row.vec_id: row.rank for row in neighbours}
    assert (
        {row.query_id for row in neighbours} == {1}
        and ranks[2] < ranks[5]
        and ranks[4] == len(neighbours) == 4
    )
    assert sorted(row.score for row in neighbours) == pytest.approx(
        [0, *[math.sqrt(0.5)] * 3]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            build_index(make_embeddings_df(spark, rows)),
            make_embeddings_df(spark, rows),
            5,
        ).collect()
        == []
    )


def test_recall_on_embeddings_table(spark, large_dir):
    vectors = np.stack(
        read_input(large_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in search_embeddings(spark, large_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.95 * len(
        expected
    )
    assert all(actual[pair] == expected[pair] for pair in actual.keys() & expected)
