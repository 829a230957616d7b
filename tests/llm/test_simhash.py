import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from cardsift.llm import simhash
from cardsift.llm.queries import group_near_duplicates
from cardsift.llm.simhash import (
    drop_near_duplicates,
    embed_fingerprint,
    grid_masks,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from cardsift.session import create_small_dataframe
from tests.comparison import read_input
from tests.llm.corpus import to_sorted_tuples, make_edge_case_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component, using an all-pairs comparison."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = np.arange(len(values))
    while (
        (min_roots := np.where(adjacency, roots, len(values)).min(axis=1)) != roots
    ).any():
        roots = min_roots[min_roots]
    return roots.tolist()


def reference_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    hashes = [reference_simhash(text) for _, text in rows]
    return [
        (doc_id, value, rows[root][0])
        for (doc_id, _), value, root in zip(rows, hashes, reference_components(hashes))
    ]


def flip_random_bits(rng, value, n_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def make_fingerprints_df(spark, values):
    return create_small_dataframe(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in values],
        "fingerprint long",
    )


@pytest.fixture(scope="module")
def fingerprints():
    """Return pairs on both sides of each distance threshold, a long chain, and a dense cluster (a third of the values)."""
    rng = random.Random(0)
    values = {0, 2**64 - 1, 2**63}
    for i in range(500):
        value = rng.getrandbits(64)
        values |= {value, flip_random_bits(rng, value, 1 + i % 6)}
    for _ in range(200):
        values.add(value := flip_random_bits(rng, value, 3))
    return sorted(
        values
        | {
            flip_random_bits(rng, 12345, rng.randrange(1, 8), range(20, 64, 2))
            for _ in range(700)
        }
    )


def test_embedded_hamming_distance_equals_manhattan_distance_of_bit_counts(
    spark, fingerprints
):
    pairs = (
        make_fingerprints_df(spark, fingerprints[::9])
        .select("fingerprint", embed_fingerprint(col("fingerprint")))
        .collect()
    )
    values, points = np.array(pairs).view(np.uint64).T
    counts = np.bitwise_count(
        (values[:, None] >> np.arange(0, 64, 2, dtype=np.uint64)) & 3
    ).astype(int)
    manhattan = np.abs(counts[:, None] - counts).sum(axis=2)
    assert (np.bitwise_count(points[:, None] ^ points) == manhattan).all()
    assert (manhattan <= np.bitwise_count(values[:, None] ^ values)).all()


@pytest.mark.parametrize("n_points", [0, 10**8, 10**11])
def test_grid_masks_tolerate_three_bit_differences_at_any_scale(n_points):
    rng = random.Random(0)
    masks = grid_masks(n_points, 3)
    assert len(masks) <= 120
    assert all(
        any(not mask & bits for mask in masks)
        for bits in (flip_random_bits(rng, 0, 3) for _ in range(5_000))
    )


@pytest.mark.parametrize(("max_distance", "block_points"), [(3, 512), (3, 16), (5, 64)])
def test_connected_components_match_brute_force(
    spark, fingerprints, max_distance, block_points
):
    component_map = dict(
        cluster_fingerprints(
            make_fingerprints_df(spark, fingerprints), max_distance, block_points
        ).collect()
    )
    actual = [
        component_map.get(value, value)
        for (value,) in make_fingerprints_df(spark, fingerprints).collect()
    ]
    assert [actual.index(component) for component in actual] == reference_components(
        fingerprints, max_distance
    )


def test_skewed_cells_are_split_into_bounded_tiles(spark, fingerprints):
    tiles = simhash.build_tiles(
        make_fingerprints_df(spark, fingerprints), 3, block_points=16
    )
    assert tiles.agg(F.max(size("points"))).first()[0] <= 64


def test_grouping_handles_edge_case_and_empty_input(odd_docs, no_docs):
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in find_near_duplicate_groups(odd_docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_groups(make_edge_case_rows())
    )
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    duplicates = {(1, ""), (2, " \t\r\n\x0b\x0c "), (None, None)}
    assert deduplicated_df.columns == odd_docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(set(make_edge_case_rows()) - duplicates)


def test_corpus_near_duplicate_groups_match_brute_force(spark, medium_dir, tmp_path):
    docs = read_input(medium_dir, "documents")
    docs = pd.concat(
        [
            docs,
            docs[::5].assign(
                doc_id=-1 - docs.doc_id, text=docs.text + " and a few more words"
            ),
        ]
    )
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    groups = reference_groups(zip(docs.doc_id, docs.text))
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert len({group_id for _, _, group_id in expected}) < len(
        {value for _, value, _ in expected}
    )
    assert to_sorted_tuples(
        group_near_duplicates(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)
