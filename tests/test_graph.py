import random
from collections import defaultdict
from itertools import pairwise

import pytest

from cardsift.operators.graph import connected_components
from cardsift.session import create_small_dataframe


@pytest.mark.parametrize("edges_per_task", [40, 100_000])
def test_connected_components_of_long_paths_stars_and_cycles(spark, edges_per_task):
    node_ids = [f"holder{i}" for i in range(1500)]
    random.Random(2).shuffle(node_ids)
    path = node_ids[:900]
    star = node_ids[900:1400]
    cycle = node_ids[1400:1450]
    paired_nodes = node_ids[1450:]
    edges = [
        *pairwise(path),
        *((leaf, star[0]) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [
        *zip(paired_nodes[::2], paired_nodes[1::2]),
        *zip(paired_nodes[1::2], paired_nodes[::2]),
        ("alone", "alone"),
        ("half", None),
    ]

    nodes_by_component = defaultdict(list)
    for row in connected_components(
        create_small_dataframe(spark, edges, "a string, b string"), edges_per_task
    ).collect():
        nodes_by_component[row.component].append(row.node)
    expected = [path, star, cycle, *zip(paired_nodes[::2], paired_nodes[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
