"""Connected components by iterative randomized contraction.

Edges are partitioned evenly into tasks of bounded size. Each task finds its local components, every node is
merged into the lowest-hash node that any task connected it to, and the remaining edges go into the next
iteration. An iteration removes a constant fraction of the nodes on average (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), so long chains take logarithmically many iterations, not one per hop.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from cardsift.operators.lookup import join_lookup
from cardsift.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def _compute_representatives(edges_df: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Map each `node` to the representative (`leader`) in its component that it is merged into."""

    def find_local_representatives(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        edges_pdf = pd.concat(batches)
        endpoint_indices, nodes = pd.factorize(
            np.concatenate([edges_pdf["a"], edges_pdf["b"]])
        )
        hashes = np.empty(len(nodes), np.int64)
        hashes[endpoint_indices] = np.concatenate(
            [edges_pdf["a_draw"], edges_pdf["b_draw"]]
        )
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[endpoint_indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame(
            {
                "node": nodes[hash_order],
                "leader": nodes[hash_order[root]],
                "draw": hashes[hash_order[root]],
            }
        )

    hashed_df = edges_df.withColumns(
        {f"{endpoint}_draw": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    schema = hashed_df.select(
        col("a").alias("node"), col("a").alias("leader"), col("a_draw").alias("draw")
    ).schema
    if n_tasks == 1:
        # A single task sees every edge and emits each node once, so no shuffle or aggregation is needed.
        return (
            hashed_df.coalesce(1)
            .mapInPandas(find_local_representatives, schema)
            .drop("draw")
        )
    local_representatives_df = hashed_df.repartition(n_tasks, "a", "b").mapInPandas(
        find_local_representatives, schema
    )
    return local_representatives_df.groupBy("node").agg(
        F.min(struct("draw", "leader"))["leader"].alias("leader")
    )


def _replace_with_representative(
    df: DataFrame, column: str, representatives_df: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    lookup_df = representatives_df.select(
        col("node").alias(column), col("leader").alias("_next")
    )
    return (
        join_lookup(df, lookup_df, [column])
        .withColumn(column, coalesce("_next", column))
        .drop("_next")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        edges_df.where(col("a") != col("b")).select(*endpoints).distinct()
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` linked to another by the edges (`a`, `b`), with its `component`, identified by a member node."""
    edges_df = _normalize_edges(edges_df)
    contractions = []
    while n_edges := edges_df.count():
        representatives_df = materialize(
            _compute_representatives(
                edges_df, math.ceil(n_edges / edges_per_task), seed=len(contractions)
            )
        )
        contractions.append(representatives_df)
        if n_edges <= edges_per_task:
            break
        edges_df = _normalize_edges(
            _replace_with_representative(
                _replace_with_representative(edges_df, "a", representatives_df),
                "b",
                representatives_df,
            )
        )

    components_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "leader")
    )
    for contraction_df in reversed(contractions):
        components_df = materialize(
            _replace_with_representative(contraction_df, "leader", components_df)
        )
    return components_df.withColumnRenamed("leader", "component")
