"""One-dimensional k-means clustering.

Duplicate values are first aggregated into weighted points, which Spark summarises in a histogram of bounded
size. Dynamic programming finds the optimal clustering of that histogram, and its centres initialise Lloyd's
algorithm on the weighted points. Unlike random initialisation, this is deterministic and near-optimal.
All values of k share each pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, when

from cardsift.operators.relational import to_long
from cardsift.sources.scratch import materialize

_QUANTILE_BINS = 1_000
_EQUAL_WIDTH_BINS = 250
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres in ascending order, and the sum of squared distances from each row to its nearest centre."""

    centres: Sequence[float]
    sse: float


def nearest_centre(value: Column, centres: Sequence[float]) -> Column:
    """Return the zero-based index of the nearest centre. `centres` must be in ascending order."""
    return sum(
        ((value > (low + high) / 2).cast("int") for low, high in pairwise(centres)),
        lit(0),
    )


def _weighted_sum(value: Column) -> Column:
    # Sum as decimals so that the centres do not depend on task completion order.
    return F.sum((value * col("weight")).cast("decimal(38,18)")).cast("double")


def _weighted_mean() -> Column:
    mean = _weighted_sum(col("value")) / F.sum("weight")
    return (
        when(F.min("value") == F.max("value"), F.min("value"))
        .otherwise(mean)
        .alias("mean")
    )


def _histogram(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and weight of each bin, in ascending bin order.

    Combining equal-width and quantile edges keeps the bins narrow, with few distinct values in each.
    """
    quantiles = points.approxQuantile(
        "value", np.linspace(0, 1, _QUANTILE_BINS + 1).tolist(), 0.1 / _QUANTILE_BINS
    )
    if not quantiles:
        return np.empty(0), np.empty(0)
    edges = sorted(
        {
            -math.inf,
            *quantiles,
            *np.linspace(quantiles[0], quantiles[-1], _EQUAL_WIDTH_BINS).tolist(),
            math.inf,
        }
    )
    binned = Bucketizer(splits=edges, inputCol="value", outputCol="bin").transform(
        points
    )
    _, means, weights = np.array(
        sorted(binned.groupBy("bin").agg(_weighted_mean(), F.sum("weight")).collect())
    ).T
    return means, weights


def _find_optimal_centres(
    means: np.ndarray, weights: np.ndarray, max_k: int
) -> list[list[float]]:
    """For k = 1, 2, ..., return the centres of the k contiguous bin segments that minimise the squared error."""
    cum_weight, cum_sum, cum_squares = (
        np.concatenate([[0], np.cumsum(weights * means**power)]) for power in range(3)
    )
    start, end = np.triu_indices(len(cum_weight), 1)
    segment_sse = np.full((len(cum_weight), len(cum_weight)), np.inf)
    segment_sum = cum_sum[end] - cum_sum[start]
    segment_sse[start, end] = (
        cum_squares[end]
        - cum_squares[start]
        - segment_sum**2 / (cum_weight[end] - cum_weight[start])
    )

    min_sse = segment_sse[0]
    backpointers = []
    solutions = []
    for _ in range(min(max_k, len(means))):
        bounds = [len(means)]
        for starts in reversed(backpointers):
            bounds.insert(0, starts[bounds[0]])
        segments = [slice(*segment) for segment in pairwise([0, *bounds])]
        solutions.append(
            [
                float(
                    np.average(means[segment], weights=weights[segment]).clip(
                        *means[segment][[0, -1]]
                    )
                )
                for segment in segments
            ]
        )
        candidate_sse = min_sse[:, None] + segment_sse
        min_sse = candidate_sse.min(axis=0)
        backpointers.append(candidate_sse.argmin(axis=0))
    return solutions


def fit_kmeans(
    rows: DataFrame, column: str, k_values: Sequence[int], max_iterations: int = 1000
) -> dict[int, Clustering]:
    """Cluster the non-null values for each k. With fewer than k distinct values, each value becomes a centre."""
    values = rows.select(col(column).cast("double").alias("value")).filter(
        col("value").isNotNull()
    )
    points = materialize(values.groupBy("value").agg(count("*").alias("weight")))
    initial_centres = _find_optimal_centres(*_histogram(points), max(k_values))
    clusterings = {k: Clustering([], 0.0) for k in k_values}
    unconverged = {
        k: initial_centres[min(k, len(initial_centres)) - 1]
        for k in k_values
        if initial_centres
    }

    for _ in range(max_iterations):
        if not unconverged:
            break
        assigned_centres = {
            k: get(lit(centres), nearest_centre(col("value"), centres))
            for k, centres in unconverged.items()
        }
        assignments = to_long(
            points, assigned_centres, keep=["value", "weight"], name="k", value="centre"
        )
        sse = _weighted_sum((col("value") - col("centre")) ** 2).alias("error")
        clusters = sorted(
            assignments.groupBy("k", "centre").agg(_weighted_mean(), sse).collect()
        )
        for k, centres in list(unconverged.items()):
            by_centre = {
                cluster.centre: cluster for cluster in clusters if cluster.k == k
            }
            clusterings[k] = Clustering(
                centres, sum(cluster.error for cluster in by_centre.values())
            )
            unconverged[k] = [
                by_centre[centre].mean if centre in by_centre else centre
                for centre in centres
            ]
            if np.allclose(
                unconverged[k], centres, rtol=_CONVERGENCE_TOLERANCE, atol=0
            ):
                del unconverged[k]
    return clusterings
