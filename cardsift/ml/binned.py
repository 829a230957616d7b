"""Binned storage for large training sets (cached blocks, one byte per predictor) and the tree models trained on it.

MLlib stores several objects per row and iterates over them for every level of every tree, which dominates training
time on large datasets. For those, the same histograms are computed column-wise and aggregated by Spark.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import ArrayType

from cardsift.ml import histograms
from cardsift.ml.histograms import (
    BINS,
    Block,
    Tree,
    add_trees,
    to_feature_matrix,
    to_bins,
)
from cardsift.operators.sampling import uniform
from cardsift.session import create_small_dataframe
from cardsift.sources.scratch import enable_checkpoints

# Pickle by value so tasks can compute histograms on executors where the package is not installed.
cloudpickle.register_pickle_by_value(histograms)

# Below this many training rows, MLlib is fast enough and needs no Python workers.
_LARGE_SET_ROWS = 200_000
# As in MLlib, bin edges are computed from a bounded sample. All rows are then binned and used for training.
_BIN_EDGE_SAMPLE_ROWS = 50_000
# Sized so that a block's working arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 65_536


def is_large_training_set(n_rows: int) -> bool:
    return n_rows >= _LARGE_SET_ROWS


def max_unbinned_rows(n_rows: int) -> int:
    """Return an upper bound on the rows passed to MLlib for a training set of at most `n_rows` rows."""
    return min(n_rows, _LARGE_SET_ROWS)


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> list[float]:
    """Compute weighted quantile bin edges. With at most `BINS` distinct values, each gets its own bin."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints.tolist()
    fractions = np.bincount(inverse, weights) / weights.sum()
    ranks = np.arange(1, BINS)
    nearest = np.maximum(
        np.searchsorted(fractions.cumsum() - fractions / 2, ranks / BINS) - 1, 0
    )
    # When a frequent value spans several quantiles, shift the duplicate edges to neighboring values.
    return midpoints[
        np.minimum(np.maximum.accumulate(nearest - ranks), len(midpoints) - BINS)
        + ranks
    ].tolist()


@dataclass(frozen=True)
class BinnedRows:
    """Cached `blocks` of binned rows and the bin `edges` of each predictor."""

    blocks: RDD
    edges: list[list[float]]

    def release(self) -> None:
        self.blocks.unpersist()


def bin_rows(
    rows: DataFrame, id_columns: Sequence[str], n_rows: int, n_partitions: int
) -> BinnedRows:
    """Bin rows that have a `features` array, a non-negative integer `tag`, and a `weight` for computing bin edges.

    The blocks are independent of the input layout and the cluster, so training is reproducible for a given seed.
    """
    enable_checkpoints(rows.sparkSession)
    keyed = rows.select(
        uniform(id_columns, 0, "bins").alias("place"),
        col("tag").cast("int"),
        "features",
        "weight",
    )
    sample = (
        keyed.filter(col("place") < _BIN_EDGE_SAMPLE_ROWS / n_rows)
        .toArrow()
        .sort_by("place")
    )
    features = sample["features"].combine_chunks()
    weights = sample["weight"].to_numpy()
    edges = [
        compute_bin_edges(values, weights)
        for values in to_feature_matrix(features, len(features[0]))
    ]
    rows_per_block = _ROWS_PER_BLOCK

    @arrow_udf("binary")
    def bin_features(features: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(to_bins(features, edges).T.tobytes())
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(features), [None, buffer]
        ).cast(pa.binary())

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        block_size = math.ceil(len(table) / math.ceil(len(table) / rows_per_block))
        for start in range(0, len(table), block_size):
            block = table.slice(start, block_size)
            key = [TaskContext.get().partitionId(), start]
            bins = b"".join(block["bins"].to_numpy())
            tags = block["tag"].to_numpy().tobytes()
            yield pa.RecordBatch.from_pylist([{"key": key, "bins": bins, "tags": tags}])

    def unpack_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(edges))
        tags = np.frombuffer(row.tags, np.int32)
        return (
            tuple(row.key),
            bins.T.copy(),
            tags.astype(np.min_scalar_type(tags.max())),
        )

    binned = keyed.select("place", "tag", bin_features("features").alias("bins"))
    ordered = (
        binned.repartition(n_partitions, "place")
        .sortWithinPartitions(*binned.columns)
        .drop("place")
    )
    packed = ordered.mapInArrow(
        pack_blocks, "key array<bigint>, bins binary, tags binary"
    ).checkpoint()
    return BinnedRows(
        packed.rdd.map(unpack_block).persist(StorageLevel.MEMORY_AND_DISK), edges
    )


def root_only() -> np.ndarray:
    return np.array([[0, BINS, 0, 0]], np.int32)


def add_child_nodes(
    splits: np.ndarray,
    nodes: np.ndarray,
    predictors: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a copy of the tree with each of `nodes` split and its two new leaves appended."""
    children = len(splits) + np.arange(2 * len(nodes))
    leaves = np.column_stack(
        np.broadcast_arrays(0, BINS, children, splits[nodes, 3].repeat(2) + 1)
    )
    new_splits = np.concatenate([splits, leaves], dtype=np.int32)
    new_splits[nodes, :3] = np.column_stack([predictors, thresholds, children[::2]])
    return new_splits


def sample_predictors(
    rng: np.random.Generator, n_nodes: int, n_predictors: int, share: float
) -> np.ndarray:
    """Sample a fraction `share` of the predictors, rounded up, as split candidates for each node."""
    return np.sort(
        rng.random((n_nodes, n_predictors)).argsort(1)[
            :, : math.ceil(share * n_predictors)
        ]
    )


class BinnedTrees(Model, MLWritable, MLReadable):
    """Tree ensemble over binned predictors, compatible with MLlib's transform, persistence and pipeline APIs."""

    def __init__(self, edges: Sequence[Sequence[float]], trees: Sequence[Tree]):
        super().__init__()
        self.edges, self.trees = edges, trees

    def _from_sums(
        self, rows: DataFrame, finalize: Callable, accumulate: Callable = add_trees
    ) -> Column:
        """Sum each row's leaf values across trees and apply `finalize`. `features` may be an array or a vector."""
        edges = self.edges
        trees = self.trees
        leaf_values = self.trees[0][1]

        @arrow_udf("double")
        def apply_trees(features: pa.Array) -> pa.Array:
            sums = np.zeros((len(features), *leaf_values.shape[1:]), leaf_values.dtype)
            return pa.array(
                finalize(accumulate(sums, to_bins(features, edges), trees)),
                pa.float64(),
            )

        is_array = isinstance(rows.schema["features"].dataType, ArrayType)
        return apply_trees(
            col("features") if is_array else vector_to_array(col("features"))
        )

    def write(self) -> MLWriter:
        return _BinnedTreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BinnedTreesReader(cls)


class _BinnedTreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        def serialize_tree(tree: Tree) -> bytes:
            np.savez_compressed(buffer := io.BytesIO(), *tree)
            return buffer.getvalue()

        self.saveMetadata(
            self.instance, path, self.sparkSession, {"edges": self.instance.edges}
        )
        trees = create_small_dataframe(
            self.sparkSession,
            enumerate(map(serialize_tree, self.instance.trees)),
            "tree int, arrays binary",
        )
        trees.write.parquet(f"{path}/trees")


class _BinnedTreesReader(DefaultParamsReader):
    def load(self, path: str) -> BinnedTrees:
        tree_rows = sorted(self.sparkSession.read.parquet(f"{path}/trees").collect())
        trees = [tuple(np.load(io.BytesIO(row.arrays)).values()) for row in tree_rows]
        return self.cls(self.loadMetadata(path, self.sparkSession)["edges"], trees)


def apply_model(model: Model, rows: DataFrame, features: Column) -> DataFrame:
    """Apply a binned or MLlib model to a `features` array column. Only MLlib models need it copied to a vector."""
    is_binned = isinstance(model, BinnedTrees)
    return model.transform(
        rows.withColumn(
            "features", features if is_binned else array_to_vector(features)
        )
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the binned or MLlib model saved at `path`."""
    return DefaultParamsReader.loadParamsInstance(path, spark)
