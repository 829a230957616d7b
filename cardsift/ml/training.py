"""Training set preparation for reproducible, seeded MLlib fits."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from cardsift.functions.payments import is_fraud, is_normal
from cardsift.schema import OTHER_CODE
from cardsift.sources.scratch import enable_checkpoints

# With fewer rows than this, a task's launch overhead exceeds its run time.
ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000
# Twelve tasks divide evenly across most core counts.
_TASKS_PER_WAVE = 12
# Per-core budget for the combined cached data of concurrent fits.
_CACHE_BYTES_PER_CORE = 512 * 1024 * 1024
_MAX_CONCURRENT_FITS = 16
# MLlib's cache overhead per row, excluding one bin index per predictor and one value per concurrently grown tree.
_CACHED_ROW_BYTES = 200


class InsufficientTrainingDataError(ValueError):
    """Raised when the training data is empty or is missing a class."""


def feature_array(columns: Sequence[str], fill_value: float = OTHER_CODE) -> Column:
    """Combine the columns into an array of doubles, replacing nulls with `fill_value`."""
    return array(
        *(
            coalesce(col(name).cast("double"), lit(float(fill_value)))
            for name in columns
        )
    )


def count_classes(rows: DataFrame) -> tuple[int, int]:
    """Return the normal and fraud row counts."""
    return tuple(rows.agg(count_if(is_normal()), count_if(is_fraud())).first())


def require_both_classes(rows: DataFrame) -> tuple[int, int]:
    normals, frauds = count_classes(rows)
    if not normals or not frauds:
        raise InsufficientTrainingDataError(
            f"Training needs both classes, but got {normals} normal rows and {frauds} frauds"
        )
    return normals, frauds


def balanced_class_weight(normals: int, frauds: int) -> Column:
    """Return a weight column that gives the fraud and normal classes equal total weight."""
    return when(is_fraud(), normals / max(frauds, 1)).otherwise(1.0)


def task_count(n_rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return the number of partitions for a training set, based on its row count and independent of the cluster.

    At each tree level, every task builds and shuffles histograms for all nodes, regardless of its row count.
    Once there is a full wave of tasks, partitions therefore grow to their maximum size before another wave is added.
    """
    n_waves = math.ceil(n_rows / (_TASKS_PER_WAVE * _MAX_ROWS_PER_TASK))
    return max(min(math.ceil(n_rows / rows_per_task), n_waves * _TASKS_PER_WAVE), 1)


def max_concurrent_fits(
    spark: SparkSession, n_rows: int, n_predictors: int, forest_trees: int = 1
) -> int:
    """Return how many tree models of this size can be fitted concurrently.

    Each fit scans its cached rows hundreds of times, so fits must not evict each other's data to disk.
    """
    bytes_per_fit = max(n_rows, 1) * (
        _CACHED_ROW_BYTES + 4 * (n_predictors + forest_trees)
    )
    cache_budget = spark.sparkContext.defaultParallelism * _CACHE_BYTES_PER_CORE
    return min(max(cache_budget // bytes_per_fit, 1), _MAX_CONCURRENT_FITS)


def build_training_set(
    rows: DataFrame,
    id_cols: Sequence[str],
    n_rows: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by `id_cols`, sort each partition by them, then drop them and checkpoint the result.

    The layout is independent of the input storage and the cluster. MLlib seeds its sampling by partition and
    position, so this makes seeded fits reproducible, even after an executor loss. Checkpointing also truncates the
    query plan, so a fit's many short jobs start faster.
    """
    enable_checkpoints(rows.sparkSession)
    return (
        rows.repartition(task_count(n_rows, rows_per_task), *id_cols)
        .sortWithinPartitions(*id_cols)
        .drop(*id_cols)
        .checkpoint()
    )


def build_balanced_training_set(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Build a training set from labelled rows, with a `weight` column that balances the two classes."""
    normals, frauds = require_both_classes(rows)
    return build_training_set(
        rows.withColumn("weight", balanced_class_weight(normals, frauds)),
        id_cols,
        normals + frauds,
    )
