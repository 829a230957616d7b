"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cardsift.sources import files

_folder_by_application: dict[str, str] = {}
_lock = threading.Lock()
_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's subfolder of the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _folder_by_application:
            _folder_by_application[app_id] = files.make_temporary_folder(
                spark, _get_checkpoint_root(spark)
            )
    return f"{_folder_by_application[app_id]}/{name}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if none is set, so MLlib can truncate lineage during long training runs."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. DataFrames that read them must not be used afterwards."""
    paths = []
    token = _tables_in_scope.set(paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in paths:
            files.remove(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    The result is stored as Parquet, so later reads benefit from column pruning. It is deleted when the innermost
    `scratch_scope` exits, or when the application ends if no scope is active.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    _tables_in_scope.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count("*").alias("n_rows"))),
        observation.get["n_rows"],
    )
