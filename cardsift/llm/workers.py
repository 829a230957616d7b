"""Helpers for applying Python functions to text columns on executors, in bounded-size chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import cardsift
from cardsift.sources import files
from cardsift.sources.scratch import scratch_path

CHUNK_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added to the application later."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_app_ids:
            return
        root = Path(cardsift.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(root.rglob("*.py")):
                archive.write(source, source.relative_to(root.parent))
        path = f"{scratch_path(spark, 'library')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size, unless it is already configured.

    The default batch of 10,000 rows can hold tens of megabytes of text, with several copies in both the JVM and Python.
    """
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `CHUNK_BYTES` each over a string or binary array. Values are never split."""
    ends = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // CHUNK_BYTES, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_column_values(
    func_factory: Callable[[], Callable[[Any], Any]], values: Column, result_type: str
) -> Column:
    """Apply a Python function to a non-null string or binary column.

    Each task calls `func_factory` once to create the function. Use it to build lookup tables and initialize caches.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in iter_chunk_slices(batch):
                yield pa.array(
                    [func(value) for value in batch[chunk].to_pylist()], arrow_type
                )

    return arrow_udf(apply, spark_type)(values)


def fields(struct: Column, names: Sequence[str]) -> dict[str, Column]:
    """Return the given struct fields as a name-to-column mapping for `withColumns`."""
    return {name: struct[name] for name in names}


class MemoCache(dict):
    """Size-bounded memoization cache for a single-argument function. A cache hit is a plain dict lookup."""

    def __init__(self, function: Callable[[Any], Any], max_entries: int):
        super().__init__()
        self.function = function
        self.max_entries = max_entries

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self.max_entries:
            # Evict the newest half, since frequent keys tend to be inserted first.
            for _ in range(len(self) // 2):
                self.popitem()
        value = self[key] = self.function(key)
        return value
