"""Parquet datasets bucketed by key, so joins on that key do not shuffle them.

Spark stores bucketing metadata only in its catalog. This module persists it alongside the data and registers
an external table in the session catalog only while the dataset is being written or opened.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources import files

# About 150 MB of transactions. Each bucket is sorted and written by one task, and read by one task in a join.
ROWS_PER_BUCKET = 500_000

_MAX_BUCKETS = 100_000
_LAYOUT_FILE = "_layout.json"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    name = f"cardsift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    sorted_by: Sequence[str],
    n_rows: int,
) -> None:
    """Publish one file per bucket of `key`, sorted by `sorted_by`. The estimate `n_rows` sets the bucket count."""
    spark = rows.sparkSession
    n_buckets = min(max(math.ceil(n_rows / ROWS_PER_BUCKET), 1), _MAX_BUCKETS)
    layout = {
        "columns": rows.schema.toNullable().toDDL(),
        "key": list(key),
        "buckets": n_buckets,
    }

    def write(staging_path: str) -> None:
        writer = (
            rows.repartition(n_buckets, *key)
            .write.bucketBy(n_buckets, *key)
            .sortBy(*sorted_by)
        )
        with _temporary_table_name(spark) as name:
            writer.saveAsTable(name, "parquet", path=staging_path)
        files.write_text(spark, f"{staging_path}/{_LAYOUT_FILE}", json.dumps(layout))

    files.publish(spark, files.qualify_path(spark, path), write)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    layout = json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({', '.join(layout['key'])}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)
