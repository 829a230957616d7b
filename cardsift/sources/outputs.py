"""Job output folders, in which each table, model and JSON record is written once and reused on reruns."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from cardsift.sources import files
from cardsift.sources.scratch import scratch_path, scratch_scope


class JobFolder:
    """A folder of named outputs, each written atomically.

    Each output method takes a function that builds the output and calls it only if the output does not exist.
    A job composed of these idempotent steps can be resumed after an interruption by rerunning it.
    A step's scratch tables are deleted once its output is written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str | None,
        job: str,
        inputs: Sequence[str] = (),
        **settings: Any,
    ) -> "JobFolder":
        """Open the output folder for a run of `job`, or a new scratch folder if `path` is None.

        Raises `FileExistsError` if it was created for another job, inputs or settings, as its outputs would be stale.
        """
        if path is None:
            return cls(spark, scratch_path(spark, job))
        folder = cls(spark, path)
        run_metadata = {
            "job": job,
            "inputs": [files.fingerprint(spark, source) for source in inputs],
            **settings,
        }
        if folder.record("run", lambda: run_metadata) != json.loads(
            json.dumps(run_metadata)
        ):
            raise FileExistsError(
                f"{path} holds the results of another job, input or setting; use a new folder"
            )
        return folder

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "JobFolder":
        return JobFolder(self.spark, self.path_of(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def table(
        self, name: str, build: Callable[[], DataFrame], compression: str | None = None
    ) -> DataFrame:
        """Return the Parquet table `name`, building it if missing. `compression` defaults to the session's codec."""
        if self.has(name):
            return self.read(name)
        with scratch_scope(self.spark):
            df = build()
            files.publish(
                self.spark,
                self.path_of(name),
                partial(df.write.parquet, compression=compression),
            )
        return self.spark.read.schema(df.schema).parquet(self.path_of(name))

    def partitioned_table(
        self, name: str, schema: str, column: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the Parquet table `name`, partitioned by `column` for partition pruning, building it if missing."""
        if not self.has(name):
            with scratch_scope(self.spark):
                files.publish(
                    self.spark,
                    self.path_of(name),
                    build().write.partitionBy(column).parquet,
                )
        return self.spark.read.schema(schema).parquet(self.path_of(name))

    def model(self, name: str, fit: Callable[[], Model]) -> str:
        """Return the path of the MLlib model `name`, fitting and saving it if missing."""
        if not self.has(name):
            with scratch_scope(self.spark):
                files.publish(self.spark, self.path_of(name), fit().save)
        return self.path_of(name)

    def read_record(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, self.path_of(f"{name}.json")))

    def record(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the small JSON document `name`, computing and saving it if missing."""
        if not self.has(f"{name}.json"):
            write = partial(
                files.write_text, self.spark, text=json.dumps(compute(), indent=2)
            )
            files.publish(self.spark, self.path_of(f"{name}.json"), write)
        return self.read_record(name)
