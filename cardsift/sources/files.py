"""File utilities built on the Hadoop FileSystem API, so they work with any storage Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, including hidden files that Spark's readers ignore."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint(spark: SparkSession, path: str) -> dict[str, int]:
    """Compute a fingerprint from the name, size and modification time of each file Spark reads for a path or glob."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    metadata_hash = xxhash64(
        substring_index("path", "/", -1), "length", "modificationTime"
    )
    aggregates = {
        "files": count("*"),
        "bytes": F.sum("length"),
        "digest": bit_xor(metadata_hash),
    }
    return (
        files_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call `write` to create a file or folder at a hidden staging path, then rename it to `path`.

    This ensures that any output at `path` is complete. Existing output is never overwritten.
    """
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    folder, name = path.rsplit("/", 1)
    staging_path = f"{folder}/_drafts/{name}-{uuid.uuid4().hex}"
    write(staging_path)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"Could not publish {path}; is another run writing to the same folder?"
        )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent}/cardsift-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended only for this application's own temporary folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
