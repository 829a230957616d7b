"""Read input tables stored as Parquet files or folders named `<table>.parquet` in a single input folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from cardsift.schema import (
    LABELLED_SPLIT,
    POSITION_COLUMN,
    TABLE_SCHEMAS,
    UNLABELLED_SPLIT,
)
from cardsift.sources import files

_HALF_RANGE = 2**62


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def table_paths(input_dir: str, names: Sequence[str]) -> list[str]:
    return [table_path(input_dir, name) for name in names]


def check_schema(df: DataFrame, expected_schema: StructType, name: str) -> DataFrame:
    """Select the columns in `expected_schema`, dropping extras. Raise `SchemaError` if any are missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return check_schema(
        spark.read.parquet(table_path(input_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "txn_labelled")


def read_unlabelled(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "txn_unlabelled")


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "txn_feed")


def _add_split_and_position(export: DataFrame, split: str, is_first: bool) -> DataFrame:
    row_ord = col("row_ord")
    position = when(
        row_ord.between(-_HALF_RANGE, _HALF_RANGE - 1),
        row_ord + (-_HALF_RANGE if is_first else _HALF_RANGE),
    ).otherwise(raise_error("row_ord must be present and smaller than 2^62 in size"))
    return export.select(
        lit(split).alias("split"), position.alias(POSITION_COLUMN), "*"
    )


def union_exports(
    labelled: DataFrame, unlabelled: DataFrame, labelled_first: bool = True
) -> DataFrame:
    """Union both exports by column name, with a null label on the unlabelled rows.

    `split` identifies each row's source export. `input_pos` is a unique sort key that orders rows by export,
    then by `row_ord`. It defines which row counts as first and breaks ties between equal timestamps.
    """
    return _add_split_and_position(
        labelled, LABELLED_SPLIT, labelled_first
    ).unionByName(
        _add_split_and_position(unlabelled, UNLABELLED_SPLIT, not labelled_first),
        allowMissingColumns=True,
    )


def row_key_from_position(position: Column) -> tuple[Column, Column]:
    """Decode an `input_pos` into `split` and `row_ord`, assuming the labelled export is ordered first."""
    is_first = position < 0
    split = when(is_first, LABELLED_SPLIT).otherwise(UNLABELLED_SPLIT)
    return split, position + when(is_first, _HALF_RANGE).otherwise(-_HALF_RANGE)


def read_exports(
    spark: SparkSession, input_dir: str, labelled_first: bool = True
) -> DataFrame:
    return union_exports(
        read_labelled(spark, input_dir),
        read_unlabelled(spark, input_dir),
        labelled_first,
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(input_dir, name)
    # The file source treats a plain path as a directory, so a single file must be specified as a glob.
    return reader.parquet(
        f"{input_dir}/{{{name}}}.parquet" if files.is_file(spark, path) else path
    )
