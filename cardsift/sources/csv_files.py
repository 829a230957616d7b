"""Read transaction exports from CSV files with a header, no quoting and empty fields for missing values.

Files are read as text and parsed here because Spark's CSV reader does not report line numbers or
rejection reasons, and parses an integer code written as `5.0` as null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.types import IntegerType

from cardsift.operators.history import add_row_numbers
from cardsift.operators.relational import any_null, update_where
from cardsift.schema import (
    AMOUNT_FIELDS,
    FIELDS,
    INPUT_FIELDS,
    LABELLED_SPLIT,
    TRANSACTION_SCHEMA,
    UNLABELLED_SPLIT,
)
from cardsift.sources import files
from cardsift.sources.dictionary import SHEET_FILE
from cardsift.sources.scratch import materialize_with_count

LABELLED_FILE_PREFIX = "training"
REQUIRED_FIELDS = ("txkey", "locdt", "loctm", "cano")
UNKNOWN_LABEL = -1

# Possible outcomes of parsing a line, in order of precedence.
PARSE_OUTCOMES = ("skipped", "wrong_width", "missing_needed", "bad_number", "good")
REJECTION_REASONS = ("wrong_width", "missing_needed", "bad_number")

_CSV_GLOB = "*.[cC][sS][vV]"
_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate")
_READABLE_FILES_GLOB = f"{_CSV_GLOB}{{,{','.join(_COMPRESSION_SUFFIXES)}}}"
_READABLE_PATH_PATTERN = re.compile(
    rf".*/[^._/][^/]*\.(?i:csv)(?:{'|'.join(map(re.escape, _COMPRESSION_SUFFIXES))})?"
)
_INTEGER_FIELDS = tuple(
    field.name for field in TRANSACTION_SCHEMA if field.dataType == IntegerType()
)
_INTEGER_PATTERN = r"-?[0-9]+(?:\.0+)?"
_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


class UnreadableFilesError(ValueError):
    """Raised when a folder contains CSV files that would be silently skipped."""


def get_export_glob(spark: SparkSession, folder: str) -> str:
    """Return a glob for the plain and compressed CSV files in a folder, matching `.csv` case-insensitively.

    Raises `UnreadableFilesError` listing any CSV files that are hidden, in a subfolder or in an unsupported archive.
    """
    candidate_glob = f"{_CSV_GLOB}{{,.*}}"
    unreadable = [
        path
        for path in files.matching_paths(spark, f"{folder}/{candidate_glob}")
        if not _READABLE_PATH_PATTERN.fullmatch(path)
    ]
    if unreadable := unreadable + files.matching_paths(
        spark, f"{folder}/*/{candidate_glob}"
    ):
        raise UnreadableFilesError(
            f"Unpack, rename or move these files, which cannot be read: {', '.join(unreadable)}"
        )
    return f"{folder}/{_READABLE_FILES_GLOB}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transaction files in a folder as rows of `file_name`, 1-based `line_no` and `line_text`.

    Large files are read as multiple input splits, so lines are ordered by split offset, then position in the split.
    """
    lines = spark.read.text(get_export_glob(spark, folder)).select(
        url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("turn"),
        col("value").alias("line_text"),
    )
    lines, n_lines = materialize_with_count(
        lines.filter(col("file_name") != SHEET_FILE)
    )
    return add_row_numbers(
        lines, ["piece", "turn"], "line_no", ["file_name"], n_lines
    ).drop("piece", "turn")


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace `line_id`, which may have gaps, with a consecutive `line_no` within each file."""
    return add_row_numbers(lines, ["line_id"], "line_no", keys=["file_name"]).drop(
        "line_id"
    )


def _all_match(pattern: str, columns: Sequence[str]) -> Column:
    """Check that all non-null values match. Matching their concatenation is much cheaper than matching each one."""
    return concat_ws(",", *columns).rlike(rf"\A(?:{pattern}(?:,|\z))*+\z")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `split`, parse `outcome` and typed fields. The fields are valid only if the outcome is `good`."""
    is_labelled = col("file_name").startswith(LABELLED_FILE_PREFIX)
    line, cells = col("line_text"), col("_cells")
    outcome = (
        when((line == "") | line.startswith(f"{FIELDS[0]},"), "skipped")
        .when(
            size(cells) != when(is_labelled, len(FIELDS)).otherwise(len(INPUT_FIELDS)),
            "wrong_width",
        )
        .when(any_null(REQUIRED_FIELDS), "missing_needed")
        .when(
            _all_match(_INTEGER_PATTERN, _INTEGER_FIELDS)
            & _all_match(_DECIMAL_PATTERN, AMOUNT_FIELDS),
            "good",
        )
        .otherwise("bad_number")
    )
    raw_df = (
        lines.withColumn(
            "split", when(is_labelled, LABELLED_SPLIT).otherwise(UNLABELLED_SPLIT)
        )
        .withColumn("_cells", split(line, ",", len(FIELDS) + 1))
        .withColumns(
            {
                name: nullif(get(cells, index), lit(""))
                for index, name in enumerate(FIELDS)
            }
        )
        .withColumn("outcome", outcome)
        .drop("_cells")
    )

    # Cast integers via double, which represents every 32-bit integer exactly and accepts values such as `5.0`.
    numeric_df = raw_df.withColumns(
        {
            name: col(name).try_cast("double")
            for name in (*_INTEGER_FIELDS, *AMOUNT_FIELDS)
        }
    )
    has_overflow = (least(*_INTEGER_FIELDS) < -(2**31)) | (
        greatest(*_INTEGER_FIELDS) >= 2**31
    )
    validated_df = update_where(
        numeric_df,
        (col("outcome") == "good") & has_overflow,
        {"outcome": lit("bad_number")},
    )
    typed_df = validated_df.withColumns(
        {name: col(name).try_cast("int") for name in _INTEGER_FIELDS}
    )
    return typed_df.withColumn("label", nullif(col("label"), lit(UNKNOWN_LABEL)))


def count_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by parse outcome."""
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in PARSE_OUTCOMES
        ),
    )
