"""Ingestion of CSV exports into typed tables.

The input folder contains either the raw CSV files or a `txn_csv_lines` table of their lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardsift.operators.counts import count_rows
from cardsift.operators.history import add_row_numbers
from cardsift.operators.relational import split_by_null
from cardsift.schema import EXPORT_TABLES, FIELDS, TABLE_SCHEMAS
from cardsift.sources import files
from cardsift.sources.csv_files import (
    REJECTION_REASONS,
    count_outcomes,
    get_export_glob,
    number_lines,
    parse_lines,
    read_lines,
)
from cardsift.sources.dictionary import has_field_dictionary, read_field_dictionary
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, read_table, table_path

_LINES = "txn_csv_lines"


def _has_line_table(spark: SparkSession, input_dir: str) -> bool:
    return files.exists(spark, table_path(input_dir, _LINES))


def _ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[JobFolder, DataFrame]:
    has_line_table = _has_line_table(spark, input_dir)
    source = (
        table_path(input_dir, _LINES)
        if has_line_table
        else get_export_glob(spark, input_dir)
    )
    folder = JobFolder.open(spark, output_dir, "ingest_csv_files", [source])

    def parse_and_quarantine() -> DataFrame:
        lines = (
            number_lines(read_table(spark, input_dir, _LINES))
            if has_line_table
            else read_lines(spark, input_dir)
        )
        is_rejected = col("outcome").isin(*REJECTION_REASONS)
        parsed = materialize(
            parse_lines(lines).withColumn(
                "line_text", when(is_rejected, col("line_text"))
            )
        )
        rejected = parsed.filter(is_rejected).withColumnRenamed("outcome", "reason")
        folder.table(
            "quarantine",
            lambda: rejected.select("file_name", "line_no", "reason", "line_text"),
        )
        return parsed.filter(col("outcome") == "good").select(
            "file_name", "line_no", "split", *FIELDS
        )

    return folder, folder.table("transactions", parse_and_quarantine)


def ingest_csv_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the labelled and unlabelled CSV files into one typed table, quarantining invalid lines.

    Writes `transactions`, with each row's source file and line number, and `quarantine`, with each
    rejected line's raw text and rejection reason. Empty lines and headers are skipped.
    """
    return _ingest(spark, input_dir, output_dir)[1]


def audit_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lines of each CSV file by parse outcome: skipped, rejected (by reason) or valid."""
    has_line_table = _has_line_table(spark, input_dir)
    lines = (
        read_table(spark, input_dir, _LINES)
        if has_line_table
        else read_lines(spark, input_dir)
    )
    return count_outcomes(parse_lines(lines))


def convert_csv_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files into a Parquet input folder for all other jobs, and return the row count of each export.

    Writes the outputs of `ingest_csv_files`, then `txn_labelled.parquet` and `txn_unlabelled.parquet` with rows
    numbered by file name and line, and `field_dictionary.parquet` if the input has a dictionary. Rows with a
    null label go to the unlabelled export, regardless of their source file.
    """
    folder, transactions = _ingest(spark, input_dir, output_dir)

    def write_export(name: str, df: DataFrame) -> None:
        columns = TABLE_SCHEMAS[name].names
        folder.table(
            f"{name}.parquet",
            lambda: add_row_numbers(df, ["file_name", "line_no"], "row_ord").select(
                columns
            ),
        )

    for name, df in zip(EXPORT_TABLES, split_by_null(transactions, "label")):
        write_export(name, df)
    if has_field_dictionary(spark, input_dir):
        folder.table(
            "field_dictionary.parquet", lambda: read_field_dictionary(spark, input_dir)
        )
    return count_rows(read_exports(spark, folder.path), "split")
