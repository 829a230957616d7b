"""Jobs that preview, validate and sort the two exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators.blocks import SortKey
from cardsift.operators.history import add_row_numbers
from cardsift.operators.relational import top_rows
from cardsift.operators.validation import count_failures, failing_rows
from cardsift.schema import EXPORT_TABLES, POSITION_COLUMN, ROW_KEY
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import read_exports, table_paths

TIME_HOLDER_ORDER = ("locdt", "loctm", "chid", "cano")


def preview_exports(spark: SparkSession, input_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` rows of the unioned exports in input order."""
    return top_rows(read_exports(spark, input_dir), [POSITION_COLUMN], n_rows).drop(
        POSITION_COLUMN
    )


def validate_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows in each export with a duplicate key or an invalid time, ID, amount or flag.

    Writes those rows to `failing_rows`, each with the names of its failed checks.
    """
    transactions = read_exports(spark, input_dir)
    folder = JobFolder.open(
        spark,
        output_dir,
        "validate_transactions",
        table_paths(input_dir, EXPORT_TABLES),
    )
    invalid_rows = folder.table(
        "failing_rows", lambda: failing_rows(transactions).drop(POSITION_COLUMN)
    )
    return count_failures(invalid_rows, transactions)


def sort_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    order: Sequence[str | SortKey] = TIME_HOLDER_ORDER,
) -> DataFrame:
    """Sort all transactions globally, chronologically by default, and assign row numbers.

    A key like 'conam:desc' sorts in descending order. Nulls sort last and ties keep input order. Writes all fields
    to `sorted`, whose file names follow the sort order.
    """
    transactions = read_exports(spark, input_dir)
    inputs = table_paths(input_dir, EXPORT_TABLES)
    folder = JobFolder.open(
        spark,
        output_dir,
        "sort_transactions",
        inputs,
        order=[str(key) for key in order],
    )
    sort_keys = [*order, POSITION_COLUMN]
    sorted_df = folder.table(
        "sorted",
        lambda: add_row_numbers(transactions, sort_keys, "sort_position").drop(
            POSITION_COLUMN
        ),
    )
    return sorted_df.select(*ROW_KEY, "sort_position", "txkey", *TIME_HOLDER_ORDER)
