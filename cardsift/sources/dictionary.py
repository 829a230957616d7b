"""Read the manually maintained data dictionary that identifies categorical fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.schema import TABLE_SCHEMAS
from cardsift.sources import files
from cardsift.sources.tables import check_schema, read_table, table_path

SHEET_FILE = "field_dictionary.csv"
# The source spreadsheet's headers for field name and data format, and its format value for categorical fields.
SHEET_COLUMN_MAPPING = {"訓練資料欄位名稱": "column_name", "資料格式": "data_format"}
CATEGORICAL = "類別型"

_NON_PREDICTOR_COLUMNS = ("label", "row_ord")


def field_dictionary_path(spark: SparkSession, input_dir: str) -> str:
    """The sheet saved as `field_dictionary.csv` if there is one, or else its Parquet table."""
    csv_path = f"{input_dir}/{SHEET_FILE}"
    return (
        csv_path
        if files.exists(spark, csv_path)
        else table_path(input_dir, "field_dictionary")
    )


def has_field_dictionary(spark: SparkSession, input_dir: str) -> bool:
    return files.exists(spark, field_dictionary_path(spark, input_dir))


def read_field_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    path = field_dictionary_path(spark, input_dir)
    if not path.endswith(SHEET_FILE):
        return read_table(spark, input_dir, "field_dictionary")
    entries = spark.read.csv(
        path, header=True, multiLine=True, escape='"'
    ).withColumnsRenamed(SHEET_COLUMN_MAPPING)
    return check_schema(entries, TABLE_SCHEMAS["field_dictionary"], "field_dictionary")


def categorical_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return one `column_name` row per non-string predictor in `df` that the dictionary marks as categorical.

    Names and formats must match exactly. Duplicate or conflicting entries do not affect the result.
    """
    candidates = [
        name
        for name, dtype in df.dtypes
        if dtype != "string" and name not in _NON_PREDICTOR_COLUMNS
    ]
    entries = dictionary.filter(
        (col("data_format") == CATEGORICAL) & col("column_name").isin(candidates)
    )
    return entries.select("column_name").distinct()


def categorical_columns(dictionary: DataFrame, df: DataFrame) -> list[str]:
    """Return the names from `categorical_entries` in the column order of `df`."""
    categorical_names = {
        row.column_name for row in categorical_entries(dictionary, df).collect()
    }
    return [name for name in df.columns if name in categorical_names]
