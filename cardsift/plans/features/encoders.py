"""Standalone feature encoding jobs for the transaction exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions import clock
from cardsift.functions.payments import channel, log_amount
from cardsift.operators import encoding
from cardsift.operators.relational import add_derived_columns
from cardsift.plans.features.table import kept_locations
from cardsift.schema import (
    CODE_FIELDS,
    EXPORT_TABLES,
    FLAG_FIELDS,
    ID_FIELDS,
    LABELLED_SPLIT,
    MEASURE_FIELDS,
    ROW_KEY,
)
from cardsift.sources.dictionary import categorical_columns, read_field_dictionary
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import (
    read_exports,
    row_key_from_position,
    table_path,
    table_paths,
)


def derive_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add time, channel and log-amount features, as an example of deriving columns with a custom function."""

    def build_row_features(_: DataFrame) -> dict[str, Column]:
        return {
            **clock.time_parts(),
            "hrs_loctm": clock.hours_of_day(),
            "mins_loctm": clock.minutes_of_day(),
            "ecfg_3dsmk": channel(),
            "log_conam": log_amount(),
        }

    transactions = read_exports(spark, input_dir)
    derived = add_derived_columns(transactions, build_row_features)
    return derived.select(
        *ROW_KEY, "txkey", *derived.columns[len(transactions.columns) :]
    )


def id_dictionary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode cardholder, card, merchant and acquirer IDs in order of first appearance and write `id_dictionary`."""
    transactions = read_exports(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "id_dictionary", table_paths(input_dir, EXPORT_TABLES)
    )

    def build_dictionary() -> DataFrame:
        entries = encoding.assign_codes(
            encoding.find_first_appearances(transactions, ID_FIELDS)
        )
        split, row_ord = row_key_from_position(col("first_seen"))
        return entries.select(
            "column_name",
            "code",
            "id_value",
            split.alias("first_split"),
            row_ord.alias("first_row_ord"),
            "n_rows",
        )

    return folder.table("id_dictionary", build_dictionary)


def frequency_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Frequency-encode the codes and flags marked categorical in the field dictionary, as shares of non-null rows."""
    fields = (*CODE_FIELDS, *FLAG_FIELDS)
    df = read_exports(spark, input_dir).select(*ROW_KEY, *fields)
    categorical = categorical_columns(read_field_dictionary(spark, input_dir), df)
    encoded = encoding.encode_frequencies(
        df, materialize(encoding.fit_frequencies(df, categorical)), categorical
    )
    return encoded.select(*ROW_KEY, *(col(name).cast("double") for name in fields))


def collapse_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group rare countries and low-fraud domestic cities under the code -1."""
    transactions = read_exports(spark, input_dir)
    retained_locations = materialize(kept_locations(transactions))
    return encoding.group_rare_locations(
        transactions.select(*ROW_KEY, "stocn", "scity"), retained_locations
    )


def standardize(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the numeric fields of both exports using the labelled export's statistics, saved as `scales`."""
    df = read_exports(spark, input_dir).select(*ROW_KEY, *MEASURE_FIELDS)
    labelled = df.filter(col("split") == LABELLED_SPLIT)
    folder = JobFolder.open(
        spark, output_dir, "standardize", [table_path(input_dir, "txn_labelled")]
    )
    return encoding.apply_scaling(
        df,
        folder.table("scales", lambda: encoding.fit_scales(labelled, MEASURE_FIELDS)),
    )


def one_hot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write `vocabulary` from the labelled export, then one-hot encode both exports' codes in sparse form."""
    df = read_exports(spark, input_dir).select(*ROW_KEY, *CODE_FIELDS)
    labelled = df.filter(col("split") == LABELLED_SPLIT)
    folder = JobFolder.open(
        spark, output_dir, "one_hot", [table_path(input_dir, "txn_labelled")]
    )
    vocabulary = folder.table(
        "vocabulary", lambda: encoding.fit_vocabulary(labelled, CODE_FIELDS)
    )
    return encoding.encode_one_hot(df, vocabulary, CODE_FIELDS).select(
        *ROW_KEY, "width", "hot"
    )
