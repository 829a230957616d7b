"""The cleaning job and the fitted state needed to apply the same cleaning to new data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardsift.functions.ratios import scale_threshold, sum_counts
from cardsift.ml.forest_imputer import (
    TARGET_COVERAGE,
    ForestImputer,
    ForestSettings,
    PredictorEncoding,
    chained_predictors,
    fill_with_imputers,
    fit_imputer,
    in_training_sample,
    select_target_classes,
)
from cardsift.operators.counts import count_rows
from cardsift.operators.encoding import fit_frequencies
from cardsift.operators.imputation import fill_constant, fill_sentinels, fit_sentinels
from cardsift.operators.missing import count_nulls
from cardsift.operators.relational import any_null, split_by_null
from cardsift.schema import EXPORT_TABLES, POSITION_COLUMN, ROW_KEY
from cardsift.session import map_concurrently
from cardsift.sources.dictionary import (
    categorical_columns,
    field_dictionary_path,
    read_field_dictionary,
)
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, table_paths

# Fields where null is treated as its own category, and fields that certain acquirers routinely omit.
CONSTANT_FILL_FIELDS = ("stscd", "mcc")
ACQUIRER_FILL_FIELDS = ("hcefg", "csmcu")
# Null count above which an acquirer gets its own sentinel value.
SENTINEL_NULL_THRESHOLD = 1_000


@dataclass(frozen=True)
class Census:
    """Aggregate counts for fitting sentinels and pooling locations, from one scan of `n_rows` transactions.

    `counts` holds `n_rows` grouped by country, city, label and the null pattern of the other codes (0 marks any
    non-null value). Rows with a null in `ACQUIRER_FILL_FIELDS` are also grouped by `acqic`.
    """

    counts: DataFrame
    n_rows: int

    @classmethod
    def stored(cls, transactions: DataFrame, folder: JobFolder) -> "Census":
        presence_flags = (
            when(col(name).isNotNull(), 0).alias(name)
            for name in ("etymd", *ACQUIRER_FILL_FIELDS)
        )
        acquirer = when(any_null(ACQUIRER_FILL_FIELDS), col("acqic")).alias("acqic")
        group_cols = ["stocn", "scity", "label", acquirer, *presence_flags]
        counts = folder.table("census", lambda: count_rows(transactions, *group_cols))
        return cls(counts, counts.agg(sum_counts("n_rows")).first()[0])


def load_or_fit_sentinels(census: Census, folder: JobFolder) -> DataFrame:
    threshold = scale_threshold(SENTINEL_NULL_THRESHOLD, census.n_rows)
    return folder.table(
        "sentinels",
        lambda: fit_sentinels(
            census.counts, ACQUIRER_FILL_FIELDS, threshold, weight="n_rows"
        ),
    )


def fill_by_rule(transactions: DataFrame, sentinels: DataFrame) -> DataFrame:
    """Impute the four rule-based code fields with constants or acquirer sentinels."""
    return fill_sentinels(
        fill_constant(transactions, CONSTANT_FILL_FIELDS),
        sentinels,
        ACQUIRER_FILL_FIELDS,
    )


@dataclass(frozen=True)
class Cleaner:
    """Fitted cleaning state. A field without an imputer, such as one with no nulls at fit time, is filled with -1."""

    sentinels: DataFrame
    imputers: Sequence[ForestImputer] = ()
    encoding: PredictorEncoding | None = None

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_by_null(df, *(imputer.target for imputer in self.imputers))

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Impute and materialize the small subset of rows with a null in any imputer's target column."""
        _, incomplete_df = self._split(transactions)
        if not self.imputers:
            return incomplete_df
        return materialize(
            fill_with_imputers(
                fill_by_rule(incomplete_df, self.sentinels),
                self.imputers,
                self.encoding,
            )
        )

    def fill_learned(self, df: DataFrame, predictions: DataFrame) -> DataFrame:
        """Impute entry mode, city and country by replacing incomplete rows with `predictions`."""
        complete_df, _ = self._split(df)
        return fill_constant(
            complete_df.unionByName(predictions.select(*df.columns)),
            list(TARGET_COVERAGE),
        )

    def clean(self, transactions: DataFrame) -> DataFrame:
        """Impute all seven code fields."""
        return fill_by_rule(
            self.fill_learned(transactions, self.predict(transactions)), self.sentinels
        )


def load_or_fit_cleaner(
    transactions: DataFrame,
    dictionary: DataFrame,
    folder: JobFolder,
    forest: ForestSettings,
) -> Cleaner:
    """Load the cleaner from `folder`, fitting and saving any missing components."""
    census = Census.stored(transactions, folder)
    sentinels = load_or_fit_sentinels(census, folder)
    filled = fill_by_rule(transactions, sentinels)
    categorical_cols = categorical_columns(
        dictionary, transactions.drop(POSITION_COLUMN)
    )
    frequencies = folder.table(
        "frequencies",
        lambda: fit_frequencies(filled, sorted({*categorical_cols, *TARGET_COVERAGE})),
    )
    encoding = PredictorEncoding(frequencies, categorical_cols)
    predictors = chained_predictors(filled, list(TARGET_COVERAGE))

    def find_incomplete_targets() -> list[str]:
        return [
            row.column_name
            for row in count_nulls(census.counts, list(TARGET_COVERAGE)).collect()
            if row.n_missing
        ]

    def load_or_fit_imputer(target: str) -> ForestImputer:
        imputer_folder = folder.subfolder(f"imputers/{target}")
        imputer = ForestImputer.load(imputer_folder)
        if imputer is None:
            target_classes = select_target_classes(
                frequencies, target, TARGET_COVERAGE[target]
            )
            # Rule-based fills never change a target, so sample the raw transactions to avoid their lookup joins.
            in_sample = in_training_sample(
                transactions, ROW_KEY, target, list(target_classes), forest
            )
            imputer = fit_imputer(
                filled,
                ROW_KEY,
                target,
                target_classes,
                predictors[target],
                encoding,
                forest,
                in_sample,
            )
            imputer.save(imputer_folder)
        return imputer

    # No forest uses a field imputed by an earlier one, so train as many concurrently as memory allows.
    targets = folder.record("incomplete_targets", find_incomplete_targets)
    max_concurrency = forest.forests_at_once(folder.spark, census.n_rows)
    return Cleaner(
        sentinels,
        map_concurrently(folder.spark, load_or_fit_imputer, targets, max_concurrency),
        encoding,
    )


def open_training_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    job_name: str,
    forest: ForestSettings,
) -> JobFolder:
    input_paths = [
        *table_paths(input_dir, EXPORT_TABLES),
        field_dictionary_path(spark, input_dir),
    ]
    return JobFolder.open(
        spark, output_dir, job_name, input_paths, forest=asdict(forest)
    )


def clean_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Impute every missing category code with a constant, an acquirer sentinel or a random forest prediction.

    Card status and merchant category get -1. Payment form and currency get their acquirer's sentinel. Entry
    mode, city and country are predicted. Writes `cleaned`, with `sentinels`, `frequencies` and `imputers`.
    """
    transactions = read_exports(spark, input_dir)
    dictionary = read_field_dictionary(spark, input_dir)
    folder = open_training_job(
        spark, input_dir, output_dir, "clean_transactions", forest
    )
    return folder.table(
        "cleaned",
        lambda: load_or_fit_cleaner(transactions, dictionary, folder, forest)
        .clean(transactions)
        .drop(POSITION_COLUMN),
    )
