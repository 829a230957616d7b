"""Jobs that run individual imputers, prepare their inputs and evaluate their predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit

from cardsift.ml.forest_imputer import (
    TARGET_COVERAGE,
    ForestSettings,
    PredictorEncoding,
    fill_with_imputers,
    fit_imputer,
    in_training_sample,
    select_target_classes,
    predictor_columns,
    build_scaled_frames,
)
from cardsift.operators.counts import count_codes, top_codes_by_coverage
from cardsift.operators.encoding import apply_scaling, fit_frequencies, fit_scales
from cardsift.operators.imputation import (
    find_nearest_donors,
    fill_constant,
    fill_from_nearest,
    fill_sentinels,
)
from cardsift.operators.locations import impute_locations
from cardsift.operators.neighbours import NeighbourSearch
from cardsift.operators.relational import union_by_name
from cardsift.operators.sampling import is_held_out
from cardsift.plans.cleaning.clean import (
    ACQUIRER_FILL_FIELDS,
    Census,
    load_or_fit_sentinels,
)
from cardsift.schema import (
    CODE_FIELDS,
    LABELLED_SPLIT,
    MEASURE_FIELDS,
    POSITION_COLUMN,
    ROW_KEY,
)
from cardsift.session import map_concurrently
from cardsift.sources.dictionary import (
    categorical_columns,
    categorical_entries,
    read_field_dictionary,
)
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_exports, read_labelled, table_path

HOLDOUT_FRACTION = 0.2


def _fit_encoding(df: DataFrame, dictionary: DataFrame) -> PredictorEncoding:
    categorical_cols = categorical_columns(dictionary, df)
    return PredictorEncoding(
        materialize(fit_frequencies(df, categorical_cols)), categorical_cols
    )


def fill_by_acquirer(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find acquirers that often omit payment form or currency, and fill their nulls with a per-acquirer sentinel.

    The sentinels are fitted on the labelled export, written as `sentinels` and applied to both exports.
    """
    transactions = read_exports(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "fill_by_acquirer", [table_path(input_dir, "txn_labelled")]
    )
    sentinels = load_or_fit_sentinels(
        Census.stored(transactions.filter(col("split") == LABELLED_SPLIT), folder),
        folder,
    )
    return fill_sentinels(
        transactions.select(*ROW_KEY, "acqic", *ACQUIRER_FILL_FIELDS),
        sentinels,
        ACQUIRER_FILL_FIELDS,
    )


def categorical_predictors(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the categorical predictors of each forest imputer target, based on the field dictionary."""
    entries = categorical_entries(
        read_field_dictionary(spark, input_dir), read_labelled(spark, input_dir)
    )
    pairs = entries.select(
        explode(lit(list(TARGET_COVERAGE))).alias("target"), "column_name"
    )
    return pairs.filter(col("target") != col("column_name"))


def select_imputation_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the most frequent entry modes, cities and countries as target classes for the forest imputers."""
    return top_codes_by_coverage(read_exports(spark, input_dir), TARGET_COVERAGE)


def imputer_frames(
    spark: SparkSession, input_dir: str, target: str = "scity"
) -> DataFrame:
    """Build an imputer's encoded and scaled training and prediction sets."""
    transactions = read_exports(spark, input_dir)
    encoding = _fit_encoding(
        transactions.drop(target), read_field_dictionary(spark, input_dir)
    )
    frames = build_scaled_frames(
        transactions, target, TARGET_COVERAGE[target], encoding
    )
    return frames.select(
        *ROW_KEY, "frame", target, *predictor_columns(transactions, [target])
    )


def forest_imputer_check(
    spark: SparkSession, input_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate the forest imputer on a 20% holdout of each field's non-null values, returning true and imputed codes."""
    labelled = read_labelled(spark, input_dir)
    encoding = _fit_encoding(labelled, read_field_dictionary(spark, input_dir))

    def evaluate_target(target: str) -> DataFrame:
        non_null_df = labelled.filter(col(target).isNotNull())
        is_holdout = is_held_out(
            non_null_df, ["row_ord"], HOLDOUT_FRACTION, forest.seed, f"hide {target}"
        )
        train_df = non_null_df.filter(~is_holdout)
        predictors = predictor_columns(labelled, [target])
        target_classes = select_target_classes(
            count_codes(train_df, [target]), target, TARGET_COVERAGE[target]
        )
        imputer = fit_imputer(
            train_df, ["row_ord"], target, target_classes, predictors, encoding, forest
        )
        holdout_df = non_null_df.filter(is_holdout).withColumns(
            {"true_code": col(target), target: lit(None).cast("int")}
        )
        return fill_with_imputers(holdout_df, [imputer], encoding).select(
            lit(target).alias("target"),
            "row_ord",
            "true_code",
            col(target).alias("filled_code"),
        )

    return union_by_name(
        *map_concurrently(
            spark,
            evaluate_target,
            TARGET_COVERAGE,
            forest.forests_at_once(spark, labelled.count()),
        )
    )


def impute_field(
    spark: SparkSession,
    input_dir: str,
    target: str = "mcc",
    coverage: float = 0.9,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the forest imputer on one code field and return the predicted and recorded code for every row.

    The forest is trained on the rows marked `in_sample`. Its classes are the most frequent codes, up to
    `coverage` of the non-null rows.
    """
    if target not in CODE_FIELDS:
        raise ValueError(f"The target must be one of {', '.join(CODE_FIELDS)}")
    transactions = read_exports(spark, input_dir)
    target_classes = select_target_classes(
        count_codes(transactions, [target]), target, coverage
    )
    encoding = _fit_encoding(
        transactions.drop(target, POSITION_COLUMN),
        read_field_dictionary(spark, input_dir),
    )
    in_sample = in_training_sample(
        transactions, ROW_KEY, target, target_classes, forest
    )
    predictors = predictor_columns(transactions, [target])
    imputer = fit_imputer(
        transactions,
        ROW_KEY,
        target,
        target_classes,
        predictors,
        encoding,
        forest,
        in_sample,
    )
    masking_cols = {
        "recorded_code": col(target),
        "in_sample": in_sample,
        target: lit(None).cast("int"),
    }
    return fill_with_imputers(
        transactions.withColumns(masking_cols), [imputer], encoding
    ).select(
        *ROW_KEY,
        "recorded_code",
        "in_sample",
        col(target).alias("predicted_code"),
        coalesce("recorded_code", target).alias("filled_code"),
    )


def repair_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute a missing city from the merchant's other transactions, then a missing country from the city."""
    imputed = impute_locations(
        read_exports(spark, input_dir).select(
            *ROW_KEY, "txkey", "mchno", "stocn", "scity"
        )
    )
    return imputed.drop("mchno")


def impute_hot_deck(
    spark: SparkSession,
    input_dir: str,
    target: str = "csmcu",
    distance_fields: Sequence[str] = ("conam", "csmam"),
    metric: str = "euclidean",
) -> DataFrame:
    """Impute each missing currency from the complete transaction with the most similar amounts."""
    df = read_labelled(spark, input_dir).select("row_ord", target, *distance_fields)
    imputed = fill_from_nearest(
        df, target, NeighbourSearch(distance_fields, metric=metric)
    )
    return imputed.select("row_ord", target, "donor_row_ord", "distance")


def approx_hot_deck(
    spark: SparkSession, input_dir: str, target: str = "csmcu", slack: float = 1.5
) -> DataFrame:
    """Find a donor for each missing currency by approximate nearest neighbour search over six standardized fields.

    The donor's distance is at most `slack` times that of the exact nearest neighbour.
    """
    df = read_labelled(spark, input_dir).select("row_ord", target, *MEASURE_FIELDS)
    scaled = fill_constant(
        apply_scaling(df, fit_scales(df, MEASURE_FIELDS)), MEASURE_FIELDS, 0
    )
    donor_matches = find_nearest_donors(
        scaled, target, NeighbourSearch(MEASURE_FIELDS, slack=slack)
    )
    return donor_matches.select("row_ord", target, "donor_row_ord", "distance")
