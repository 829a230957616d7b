"""Random forest imputation of missing codes from a row's other numeric fields.

The label is never used as a predictor, since the imputed values would leak it into the fraud model.
Small samples are trained with MLlib and large samples with `binned_forest`.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, get, lit, when

from cardsift.functions.ratios import to_exact_fraction
from cardsift.ml.binned import (
    apply_model,
    bin_rows,
    is_large_training_set,
    load_model,
    max_unbinned_rows,
)
from cardsift.ml.binned_forest import forest_partition_count, fit_binned_forest
from cardsift.ml.training import (
    InsufficientTrainingDataError,
    feature_array,
    max_concurrent_fits,
    build_training_set,
)
from cardsift.operators.counts import count_codes, top_codes_from_counts
from cardsift.operators.encoding import apply_scaling, encode_frequencies, fit_scales
from cardsift.operators.imputation import fill_constant
from cardsift.operators.lookup import map_columns
from cardsift.operators.relational import drop_string_columns
from cardsift.operators.sampling import is_in_sample
from cardsift.schema import NUMERIC_FIELDS, POSITION_COLUMN
from cardsift.sources.outputs import JobFolder

# Fields to impute, in order, with the maximum fraction of non-null rows that their classes may cover.
TARGET_COVERAGE = {"etymd": 1.0, "scity": 0.9, "stocn": 1.0}
# Sentinel for a missing predictor; -1 is already used for codes imputed with a constant.
MISSING_PREDICTOR = -2


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every node stores a count per class, so depth and leaf size bound memory usage."""

    trees: int = 100
    max_depth: int = 10
    min_leaf: int = 3
    predictor_share: float = 0.5
    sample_share: float = 0.3
    seed: int = 1111

    def sample_size(self, n_rows: int) -> int:
        return round(to_exact_fraction(self.sample_share) * n_rows)

    def forests_at_once(self, spark: SparkSession, n_rows: int) -> int:
        """Return how many forests can be fitted concurrently, each on a sample drawn from `n_rows` transactions.

        Only MLlib fits need this limit. Binned rows use one byte per predictor and are read once for many trees.
        """
        return max_concurrent_fits(
            spark,
            max_unbinned_rows(self.sample_size(n_rows)),
            len(NUMERIC_FIELDS),
            self.trees,
        )


@dataclass(frozen=True)
class PredictorEncoding:
    """Frequency encoding of the `categorical` predictors, based on a stored frequency table."""

    frequencies: DataFrame
    categorical: Sequence[str]

    def with_shares(self, rows: DataFrame) -> DataFrame:
        column_mappings = {name: (name, f"_{name}_share") for name in self.categorical}
        return map_columns(rows, self.frequencies, "code", "share", column_mappings)

    def array(self, predictors: Sequence[str]) -> Column:
        """Build the feature array from the output of `with_shares`. Tree models need no feature scaling."""
        columns = [
            f"_{name}_share" if name in self.categorical else name
            for name in predictors
        ]
        return feature_array(columns, MISSING_PREDICTOR)

    def vector(self, predictors: Sequence[str]) -> Column:
        return array_to_vector(self.array(predictors))


@dataclass(frozen=True)
class ForestImputer:
    target: str
    predictors: Sequence[str]
    codes: Sequence[int]
    forest: Model

    def save(self, folder: JobFolder) -> None:
        folder.record(
            "inputs",
            lambda: {
                "target": self.target,
                "predictors": self.predictors,
                "codes": self.codes,
            },
        )
        folder.model("forest", lambda: self.forest)

    @classmethod
    def load(cls, folder: JobFolder) -> "ForestImputer | None":
        """Load the imputer from `folder`, or return None if it has not been completely saved."""
        if not folder.has("forest"):
            return None
        forest = load_model(folder.spark, folder.path_of("forest"))
        return cls(**folder.read_record("inputs"), forest=forest)


def predictor_columns(rows: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the numeric columns other than `excluded`, the label and the row-ordering columns."""
    return (
        drop_string_columns(rows)
        .drop("label", "row_ord", POSITION_COLUMN, *excluded)
        .columns
    )


def chained_predictors(rows: DataFrame, targets: Sequence[str]) -> dict[str, list[str]]:
    """Return the predictors for each target, excluding the target itself and all targets imputed before it."""
    return {
        target: predictor_columns(rows, targets[: index + 1])
        for index, target in enumerate(targets)
    }


def select_target_classes(
    code_counts: DataFrame, target: str, coverage: float
) -> dict[int, int]:
    """Select an imputer's classes from `count_codes` output. Returns row counts by code, most frequent first."""
    top_codes = (
        top_codes_from_counts(code_counts, {target: coverage})
        .select("place", "code", "n_rows")
        .collect()
    )
    if not top_codes:
        raise InsufficientTrainingDataError(
            f"Cannot impute {target}: no value is known, or none fits in {coverage:.0%} coverage"
        )
    return {int(code): n_rows for _, code, n_rows in sorted(top_codes)}


def build_scaled_frames(
    rows: DataFrame, target: str, coverage: float, encoding: PredictorEncoding
) -> DataFrame:
    """Prepare training rows (`frame` = 'fit') and rows with a null `target` ('fill') for use with any estimator.

    Predictors are frequency-encoded, null-filled with -2 and standardized using statistics from the 'fit' rows.
    """
    predictors = predictor_columns(rows, [target])
    codes = list(select_target_classes(count_codes(rows, [target]), target, coverage))
    frame_col = when(col(target).isNull(), "fill").when(col(target).isin(codes), "fit")
    eligible_df = rows.withColumn("frame", frame_col).filter(col("frame").isNotNull())
    categorical = [name for name in encoding.categorical if name in predictors]
    filled_df = fill_constant(
        encode_frequencies(eligible_df, encoding.frequencies, categorical),
        predictors,
        MISSING_PREDICTOR,
    )
    return apply_scaling(
        filled_df, fit_scales(filled_df.filter(col("frame") == "fit"), predictors)
    )


def in_training_sample(
    rows: DataFrame,
    id_cols: Sequence[str],
    target: str,
    codes: Collection[int],
    settings: ForestSettings,
) -> Column:
    """Return a predicate for a seeded sample (fraction `sample_share`) of the rows whose `target` is in `codes`."""
    is_eligible = col(target).isin(*codes).eqNullSafe(True)
    return is_eligible & is_in_sample(
        rows.filter(is_eligible), id_cols, settings.sample_size, settings.seed
    )


def fit_imputer(
    rows: DataFrame,
    id_cols: Sequence[str],
    target: str,
    class_counts: Mapping[int, int],
    predictors: Sequence[str],
    encoding: PredictorEncoding,
    settings: ForestSettings = ForestSettings(),
    in_sample: Column | None = None,
) -> ForestImputer:
    """Fit an imputer for the classes returned by `select_target_classes`.

    Training rows are selected by `in_sample`, which defaults to `in_training_sample`.
    """
    codes = list(class_counts)
    n_sampled = settings.sample_size(sum(class_counts.values()))
    if not n_sampled:
        raise InsufficientTrainingDataError(
            f"Cannot impute {target}: too few known values to draw a training sample"
        )
    sample_df = rows.filter(
        in_training_sample(rows, id_cols, target, codes, settings)
        if in_sample is None
        else in_sample
    )
    encoded_df = encoding.with_shares(sample_df)
    class_index = array_position(lit(codes), col(target)) - 1.0

    if is_large_training_set(n_sampled):
        labelled_df = encoded_df.withColumns(
            {
                "features": encoding.array(predictors),
                "tag": class_index,
                "weight": lit(1.0),
            }
        )
        binned = bin_rows(
            labelled_df, id_cols, n_sampled, forest_partition_count(n_sampled)
        )
        hyperparameters = (
            settings.trees,
            settings.max_depth,
            settings.min_leaf,
            settings.predictor_share,
        )
        forest = fit_binned_forest(binned, len(codes), *hyperparameters, settings.seed)
        binned.release()
        return ForestImputer(target, list(predictors), codes, forest)

    # MLlib reads the number of classes from this metadata; without it, the limit is 100 classes.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(codes), 2)}}
    label = class_index.alias("label", metadata=label_metadata)
    train_df = encoded_df.select(
        *id_cols, encoding.vector(predictors).alias("features"), label
    )
    estimator = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=str(float(settings.predictor_share)),
        seed=settings.seed,
    )
    return ForestImputer(
        target,
        list(predictors),
        codes,
        estimator.fit(build_training_set(train_df, id_cols, n_sampled)),
    )


def fill_with_imputers(
    rows: DataFrame, imputers: Sequence[ForestImputer], encoding: PredictorEncoding
) -> DataFrame:
    """Impute nulls in each imputer's target column. All predictions use the values from before imputation."""
    scored_df = encoding.with_shares(rows)
    imputed_cols: dict[str, Column] = {}
    for imputer in imputers:
        prediction_col = f"_{imputer.target}_guess"
        predictions_df = apply_model(
            imputer.forest, scored_df, encoding.array(imputer.predictors)
        )
        scored_df = predictions_df.select(
            *scored_df.columns, col("prediction").cast("int").alias(prediction_col)
        )
        imputed_cols[imputer.target] = coalesce(
            imputer.target, get(lit(list(imputer.codes)), prediction_col)
        )
    return scored_df.withColumns(imputed_cols).select(*rows.columns)
