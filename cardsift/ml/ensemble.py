"""Ensemble of three fraud classifiers, using different model types to reduce correlated errors."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from cardsift.functions.clock import hour
from cardsift.functions.payments import channel, log_amount
from cardsift.ml.boosting import Booster
from cardsift.ml.training import (
    build_balanced_training_set,
    feature_array,
    max_concurrent_fits,
)
from cardsift.schema import (
    AMOUNT_FIELDS,
    CODE_FIELDS,
    FLAG_FIELDS,
    NUMERIC_FIELDS,
    OTHER_CODE,
)
from cardsift.session import map_concurrently

_FOREST_TREES = 100
_FOREST_DEPTH = 7
_LINEAR_PENALTY = 0.1
_LINEAR_ITERATIONS = 50


def _categorical_features() -> dict[str, Column]:
    codes = {f"_{name}_level": coalesce(name, lit(OTHER_CODE)) for name in CODE_FIELDS}
    return {**codes, "_hour_level": hour(), "_channel_level": channel()}


def _input_features() -> dict[str, Column]:
    """Return raw numeric features for the trees, and categoricals, flags and log amounts for the linear model."""
    flags = [col(name).eqNullSafe(1).cast("double") for name in FLAG_FIELDS]
    amounts = [coalesce(log_amount(name), lit(0.0)) for name in AMOUNT_FIELDS]
    return {
        "features": array_to_vector(feature_array(NUMERIC_FIELDS)),
        "_quantities": array_to_vector(array(*flags, *amounts)),
        **_categorical_features(),
    }


def _build_linear_pipeline() -> Pipeline:
    categorical_cols = list(_categorical_features())
    index_cols = [f"{name}_number" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    return Pipeline(
        stages=[
            # Unseen categories get the last index, which the encoder drops, so they are encoded as all zeros.
            StringIndexer(
                inputCols=categorical_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*one_hot_cols, "_quantities"], outputCol="_linear_features"
            ),
            LogisticRegression(
                featuresCol="_linear_features",
                weightCol="weight",
                regParam=_LINEAR_PENALTY,
                maxIter=_LINEAR_ITERATIONS,
            ),
        ]
    )


def fit_ensemble(
    labelled_df: DataFrame, max_trees: int, seed: int
) -> list[Transformer]:
    """Fit class-weighted logistic regression on one-hot codes, a random forest, and up to `max_trees` boosted trees."""
    features = _input_features()
    train_df = build_balanced_training_set(
        labelled_df.withColumns(features).select("row_ord", "label", *features),
        ["row_ord"],
    )
    forest = RandomForestClassifier(
        numTrees=_FOREST_TREES, maxDepth=_FOREST_DEPTH, weightCol="weight", seed=seed
    )
    fit_functions = (
        lambda: _build_linear_pipeline().fit(train_df),
        lambda: forest.fit(train_df),
        lambda: Booster(max_trees, seed).fit(labelled_df),
    )
    parallelism = max_concurrent_fits(
        labelled_df.sparkSession,
        labelled_df.count(),
        len(NUMERIC_FIELDS),
        _FOREST_TREES,
    )
    return map_concurrently(
        labelled_df.sparkSession, lambda fit: fit(), fit_functions, parallelism
    )


def with_model_predictions(
    rows: DataFrame, models: Sequence[Transformer], output_cols: Sequence[str]
) -> DataFrame:
    """Add each model's 0/1 prediction as the corresponding column in `output_cols`."""
    scored_df = rows.withColumns(_input_features())
    for model, name in zip(models, output_cols, strict=True):
        scored_df = model.transform(scored_df).select(
            *scored_df.columns, col("prediction").cast("int").alias(name)
        )
    return scored_df.select(*rows.columns, *output_cols)
