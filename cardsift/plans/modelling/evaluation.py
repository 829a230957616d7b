"""Fraud model evaluation: walk-forward backtesting and alert threshold selection."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, lit

from cardsift.ml.boosting import DEFAULT_SEED, DEFAULT_TREES, Booster, Setting
from cardsift.ml.metrics import confusion_counts, cut_off_curve, with_rates
from cardsift.ml.training import max_concurrent_fits
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import aggregate_to_rows, union_by_name
from cardsift.operators.risk import fraud_rate_by
from cardsift.plans.modelling.classifiers import stored_trees
from cardsift.plans.modelling.samples import in_validation_set
from cardsift.session import map_concurrently, create_small_dataframe
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import read_labelled, table_path

_DAYS_PER_WEEK = 7


def backtest_by_week(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    setting: Setting = Setting(),
) -> DataFrame:
    """Score each week with a model trained only on earlier weeks, and report the weekly fraud F1.

    Scores are null for weeks whose training data lacks a class. Writes per-week scores under `weeks`, and `weekly_f1`.
    """
    labelled = read_labelled(spark, input_dir).withColumn(
        "week", floor(col("locdt") / _DAYS_PER_WEEK).cast("int")
    )
    settings = {"seed": seed, "trees": trees, **asdict(setting)}
    folder = JobFolder.open(
        spark,
        output_dir,
        "backtest_by_week",
        [table_path(input_dir, "txn_labelled")],
        **settings,
    )
    booster = Booster(trees, seed)
    base_columns = ["row_ord", "txkey", "label", "week"]

    train_sizes = []
    trainable_weeks = []
    n_rows = 0
    n_frauds = 0
    for week_stats in sorted(fraud_rate_by(labelled, "week").collect()):
        train_sizes.append((week_stats.week, n_rows))
        if 0 < n_frauds < n_rows:
            trainable_weeks.append(week_stats.week)
        n_rows = n_rows + week_stats.n_rows
        n_frauds = n_frauds + week_stats.frauds

    def load_or_compute_scores(week: int) -> DataFrame:
        def train_and_score() -> DataFrame:
            model = booster.fit(labelled.filter(col("week") < week), setting)
            return booster.score(model, labelled.filter(col("week") == week)).select(
                *base_columns, "score", "prediction"
            )

        return folder.subfolder("weeks").table(f"week{week}", train_and_score)

    null_columns = lit(None).cast("double").alias("score"), lit(None).cast("int").alias(
        "prediction"
    )
    unscored = labelled.filter(~col("week").isin(trainable_weeks)).select(
        *base_columns, *null_columns
    )
    parallelism = max_concurrent_fits(
        spark,
        max((train_rows for _, train_rows in train_sizes), default=0),
        len(booster.predictors),
    )
    scores = union_by_name(
        unscored,
        *map_concurrently(spark, load_or_compute_scores, trainable_weeks, parallelism),
    )

    def compute_weekly_metrics() -> DataFrame:
        counts = aggregate_to_rows(
            scores.filter(col("score").isNotNull()), [confusion_counts()], by=["week"]
        )
        return create_small_dataframe(
            spark, train_sizes, "week int, train_rows long"
        ).join(with_rates(counts), "week", "left")

    metrics = folder.table("weekly_f1", compute_weekly_metrics).select(
        "week", "train_rows", col("f1").alias("week_f1")
    )
    return join_lookup(scores, metrics, ["week"]).select(
        *base_columns, "train_rows", "score", "prediction", "week_f1"
    )


def choose_alert_threshold(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    trees: int = DEFAULT_TREES,
    setting: Setting = Setting(),
) -> DataFrame:
    """Compute precision, recall and fraud F1 using each validation score as the threshold, and flag the best one.

    F1 ties go to the highest threshold. Writes `model`, the best threshold alongside it as `cut_off.json`,
    the validation `scores`, and `curve` with one row per threshold.
    """
    labelled = read_labelled(spark, input_dir)
    inputs = [table_path(input_dir, "txn_labelled")]
    settings = {"seed": seed, "trees": trees, **asdict(setting)}
    folder = JobFolder.open(
        spark, output_dir, "choose_alert_threshold", inputs, **settings
    )
    booster = Booster(trees, seed)
    is_validation = in_validation_set(labelled, seed)
    model = stored_trees(
        folder, "model", lambda: booster.fit(labelled.filter(~is_validation), setting)
    )
    predictions = booster.score(model, labelled.filter(is_validation))
    scores = folder.table(
        "scores", lambda: predictions.select("row_ord", "label", "score")
    )
    curve = folder.table("curve", lambda: cut_off_curve(scores))
    best_threshold = folder.record(
        "cut_off", lambda: curve.orderBy(desc("f1"), desc("score")).first().asDict()
    )
    return join_lookup(scores, curve, ["score"]).withColumn(
        "is_best", col("score") == best_threshold["score"]
    )
