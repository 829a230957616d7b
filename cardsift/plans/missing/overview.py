"""Null counts and rates by field, row and class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, lit

from cardsift.functions.payments import class_name, is_labelled
from cardsift.operators.counts import roll_up_counts, group_share
from cardsift.operators.missing import (
    code_distribution_when_null,
    entity_if_null,
    count_nulls,
    compare_nulls_to_expected,
    compare_sample_nulls,
    get_top_null_entities,
)
from cardsift.plans.modelling.samples import in_exploration_sample
from cardsift.plans.summaries import summary_by
from cardsift.schema import (
    CODE_FIELDS,
    EXPORT_TABLES,
    INPUT_FIELDS,
    LABELLED_SPLIT,
    UNLABELLED_SPLIT,
)
from cardsift.sources.outputs import JobFolder
from cardsift.sources.tables import (
    read_exports,
    read_labelled,
    read_unlabelled,
    table_paths,
)


def _build_null_report(export: DataFrame, split: str) -> DataFrame:
    fields = export.drop("row_ord").columns
    top_acquirers = get_top_null_entities(
        export, {name: entity_if_null(name, "acqic") for name in fields}
    )
    counts = count_nulls(export, fields).withColumn(
        "missing_share", group_share("n_missing")
    )
    return counts.join(
        top_acquirers, col("column_name") == col("topic"), "left"
    ).select(
        lit(split).alias("split"),
        *counts.columns,
        col("entity").alias("top_acqic"),
        coalesce("entity_missing", lit(0)).alias("top_acqic_missing"),
    )


def missing_value_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each field of both exports: row count, data type, null count and the acquirer with the most nulls.

    Writes the result as `missing_values`.
    """
    labelled = read_labelled(spark, input_dir)
    unlabelled = read_unlabelled(spark, input_dir)
    folder = JobFolder.open(
        spark, output_dir, "missing_value_report", table_paths(input_dir, EXPORT_TABLES)
    )
    return folder.table(
        "missing_values",
        lambda: _build_null_report(labelled, LABELLED_SPLIT).union(
            _build_null_report(unlabelled, UNLABELLED_SPLIT)
        ),
    )


def null_rate_by_class(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare nulls per field and class with those expected by chance, to find missingness that signals fraud."""
    return compare_nulls_to_expected(
        read_labelled(spark, input_dir), INPUT_FIELDS, "label"
    )


@summary_by("split", "n_missing")
def gaps_per_row(counts: DataFrame) -> DataFrame:
    scoped_counts = counts.withColumn(
        "scope", explode(array_compact(array("split", class_name())))
    )
    return roll_up_counts(scoped_counts, "scope", "n_missing").withColumn(
        "share", group_share("n_rows", "scope")
    )


def row_null_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows by number of null fields, for each export and each class."""
    return gaps_per_row.of(read_exports(spark, input_dir))


@summary_by("csmcu", "hcefg")
def forms_without_currency(counts: DataFrame) -> DataFrame:
    return code_distribution_when_null(counts.filter(is_labelled()), "csmcu", "hcefg")


def distribution_when_missing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show whether a null currency is associated with particular payment types."""
    return forms_without_currency.of(read_labelled(spark, input_dir))


def sample_null_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare null rates in the exploration sample and the full table, overall and per class."""
    labelled = read_labelled(spark, input_dir)
    return compare_sample_nulls(labelled, CODE_FIELDS, in_exploration_sample(labelled))
