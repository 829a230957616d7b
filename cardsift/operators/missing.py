"""Profile missing values by column and entity. Only null counts as missing; '' and -1 are regular values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit, try_divide, when

from cardsift.functions.payments import is_fraud, is_normal
from cardsift.functions.ratios import sum_counts
from cardsift.operators.blocks import descending
from cardsift.operators.counts import lookup_literal, group_share, group_total
from cardsift.operators.history import add_row_numbers
from cardsift.operators.relational import aggregate_to_rows, first_per_key, to_long
from cardsift.sources.scratch import materialize


def count_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return `data_type`, `n_rows`, `n_missing` and `missing_rate` per group and column, in a single pass."""
    dtypes, n_rows = dict(df.dtypes), count("*")
    records = (
        {
            "column_name": name,
            "data_type": dtypes[name],
            "n_rows": n_rows,
            "n_missing": n_rows - count(name),
        }
        for name in columns
    )
    return aggregate_to_rows(df, records, by).withColumn(
        "missing_rate", try_divide("n_missing", "n_rows")
    )


def compare_nulls_to_expected(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Compare each class's null count per column with the count expected at the overall null rate."""
    overall_rate = group_total("n_missing", "column_name") / group_total(
        "n_rows", "column_name"
    )
    return count_nulls(df, columns, [by]).select(
        "column_name",
        by,
        "n_rows",
        "n_missing",
        (col("n_rows") - col("n_missing")).alias("n_present"),
        "missing_rate",
        (overall_rate * col("n_rows")).alias("expected_missing"),
    )


def compare_sample_nulls(
    labelled_df: DataFrame, columns: Sequence[str], is_sampled: Column
) -> DataFrame:
    """Compare null counts in the full table and a sample, per column and `scope` (all rows or one class)."""
    counts = labelled_df.groupBy("label", is_sampled.alias("_sampled")).agg(
        count("*").alias("n_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in columns)
    )
    records = (
        {
            "scope": scope,
            "column_name": name,
            "n_rows": sum_counts("n_rows", in_scope),
            "n_missing": sum_counts(name, in_scope),
            "missing_rate": try_divide(
                sum_counts(name, in_scope), sum_counts("n_rows", in_scope)
            ),
            "sample_rows": sum_counts("n_rows", in_scope & col("_sampled")),
            "sample_missing": sum_counts(name, in_scope & col("_sampled")),
        }
        for scope, in_scope in {
            "all": lit(True),
            "normal": is_normal(),
            "fraud": is_fraud(),
        }.items()
        for name in columns
    )
    rate = try_divide("sample_missing", "sample_rows")
    share = group_share("sample_missing", "scope")
    return aggregate_to_rows(counts, records).withColumns(
        {"sample_rate": rate, "sample_share": share}
    )


def count_nulls_per_row(columns: Sequence[str]) -> Column:
    return sum(col(name).isNull().cast("int") for name in columns)


def _count_nulls_by_entity(
    df: DataFrame, entity_exprs: Mapping[str, Column]
) -> DataFrame:
    entities_with_nulls = to_long(
        df, entity_exprs, name="topic", value="entity"
    ).filter(col("entity").isNotNull())
    return entities_with_nulls.groupBy("topic", "entity").agg(
        count("*").alias("n_missing")
    )


def entity_if_null(
    column: str, entity_col: str, condition: Column | None = None
) -> Column:
    """Return `entity_col` where `column` is null and the optional `condition` holds; otherwise null."""
    is_missing = col(column).isNull()
    return when(
        is_missing if condition is None else is_missing & condition, col(entity_col)
    )


def rank_entities_by_nulls(
    df: DataFrame, entity_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return each entity's null count, rank (`place`) and `share` for each named `entity_if_null` expression."""
    counts = materialize(_count_nulls_by_entity(df, entity_exprs))
    totals = dict(counts.groupBy("topic").sum("n_missing").collect())
    ranked_df = add_row_numbers(
        counts, [descending("n_missing"), "entity"], "place", keys=["topic"]
    )
    return ranked_df.withColumn(
        "share", col("n_missing") / lookup_literal("topic", totals).cast("long")
    )


def get_top_null_entities(
    df: DataFrame, entity_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return the `entity` with the highest null count (`entity_missing`) per `topic`. Ties go to the lowest entity."""
    top_entities = first_per_key(
        _count_nulls_by_entity(df, entity_exprs),
        ["topic"],
        [desc("n_missing"), "entity"],
    )
    return top_entities.withColumnRenamed("n_missing", "entity_missing")


def get_top_null_entity_rows(
    df: DataFrame, column: str, entity_col: str, condition: Column | None = None
) -> DataFrame:
    """Return all rows of the entity with the most nulls in `column` among rows matching `condition`."""
    top_entity = get_top_null_entities(
        df, {column: entity_if_null(column, entity_col, condition)}
    ).first()
    # Filtering on a literal enables predicate pushdown, so the Parquet reader can skip whole row groups.
    return df.filter(col(entity_col) == lit(top_entity.entity if top_entity else None))


def null_ratio_by_entity(df: DataFrame, column: str, entity_col: str) -> DataFrame:
    """Return the null ratio of `column` for entities with multiple rows and at least one null."""
    counts = df.filter(col(entity_col).isNotNull()).groupBy(entity_col)
    counts = counts.agg(
        count("*").alias("n_rows"), count_if(col(column).isNull()).alias("n_missing")
    )
    affected_entities = counts.filter((col("n_rows") > 1) & (col("n_missing") > 0))
    return affected_entities.withColumn(
        "missing_ratio", col("n_missing") / col("n_rows")
    )


def code_distribution_when_null(
    counts: DataFrame, column: str, code_col: str
) -> DataFrame:
    """Return the distribution of `code_col` where `column` is null, per class and compared with all rows.

    `counts` is the output of `count_rows` grouped by both columns and the label.
    """
    is_missing = col(column).isNull()
    totals = (
        counts.filter(col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(
            sum_counts("n_rows").alias("n_rows"),
            sum_counts("n_rows", is_missing).alias("n_missing"),
            sum_counts("n_rows", is_missing & is_normal()).alias("n_missing_normal"),
            sum_counts("n_rows", is_missing & is_fraud()).alias("n_missing_fraud"),
        )
    )
    return totals.withColumns(
        {
            "share_overall": group_share("n_rows"),
            "share_when_missing": group_share("n_missing"),
        }
    )
