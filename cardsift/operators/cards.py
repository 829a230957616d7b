"""Card-level operators: cardholder resolution, card profiles, modes and gaps between transactions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from cardsift.functions.payments import is_fraud
from cardsift.operators.blocks import SortKey
from cardsift.operators.counts import count_rows
from cardsift.operators.history import (
    HistoryFeature,
    RunningAggregate,
    add_history_features,
)
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import union_by_name
from cardsift.schema import POSITION_COLUMN, TIME_ORDER
from cardsift.sources.scratch import materialize, materialize_with_count

# Sentinel gap value for a card's first transaction.
NO_PREVIOUS_USE = -1
GAP_COLUMNS = ("cano", "locdt", "diff_locdt")


def filter_entities_having(
    rows: DataFrame, entity_col: str, condition: Column
) -> DataFrame:
    """Return all rows of the non-null entities that have at least one row matching `condition`."""
    entities_df = materialize(rows.filter(condition).select(entity_col).distinct())
    return join_lookup(rows, entities_df, [entity_col], "left_semi")


def get_first_holders(
    rows: DataFrame, skip_null: bool = True, **count_exprs: Column
) -> DataFrame:
    """Return each card's `holder`: its first `chid` in input order, ignoring nulls if `skip_null` is set.

    `count_exprs` are additional count aggregates to return per card.
    """
    card_holders_df = rows.groupBy("cano", "chid").agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    candidate_position = (
        when(col("chid").isNotNull(), col(POSITION_COLUMN))
        if skip_null
        else col(POSITION_COLUMN)
    )
    return card_holders_df.groupBy("cano").agg(
        min_by("chid", candidate_position).alias("holder"),
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN),
        *(F.sum(name).alias(name) for name in count_exprs),
    )


def with_canonical_holder(rows: DataFrame) -> DataFrame:
    """Add `holder`, the first holder recorded for the row's card."""
    return join_lookup(
        rows, materialize(get_first_holders(rows).select("cano", "holder")), ["cano"]
    )


def profile_cards(rows: DataFrame) -> DataFrame:
    """Count rows, distinct holders, labelled rows and frauds per card, and compute the online share of labelled rows."""
    card_holders_df = rows.groupBy("cano", "chid").agg(
        count("*").alias("n_rows"),
        count("label").alias("labelled"),
        count_if(is_fraud()).alias("frauds"),
        F.sum(when(col("label").isNotNull(), col("ecfg"))).alias("online"),
    )
    return card_holders_df.groupBy("cano").agg(
        F.sum("n_rows").alias("n_rows"),
        count("chid").alias("n_holders"),
        (count("chid") > 1).alias("is_shared"),
        F.sum("labelled").alias("labelled"),
        F.sum("frauds").alias("frauds"),
        try_divide(F.sum("online"), F.sum("labelled")).alias("online_share"),
    )


def compute_modes(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent non-null values of `column` per key, including ties, with their count as `n_rows`."""
    counts_df = materialize(
        count_rows(rows.filter(col(column).isNotNull()), key, column)
    )
    max_counts_df = materialize(
        counts_df.groupBy(key).agg(F.max("n_rows").alias("n_rows"))
    )
    return join_lookup(counts_df, max_counts_df, [key, "n_rows"], "left_semi")


def days_since(previous_day_col: str) -> Column:
    return coalesce(col("locdt") - col(previous_day_col), lit(NO_PREVIOUS_USE))


def with_gaps(
    rows: DataFrame,
    order_by: Sequence[str | SortKey] = TIME_ORDER,
    extra_features: Sequence[HistoryFeature] = (),
    n_rows: int | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add `diff_locdt`: days since the card's previous row, or -1. `order_by` must start with `locdt`.

    `extra_features` are computed in the same shuffle. See `add_history_features` for `n_rows` and `outline`.
    """
    previous_day = RunningAggregate(
        {"diff_locdt": (F.max, col("locdt"))}, include_current=False
    )
    history_df = add_history_features(
        rows,
        ["cano"],
        order_by,
        previous_day,
        *extra_features,
        n_rows=n_rows,
        outline=outline,
    )
    return history_df.withColumn("diff_locdt", days_since("diff_locdt"))


def build_gap_upserts(
    read_existing: Callable[[DataFrame], DataFrame],
    changes_df: DataFrame,
    merge_keys: Sequence[str],
    order_by: Sequence[str | SortKey],
    replaced_df: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to upsert: `changes_df` with gaps computed, plus existing rows whose gap changes as a result.

    `read_existing` returns the existing rows for a DataFrame of `cano` values; they are read once.
    If any changes overwrite existing rows with the same key, `replaced_df` holds those rows' `GAP_COLUMNS`.
    Only the first row of a day has a non-zero gap. For each affected card it is therefore enough to read each day's
    first row from the earliest affected day on, the days whose first row is replaced, and the last preceding day.
    """
    is_first_of_day = col("diff_locdt") != 0
    changed_days_df = changes_df.select("cano", "locdt", lit(0).alias("diff_locdt"))
    affected_cards = (
        changed_days_df
        if replaced_df is None
        else union_by_name(changed_days_df, replaced_df.select(*GAP_COLUMNS))
    ).groupBy("cano")
    affected_cards = affected_cards.agg(
        F.min("locdt").alias("_from_day"),
        collect_set(when(is_first_of_day, col("locdt"))).alias("_lost_first"),
    )

    affected_cards = materialize(affected_cards)
    existing_df = read_existing(affected_cards.select("cano"))
    # Without replaced rows, the predicate references only the existing rows and is pushed down to their scan.
    is_relevant = (
        is_first_of_day
        if replaced_df is None
        else is_first_of_day | array_contains("_lost_first", col("locdt"))
    )
    is_before_changes = col("locdt") < col("_from_day")
    # Most of a card's history predates the changes, and only the day is needed from those rows.
    projection = (
        "cano",
        "locdt",
        "_from_day",
        when(~is_before_changes, struct(*existing_df.columns)).alias("_row"),
    )
    history_df = materialize(
        join_lookup(existing_df, affected_cards, ["cano"], "inner")
        .filter(is_relevant)
        .select(*projection)
    )
    last_prior_day_df = (
        history_df.filter(is_before_changes)
        .groupBy("cano")
        .agg(F.max("locdt").alias("locdt"))
    )
    recompute_df = history_df.filter(~is_before_changes).select("_row.*")
    if replaced_df is not None:
        recompute_df = join_lookup(
            recompute_df, changes_df.select(*merge_keys), merge_keys, "left_anti"
        )

    candidates_df = union_by_name(
        changes_df,
        recompute_df.select(*existing_df.columns).withColumnRenamed(
            "diff_locdt", "_stored_gap"
        ),
    )
    candidates_df, n_rows = materialize_with_count(
        union_by_name(candidates_df.withColumn("_is_row", lit(True)), last_prior_day_df)
    )
    gap_changed = ~col("diff_locdt").eqNullSafe(col("_stored_gap"))
    return (
        with_gaps(candidates_df, order_by, n_rows=n_rows)
        .filter(col("_is_row") & gap_changed)
        .select(*existing_df.columns)
    )
