"""Model-free imputation using a constant, a per-acquirer sentinel or the nearest neighbour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from cardsift.operators.counts import with_row_weight
from cardsift.operators.lookup import join_lookup, map_columns
from cardsift.operators.missing import entity_if_null
from cardsift.operators.neighbours import NeighbourSearch, find_nearest_neighbours
from cardsift.operators.relational import split_by_null, to_long
from cardsift.schema import OTHER_CODE
from cardsift.sources.scratch import materialize


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: int = OTHER_CODE
) -> DataFrame:
    """Replace nulls with `value` cast to each column's type, including string columns."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: coalesce(name, lit(value).cast(dtypes[name])) for name in columns}
    )


def fit_sentinels(
    df: DataFrame,
    columns: Sequence[str],
    null_threshold: int,
    group_col: str = "acqic",
    weight: str | None = None,
) -> DataFrame:
    """Per column, assign a `sentinel` (-1, -2, ...) to each group with strictly more than `null_threshold` nulls.

    Groups are ordered by descending null count, then by ascending key. See `with_row_weight` for `weight`.
    """
    null_groups = to_long(
        with_row_weight(df, weight),
        {name: entity_if_null(name, group_col) for name in columns},
        ["n_rows"],
        value=group_col,
    )
    counts = (
        null_groups.filter(col(group_col).isNotNull())
        .groupBy("column_name", group_col)
        .agg(F.sum("n_rows").alias("n_missing"))
    )
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("n_missing"), group_col)
    )
    return counts.filter(col("n_missing") > null_threshold).withColumn(
        "sentinel", -rank
    )


def fill_sentinels(
    df: DataFrame,
    sentinels: DataFrame,
    columns: Sequence[str],
    group_col: str = "acqic",
    separate_rest: bool = False,
) -> DataFrame:
    """Replace each null with its group's sentinel.

    Groups without a sentinel default to the lowest one, or to one below it if `separate_rest` is set.
    A column without sentinels is filled with -1.
    """
    min_sentinels = dict(sentinels.groupBy("column_name").min("sentinel").collect())
    defaults = {
        name: (
            min_sentinels[name] - separate_rest if name in min_sentinels else OTHER_CODE
        )
        for name in columns
    }
    sentinel_cols = {name: f"_{name}_sentinel" for name in columns}
    mapped_df = map_columns(
        df,
        sentinels,
        group_col,
        "sentinel",
        {name: (group_col, sentinel_cols[name]) for name in columns},
    )
    fill_exprs = {
        name: coalesce(name, sentinel_cols[name], lit(defaults[name]))
        for name in columns
    }
    return mapped_df.withColumns(fill_exprs).drop(*sentinel_cols.values())


def find_nearest_donors(
    df: DataFrame, target: str, search: NeighbourSearch, row_id: str = "row_ord"
) -> DataFrame:
    """Return the rows where `target` is null, each imputed from its nearest complete row (the donor).

    Adds the donor's ID as `donor_<row_id>` and its `distance`. Both columns and `target` are null if there
    is no donor or the row has a null in any search column.
    """
    if target in search.columns:
        raise ValueError(
            f"Distance cannot be measured on {target}, the column that is missing"
        )
    observed_df, missing_df = split_by_null(df, target)
    neighbours = find_nearest_neighbours(
        missing_df, observed_df.select(row_id, target, *search.columns), row_id, search
    )
    donor_values = neighbours.select(
        *search.columns,
        f"donor.{target}",
        col("donor")[row_id].alias(f"donor_{row_id}"),
        "distance",
    )
    return join_lookup(
        missing_df.drop(target), materialize(donor_values), search.columns
    )


def fill_from_nearest(
    df: DataFrame, target: str, search: NeighbourSearch, row_id: str = "row_ord"
) -> DataFrame:
    """Return all rows after hot-deck imputation of `target` using `find_nearest_donors`."""
    observed_df, _ = split_by_null(df, target)
    return observed_df.unionByName(
        find_nearest_donors(df, target, search, row_id), allowMissingColumns=True
    )
