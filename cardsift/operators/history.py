"""Exact, skew-resistant running features over each key's ordered history.

Long histories are split into blocks. Each block is prefixed with a few lead-in rows that carry the state of all
preceding blocks, so an ordinary window over one block gives the same result as one over the full history. Lead-in
rows are aggregated only from split keys, and all features in one call share a single shuffle of the input.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    row_number,
    struct,
    when,
)

from cardsift.operators.blocks import (
    BLOCK,
    IS_SPLIT,
    BlockPartitioner,
    SortKey,
    parse_sort_keys,
    with_blocks,
)
from cardsift.operators.relational import union_by_name
from cardsift.sources.scratch import materialize

AggregateFunction = Callable[[Column | str], Column]

# Sort order within a block: summaries of preceding blocks, then copied rows, then the block's own rows.
_STAGE = "_stage"
_SUMMARY, _COPY, _OWN = range(3)


@dataclass(frozen=True)
class _BlockLayout:
    keys: Sequence[str]
    order: Sequence[SortKey]
    blocks: BlockPartitioner

    def frame(
        self,
        start: int = Window.unboundedPreceding,
        end: int = 0,
        per: Sequence[str] = (),
    ) -> WindowSpec:
        window = Window.partitionBy(*self.keys, BLOCK, *per)
        return window.orderBy(
            _STAGE, *(key.column() for key in self.order)
        ).rowsBetween(start, end)

    def earlier_blocks(self, per: Sequence[str] = ()) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys, *per)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def lead_in(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(*self.keys, BLOCK, lit(_SUMMARY).alias(_STAGE), *columns)

    def carried(
        self, df: DataFrame, agg_funcs: Mapping[str, AggregateFunction]
    ) -> DataFrame:
        """Return one lead-in row per block, with each column aggregated over the key's preceding blocks."""
        block_aggs_df = df.groupBy(*self.keys, BLOCK).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )
        window = self.earlier_blocks()
        return self.lead_in(
            block_aggs_df,
            *(func(name).over(window).alias(name) for name, func in agg_funcs.items()),
        )


class HistoryFeature:
    """Base class for features that `add_history_features` computes for every row."""

    min_block_rows = 1
    reads_cut_rows = True

    def inputs(self) -> dict[str, Column]:
        """Return the intermediate columns that the feature needs on the input rows."""
        raise NotImplementedError

    def lead_ins(self, split_df: DataFrame, layout: _BlockLayout) -> list[DataFrame]:
        """Return the rows that carry the feature's state from preceding blocks into each block."""
        raise NotImplementedError

    def compute(self, df: DataFrame, layout: _BlockLayout) -> DataFrame:
        """Replace the intermediate columns with the result."""
        raise NotImplementedError


class RunningAggregate(HistoryFeature):
    """Running sums, minima or maxima: `RunningAggregate({"spent": (F.sum, F.col("conam"))})`.

    With `include_current=False` only preceding rows are aggregated. The result is null until there is a non-null value.
    """

    def __init__(
        self,
        columns: Mapping[str, tuple[AggregateFunction, Column]],
        include_current: bool = True,
    ):
        if any(func not in (F.sum, F.min, F.max) for func, _ in columns.values()):
            raise ValueError(
                "Only F.sum, F.min and F.max can be carried from one block to the next"
            )
        self.values = {name: expr for name, (_, expr) in columns.items()}
        self.combines = {name: func for name, (func, _) in columns.items()}
        self.end = 0 if include_current else -1

    def inputs(self):
        return self.values

    def lead_ins(self, split_df, layout):
        return [layout.carried(split_df, self.combines)]

    def compute(self, df, layout):
        window = layout.frame(end=self.end)
        return df.withColumns(
            {name: func(name).over(window) for name, func in self.combines.items()}
        )


class RowNumber(RunningAggregate):
    """The 1-based row number within a key's history."""

    def __init__(self, name: str):
        super().__init__({name: (F.sum, lit(1).cast("long"))})


class TrailingMean(HistoryFeature):
    """Mean of `column` over the `size` preceding rows; null unless the window holds `size` non-null values."""

    def __init__(self, name: str, column: str, size: int):
        if size < 1:
            raise ValueError("The window must hold at least one row")
        self.name = name
        self.column = column
        self.size = size
        self.min_block_rows = size

    def inputs(self):
        return {self.name: col(self.column).cast("double")}

    def lead_ins(self, split_df, layout):
        reverse_window = Window.partitionBy(*layout.keys, BLOCK).orderBy(
            *(key.reversed_column() for key in layout.order)
        )
        tail_df = split_df.withColumn(
            "_back", row_number().over(reverse_window)
        ).filter(col("_back") <= self.size)
        overlap_df = tail_df.withColumns({BLOCK: col(BLOCK) + 1, _STAGE: lit(_COPY)})
        return [
            overlap_df.select(
                *layout.keys,
                BLOCK,
                _STAGE,
                *(key.name for key in layout.order),
                self.name,
            )
        ]

    def compute(self, df, layout):
        window = layout.frame(-self.size, -1)
        is_full = count(self.name).over(window) == self.size
        return df.withColumn(self.name, when(is_full, avg(self.name).over(window)))


class LookupColumns(HistoryFeature):
    """The non-key columns of a lookup table with one row per key: a left join that reuses the history shuffle."""

    reads_cut_rows = False

    def __init__(self, lookup_df: DataFrame):
        self.table = lookup_df

    def inputs(self):
        return {}

    def lead_ins(self, split_df, layout):
        return [
            layout.lead_in(
                layout.blocks.spread(self.table), *self.table.drop(*layout.keys).columns
            )
        ]

    def compute(self, df, layout):
        value_cols = self.table.drop(*layout.keys).columns
        return df.withColumns(
            {
                name: first(name, ignorenulls=True).over(layout.frame(end=-1))
                for name in value_cols
            }
        )


class FirstInBlock(HistoryFeature):
    """Flags the first occurrence of each `column` value per block, which includes its first in the full history."""

    reads_cut_rows = False

    def __init__(self, name: str, column: str):
        self.name, self.column = name, column

    def inputs(self):
        return {}

    def lead_ins(self, split_df, layout):
        return []

    def compute(self, df, layout):
        return df.withColumn(
            self.name,
            count_if(col(_STAGE) == _OWN).over(layout.frame(per=[self.column])) == 1,
        )


class _RunningOccurrenceAggregate(HistoryFeature):
    """A running aggregate of a score derived from the cumulative count of each row's value."""

    combine: AggregateFunction

    def __init__(self, name: str, column: str, include_current: bool = True):
        self.name, self.column = name, column
        self.weight = f"_{name}_weight"
        self.end = 0 if include_current else -1

    def score(self, before: Column, after: Column) -> Column:
        """Return the score for rows that raise their value's cumulative count from `before` to `after`."""
        raise NotImplementedError

    def inputs(self):
        null_score = when(
            lit(False), self.score(lit(0).cast("long"), lit(0).cast("long"))
        )
        return {self.weight: lit(1).cast("long"), self.name: null_score}

    def lead_ins(self, split_df, layout):
        counts_df = (
            split_df.filter(col(self.column).isNotNull())
            .groupBy(*layout.keys, BLOCK, self.column)
            .count()
        )
        preceding_total = F.sum("count").over(layout.earlier_blocks(per=[self.column]))
        counts_df = counts_df.withColumn(self.weight, coalesce(preceding_total, lit(0)))
        prior_count = col(self.weight)
        scores_df = counts_df.withColumn(
            self.name, self.score(prior_count, prior_count + col("count"))
        )
        return [
            layout.lead_in(counts_df.filter(prior_count > 0), self.column, self.weight),
            layout.carried(scores_df, {self.name: self.combine}),
        ]

    def compute(self, df, layout):
        df = df.withColumn(
            self.weight, F.sum(self.weight).over(layout.frame(per=[self.column]))
        )
        running_count = col(self.weight)
        should_score = (col(_STAGE) == _OWN) & col(self.column).isNotNull()
        score = when(
            should_score, self.score(running_count - 1, running_count)
        ).otherwise(col(self.name))
        return df.withColumn(
            self.name, self.combine(score).over(layout.frame(end=self.end))
        ).drop(self.weight)


class RunningDistinct(_RunningOccurrenceAggregate):
    """Running count of distinct non-null values of `column`; null until there is one."""

    combine = staticmethod(F.sum)

    def score(self, before, after):
        return (before == 0).cast("long")


class RunningMode(_RunningOccurrenceAggregate):
    """The most frequent non-null value of `column` so far, as a struct of `value` and `n_rows`.

    Ties go to the lowest value. Until there is a non-null value, `value` is null and `n_rows` is 0.
    """

    combine = staticmethod(F.min)

    def score(self, before, after):
        return struct((-after).alias("minus_rows"), col(self.column).alias("value"))

    def compute(self, df, layout):
        best_score = col(self.name)
        mode = struct(
            best_score["value"].alias("value"),
            coalesce(-best_score["minus_rows"], lit(0)).alias("n_rows"),
        )
        return super().compute(df, layout).withColumn(self.name, mode)


def add_history_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | SortKey],
    *features: HistoryFeature,
    n_rows: int | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add `features` computed over each key's ordered history.

    Without keys the whole DataFrame is one history, and the result is globally sorted by `order_by`.
    `order_by` must be unique within a key. `df` is read more than once, so materialize it first if it is expensive.
    It is also counted unless `n_rows` gives an approximate row count. `outline` is an optional cheaper projection of the
    same rows, with at least the key, sort and feature input columns; it replaces `df` in every pass but the last.
    """
    feature_inputs = {
        name: expr for feature in features for name, expr in feature.inputs().items()
    }
    if conflicting_cols := sorted(set(feature_inputs) & set(df.columns)):
        raise ValueError(f"The table already has the columns {conflicting_cols}")
    min_rows = max(feature.min_block_rows for feature in features)
    input_exprs = {**feature_inputs, _STAGE: lit(_OWN)}
    blocked_df, partitioner = with_blocks(
        df if outline is None else outline, keys, order_by, min_rows, n_rows
    )
    layout = _BlockLayout(keys, parse_sort_keys(order_by), partitioner)
    df = (blocked_df if outline is None else partitioner.place(df)).withColumns(
        input_exprs
    )
    split_df = blocked_df.withColumns(input_exprs).filter(col(IS_SPLIT))
    if (
        keys
        and len(partitioner) > 1
        and sum(feature.reads_cut_rows for feature in features) > 2
    ):
        split_df = materialize(split_df)
    df = union_by_name(
        df,
        *(
            lead_in_df
            for feature in features
            for lead_in_df in feature.lead_ins(split_df, layout)
        ),
    )
    df = (
        df.repartition(*keys, BLOCK)
        if keys
        else df.repartitionById(len(partitioner), BLOCK)
    )
    for feature in features:
        df = feature.compute(df, layout)
    return df.filter(col(_STAGE) == _OWN).drop(BLOCK, IS_SPLIT, _STAGE)


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | SortKey],
    name: str,
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key. Without keys, sort and number the whole DataFrame."""
    return add_history_features(df, keys, order_by, RowNumber(name), n_rows=n_rows)
