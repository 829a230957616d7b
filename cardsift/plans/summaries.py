"""Reports computed entirely from transaction counts grouped by a few categorical columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cardsift.functions.clock import hour
from cardsift.operators.counts import count_rows, count_rows_by_grouping_sets
from cardsift.operators.missing import count_nulls_per_row
from cardsift.schema import INPUT_FIELDS


def _with_derived_keys(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {"h_loctm": hour(), "n_missing": count_nulls_per_row(INPUT_FIELDS)}
    )


@dataclass(frozen=True)
class Summary:
    """A report that `finish` builds from row counts (`n_rows`) grouped by `keys`. The first key is the label."""

    keys: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, transactions: DataFrame) -> DataFrame:
        return self.finish(count_rows(_with_derived_keys(transactions), *self.keys))


def summary_by(*columns: str) -> Callable[[Callable[[DataFrame], DataFrame]], Summary]:
    """Return a decorator that creates a `Summary` from a function of the counts grouped by label and `columns`."""
    return lambda build_report: Summary(("label", *sorted(columns)), build_report)


def compute_summaries(
    transactions: DataFrame, summaries: Sequence[Summary]
) -> list[Callable[[], DataFrame]]:
    """Compute the counts for all summaries in a single pass and return one report-building callable per summary."""
    counts = count_rows_by_grouping_sets(
        _with_derived_keys(transactions),
        sorted({summary.keys for summary in summaries}),
    )
    return [partial(summary.finish, counts[summary.keys]) for summary in summaries]
