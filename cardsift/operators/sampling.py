"""Seeded, exact-size samples, splits and folds that are independent of partitioning and row order.

Each row gets a random key: a hash of the seed and its ID columns. Sorting by this key would give a uniform
permutation, but only the keys at a few ranks are needed. These are found by counting keys in progressively
narrower ranges (radix selection), after which assigning a sample or fold is a comparison with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cardsift.functions.ratios import to_exact_fraction

_RANDOM_KEY_BITS = 60
_BITS_PER_PASS = 12
_FIRST_SHIFT = _RANDOM_KEY_BITS - _BITS_PER_PASS
_MAX_LISTED_DRAWS = 2_000


def _draw(id_cols: Sequence[str], seed: int, salt: str) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), *id_cols), 64 - _RANDOM_KEY_BITS
    )


def uniform(id_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each row. Different salts give independent values."""
    return shiftright(_draw(id_cols, seed, salt), _RANDOM_KEY_BITS - 53) / float(2**53)


@dataclass
class _SplitPoint:
    """A split after the `rank`-th smallest of the `n_rows` random keys in `stratum` whose leading bits are `prefix`."""

    stratum: Any
    rank: int
    n_rows: int
    prefix: int = 0

    def narrow(self, counts: dict[int, int]) -> None:
        """Advance to the longer prefix that contains the split point, given the key count for each prefix."""
        for prefix in sorted(
            prefix for prefix in counts if prefix >> _BITS_PER_PASS == self.prefix
        ):
            if self.rank <= counts[prefix]:
                self.prefix, self.n_rows = prefix, counts[prefix]
                return
            self.rank -= counts[prefix]


def _count_by_prefix(keys_df: DataFrame, shift: int) -> dict[Any, dict[int, int]]:
    counts = defaultdict(dict)
    for stratum, prefix, n_rows in (
        keys_df.groupBy("_stratum", shiftright("_draw", shift)).count().collect()
    ):
        counts[stratum][prefix] = n_rows
    return counts


def _find_boundary_rows(
    split_points: Sequence[_SplitPoint],
    keys_df: DataFrame,
    counts: dict[Any, dict[int, int]],
) -> list[tuple]:
    """Return the random key and IDs of the row before each split, extending prefixes until few enough rows remain to collect."""
    for shift in range(_FIRST_SHIFT, -1, -_BITS_PER_PASS):
        for point in split_points:
            point.narrow(counts[point.stratum])
        prefixes = {point.prefix for point in split_points}
        candidates = keys_df.filter(shiftright("_draw", shift).isin(prefixes))
        n_candidates = sum(
            by_prefix.get(prefix, 0)
            for by_prefix in counts.values()
            for prefix in prefixes
        )
        if n_candidates <= _MAX_LISTED_DRAWS * len(split_points):
            buckets = defaultdict(list)
            for stratum, random_key, *ids in candidates.collect():
                buckets[stratum, random_key >> shift].append((random_key, *ids))
            return [
                sorted(buckets[point.stratum, point.prefix])[point.rank - 1]
                for point in split_points
            ]
        counts = _count_by_prefix(candidates, max(shift - _BITS_PER_PASS, 0))
    raise ValueError(f"The columns {keys_df.columns[2:]} do not identify the rows")


def assign_random_split(
    rows: DataFrame,
    id_cols: Sequence[str],
    boundaries: Callable[[int], Sequence[int]],
    seed: int,
    salt: str,
    stratify_by: str | None = None,
) -> Column:
    """Return each row's 0-based split index under a seeded random ordering.

    `boundaries(n)` gives how many of the n rows precede each split point. `id_cols` must form a unique, non-null key.
    With `stratify_by`, a low-cardinality column such as the label, each stratum is split independently.
    """
    random_key = _draw(id_cols, seed, salt)
    keys_df = rows.select(
        (col(stratify_by) if stratify_by else lit(0)).alias("_stratum"),
        random_key.alias("_draw"),
        *id_cols,
    )
    counts = _count_by_prefix(keys_df, _FIRST_SHIFT)
    stratum_sizes = {
        stratum: sum(by_prefix.values()) for stratum, by_prefix in counts.items()
    }
    split_points = [
        _SplitPoint(stratum, rank, n_rows)
        for stratum, n_rows in stratum_sizes.items()
        for rank in boundaries(n_rows)
    ]
    if any(not 0 <= point.rank <= point.n_rows for point in split_points):
        raise ValueError(
            "Cannot draw a negative number of rows, or more than there are"
        )

    def is_in_stratum(point: _SplitPoint) -> Column:
        return col(stratify_by).eqNullSafe(point.stratum) if stratify_by else lit(True)

    def is_after(boundary_key: int, *boundary_ids: Any) -> Column:
        id_literals = (
            lit(value).cast(rows.schema[name].dataType).alias(name)
            for name, value in zip(id_cols, boundary_ids)
        )
        return (random_key > boundary_key) | (
            (random_key == boundary_key) & (struct(*id_cols) > struct(*id_literals))
        )

    past_boundary_conditions = [
        is_in_stratum(point) for point in split_points if point.rank == 0
    ]
    interior_points = [point for point in split_points if 0 < point.rank < point.n_rows]
    for point, boundary_row in zip(
        interior_points, _find_boundary_rows(interior_points, keys_df, counts)
    ):
        past_boundary_conditions.append(is_in_stratum(point) & is_after(*boundary_row))
    return sum(
        (condition.cast("int") for condition in past_boundary_conditions), lit(0)
    )


def is_in_sample(
    rows: DataFrame,
    id_cols: Sequence[str],
    size: Callable[[int], int],
    seed: int,
    salt: str = "sample",
) -> Column:
    """Flag a uniform sample, without replacement, of exactly `size(n)` of the n rows."""
    return (
        assign_random_split(rows, id_cols, lambda n_rows: [size(n_rows)], seed, salt)
        == 0
    )


def sample_share(
    rows: DataFrame, id_cols: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Sample an exact fraction `share` of the rows, rounding the sample size half to even."""
    return rows.filter(
        is_in_sample(
            rows, id_cols, lambda n_rows: round(to_exact_fraction(share) * n_rows), seed
        )
    )


def is_held_out(
    rows: DataFrame,
    id_cols: Sequence[str],
    share: float,
    seed: int,
    salt: str = "hold out",
) -> Column:
    """Flag a fraction `share` of the rows as a uniform, unstratified holdout set, rounding its size up."""
    return is_in_sample(
        rows,
        id_cols,
        lambda n_rows: math.ceil(to_exact_fraction(share) * n_rows),
        seed,
        salt,
    )


def assign_stratified_fold(
    rows: DataFrame,
    id_cols: Sequence[str],
    n_folds: int,
    seed: int,
    stratify_by: str = "label",
) -> Column:
    """Assign a random 0-based fold index. Within each stratum, fold sizes differ by at most one."""
    return assign_random_split(
        rows,
        id_cols,
        lambda n_rows: [n_rows * fold // n_folds for fold in range(1, n_folds)],
        seed,
        "fold",
        stratify_by,
    )
