"""Ratios and thresholds over counts, using exact integer arithmetic where boundary cases affect the result."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    format_string,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

# Row-count thresholds are not scaled down for tables with at least this many rows.
FULL_SIZE_ROWS = 1_000_000


def scale_threshold(threshold: int, n_rows: int) -> int:
    """Scale a row-count threshold down proportionally for small tables, where it would otherwise match nothing."""
    return min(threshold, threshold * n_rows // FULL_SIZE_ROWS)


def scale_threshold_column(threshold: Column | int, n_rows: Column) -> Column:
    """Compute `scale_threshold` as a column expression."""
    return least(
        lit(threshold), call_function("div", n_rows * threshold, lit(FULL_SIZE_ROWS))
    )


def to_exact_fraction(number: float) -> Fraction:
    """Convert a float's decimal representation to a fraction: 0.9 becomes 9/10, not the nearest double."""
    return Fraction(str(number))


def compare_to_share(count: Column, total: Column, share: float) -> Column:
    """Return a negative, zero or positive value when `count` is below, equal to or above `share * total`."""
    fraction = to_exact_fraction(share)
    return (
        count.cast("decimal(19,0)") * fraction.denominator
        - total.cast("decimal(19,0)") * fraction.numerator
    )


def _round_half_even_unscaled(
    numerator: Column, denominator: Column, scale: int
) -> Column:
    dividend = numerator.cast("decimal(19,0)") * 10**scale
    divisor = nullif(denominator, lit(0))
    quotient = call_function("div", dividend, divisor)
    twice_remainder = dividend % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return quotient + should_round_up.cast("long")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio of two counts, rounded half to even to `scale` decimals. Division by zero gives null."""
    return _round_half_even_unscaled(numerator, denominator, scale) / 10**scale


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as a percentage like '0.37%', rounded half to even. Division by zero gives null."""
    basis_points = _round_half_even_unscaled(numerator, denominator, 4)
    return when(
        basis_points.isNotNull(),
        format_string("%d.%02d%%", floor(basis_points / 100), basis_points % 100),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_counts(counts: Column | str, condition: Column | None = None) -> Column:
    """Sum counts, optionally filtered by `condition`. Return 0 instead of null if no rows match."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(
        F.sum(counts if condition is None else when(condition, counts)), lit(0)
    )
