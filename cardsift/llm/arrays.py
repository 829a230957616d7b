"""Array expressions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    length,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def power_of_two_strides(items: Column) -> Column:
    """Return the powers of two from 1 up to the array size."""
    exponents = sequence(lit(0), length(F.bin(size(items))) - 1)
    return transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in O(n log n) (Hillis and Steele, 1986)."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, i: when(i < stride, total).otherwise(
                combine(get(totals, i - stride), total)
            ),
        )

    return let(
        values, lambda items: aggregate(power_of_two_strides(items), items, scan_step)
    )


def partition_point(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching `predicate` by binary search. All matches must precede all non-matches."""

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            predicate(get(items, count + stride - 1)), count + stride
        ).otherwise(count)

    return aggregate(reverse(power_of_two_strides(items)), lit(0), search_step)
