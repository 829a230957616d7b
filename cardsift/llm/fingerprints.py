"""Homomorphic multiset fingerprints of texts, using only built-in Spark functions.

Each paragraph is hashed to a vector of 64 lanes of 32 bits. A fingerprint is their lane-wise sum modulo 2^32
(Bellare and Micciancio, 1997), encoded as 512 hex digits. It ignores paragraph order but counts duplicates.
Paragraphs can be inserted or deleted incrementally by addition or subtraction, without the rest of the text.

The first 16 (dense) lanes hold the paragraph's SHA-512 and determine equality. Each paragraph sets only one of the
other 48 (sparse) lanes, so an edit leaves most of them unchanged and they can be used to estimate similarity.

Except for `aggregate_fingerprints`, all functions are row-level expressions: they require no shuffle and are
unaffected by other columns, duplicate rows or empty input.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_insert,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    transform,
    when,
    zip_with,
)

from cardsift.llm.arrays import let

DENSE_LANES = 16
SPARSE_LANES = 48
LANES = DENSE_LANES + SPARSE_LANES
LANE_DIGITS = 8
PARAGRAPH_BREAK = r"[\r\n]+"

_MODULUS = 16**LANE_DIGITS


def _split_hex_lanes(fingerprint: Column | str) -> Column:
    return regexp_extract_all(fingerprint, lit(f".{{{LANE_DIGITS}}}"), 0)


def _parse_lanes(fingerprint: Column | str) -> Column:
    return transform(
        _split_hex_lanes(fingerprint),
        lambda hex_lane: conv(hex_lane, 16, 10).cast("long"),
    )


def _lanes_to_hex(lanes: Column) -> Column:
    hex_lanes = transform(
        lanes,
        lambda lane: lpad(F.hex(pmod(lane, _MODULUS).cast("long")), LANE_DIGITS, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def _zeros(count: int) -> Column:
    return array_repeat(lit(0).cast("long"), count)


def _paragraph_vector(paragraph: Column) -> Column:
    def append_sparse_lanes(dense_lanes: Column) -> Column:
        # Force an odd value so that repeats of a paragraph within one text cannot sum to zero modulo 2^32.
        lane = (dense_lanes[0] % SPARSE_LANES).cast("int")
        value = dense_lanes[1].bitwiseOR(1)
        return concat(
            dense_lanes, array_insert(_zeros(SPARSE_LANES - 1), lane + 1, value)
        )

    return let(_parse_lanes(sha2(paragraph, 512)), append_sparse_lanes)


def fingerprint(text: Column | str, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """Compute the fingerprint of a text's non-empty paragraphs. Null or empty text gives all zeros."""

    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        return zip_with(acc, _paragraph_vector(paragraph), operator.add)

    paragraphs = array_remove(split(coalesce(text, lit("")), paragraph_break), "")
    return aggregate(paragraphs, _zeros(LANES), add_paragraph, _lanes_to_hex)


def insert(whole: Column | str, part: Column | str) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs. Return null if either is null."""
    return _lanes_to_hex(
        zip_with(_parse_lanes(whole), _parse_lanes(part), operator.add)
    )


def delete(whole: Column | str, part: Column | str) -> Column:
    """Subtract fingerprint `part` from `whole` to remove its paragraphs. Inverse of `insert`, in either order."""
    return _lanes_to_hex(
        zip_with(_parse_lanes(whole), _parse_lanes(part), operator.sub)
    )


def likeness(one: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching sparse lanes among those that are non-zero in either fingerprint.

    Two empty texts score 1. For up to a few dozen paragraphs, this approximates paragraph-level Jaccard similarity.
    For longer texts it is an underestimate, as shared and changed paragraphs increasingly collide in the same lanes.
    """
    zero_lane = "0" * LANE_DIGITS
    sparse_lanes = (
        F.slice(_split_hex_lanes(side), DENSE_LANES + 1, SPARSE_LANES)
        for side in (one, other)
    )
    lane_matches = array_compact(
        zip_with(
            *sparse_lanes,
            lambda a, b: when((a != zero_lane) | (b != zero_lane), a == b),
        )
    )
    return let(
        lane_matches,
        lambda matches: when(array_size(matches) == 0, 1.0).otherwise(
            array_size(array_remove(matches, False)) / array_size(matches)
        ),
    )


def aggregate_fingerprints(
    df: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """Sum fingerprints per group, for example to compare a source or an entire snapshot with a copy.

    Partial aggregation within each task keeps large groups from causing skew. Null keys are grouped like any other,
    and null fingerprints are ignored. With no keys, the result has one row even for empty input.
    """
    lanes_df = df.select(*keys, _parse_lanes(column).alias(column))
    sums = (
        coalesce(F.sum(col(column)[lane].cast("decimal(20, 0)")), lit(0))
        for lane in range(LANES)
    )
    return (
        lanes_df.groupBy(*keys)
        .agg(array(*sums).alias(column))
        .withColumn(column, _lanes_to_hex(col(column)))
    )
