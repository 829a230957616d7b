"""Data quality checks for the feature job's input assumptions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from cardsift.functions.clock import is_valid_time
from cardsift.functions.payments import is_hashed_id
from cardsift.operators.counts import count_rows
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import aggregate_to_rows
from cardsift.schema import AMOUNT_FIELDS, ID_FIELDS, POSITION_COLUMN, SPLITS
from cardsift.sources.scratch import materialize


def _failure_conditions() -> dict[str, Column]:
    return {
        "repeated_txkey": col(POSITION_COLUMN) > col("_first_seen"),
        "bad_clock": ~is_valid_time(),
        "bad_id": reduce(or_, (~is_hashed_id(name) for name in ("txkey", *ID_FIELDS))),
        "bad_amount": reduce(
            or_, (col(name).isNull() | (col(name) < 0) for name in AMOUNT_FIELDS)
        ),
        "secure_not_online": (col("flg_3dsmk") == 1) & (col("ecfg") == 0),
    }


def failing_rows(transactions: DataFrame) -> DataFrame:
    """Return the rows that fail any check, with the names of those checks in `failed_checks`."""
    key_stats = transactions.groupBy("txkey").agg(
        count("*").alias("n_rows"), F.min(POSITION_COLUMN).alias("_first_seen")
    )
    duplicate_keys = materialize(key_stats.filter(col("n_rows") > 1).drop("n_rows"))
    failed_checks = concat_ws(
        ",",
        *(when(condition, name) for name, condition in _failure_conditions().items())
    )
    invalid_df = join_lookup(transactions, duplicate_keys, ["txkey"]).filter(
        failed_checks != ""
    )
    return invalid_df.withColumn("failed_checks", F.split(failed_checks, ",")).drop(
        "_first_seen"
    )


def count_failures(invalid_df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the row count, failure count and first failing row for each export and check."""
    split_counts = dict(count_rows(transactions, "split").collect())

    def build_check_summary(split: str, check: str) -> dict:
        is_failure = (col("split") == split) & array_contains("failed_checks", check)
        return {
            "split": split,
            "check_name": check,
            "n_rows": lit(split_counts.get(split, 0)).cast("long"),
            "n_failed": count_if(is_failure),
            "first_row_ord": F.min(when(is_failure, col("row_ord"))),
        }

    return aggregate_to_rows(
        invalid_df,
        (
            build_check_summary(split, check)
            for split in SPLITS
            for check in _failure_conditions()
        ),
    )
