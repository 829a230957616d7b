"""Row-level features and predicates for transactions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, log10, when

from cardsift.schema import DOMESTIC_COUNTRY


def channel() -> Column:
    """Return the payment channel: 0 for in person, 1 for online, 2 for online with 3-D Secure.

    The two flags are summed, so the 3-D Secure flag alone also gives 1.
    """
    return col("ecfg") + col("flg_3dsmk")


def log_amount(amount_col: str = "conam") -> Column:
    """Return log10(amount + 1), or null for refunds, whose negative amounts do not fit a log scale."""
    return when(col(amount_col) >= 0, log10(col(amount_col) + 1))


def is_fraud() -> Column:
    return col("label") == 1


def is_normal() -> Column:
    return col("label") == 0


def is_labelled() -> Column:
    return col("label").isNotNull()


def class_name() -> Column:
    """Return 'fraud' or 'normal', or null for unlabelled rows."""
    return when(is_fraud(), "fraud").when(is_normal(), "normal")


def is_domestic() -> Column:
    return col("stocn") == DOMESTIC_COUNTRY


def is_foreign() -> Column:
    """Check whether the transaction is foreign. A null country gives null, which filters treat as false."""
    return col("stocn") != DOMESTIC_COUNTRY


def is_hashed_id(column: str) -> Column:
    """Check whether the value is exactly 64 lowercase hex digits. Null gives false."""
    return coalesce(col(column).rlike(r"\A[0-9a-f]{64}\z"), lit(False))


def category_text(column: str) -> Column:
    """Cast a category code to string, replacing null with 'nan' so that it can be listed as a regular category."""
    return coalesce(col(column).cast("string"), lit("nan"))
