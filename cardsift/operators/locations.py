"""Impute missing purchase locations from other transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from cardsift.operators.counts import count_rows
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import first_per_key, split_by_null, union_by_name
from cardsift.sources.scratch import materialize


def _usual(counts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the mode of `column` per key as `_usual`, weighted by `n_rows`. Ties go to the lowest value."""
    totals = counts.groupBy(*keys, column).agg(F.sum("n_rows").alias("n_rows"))
    modes = first_per_key(totals, keys, [desc("n_rows"), column])
    return materialize(modes.select(*keys, col(column).alias("_usual")))


def _filled(df: DataFrame, column: str) -> DataFrame:
    is_filled = col(column).isNull() & col("_usual").isNotNull()
    return df.withColumns(
        {column: coalesce(column, "_usual"), f"{column}_filled": is_filled}
    ).drop("_usual")


def impute_locations(df: DataFrame) -> DataFrame:
    """Impute `scity` with the merchant's most frequent city, then `stocn` with the city's most frequent country.

    If the country is known, only the merchant's rows in that country are used. Modes use observed values only,
    and a null remains if there are none. `stocn_filled` and `scity_filled` flag the imputed values.
    """
    known_city_df, missing_city_df = split_by_null(df, "scity")
    location_counts = materialize(count_rows(known_city_df, "mchno", "stocn", "scity"))
    known_country_counts = location_counts.filter(col("stocn").isNotNull())

    # A null country key holds the merchant's counts across all countries.
    merchant_counts = union_by_name(
        known_country_counts, location_counts.drop("stocn")
    ).filter(col("mchno").isNotNull())
    city_modes = _usual(merchant_counts, ["mchno", "stocn"], "scity")
    city_imputed_df = _filled(
        union_by_name(
            known_city_df,
            join_lookup(
                missing_city_df, city_modes, ["mchno", "stocn"], null_safe=True
            ),
        ),
        "scity",
    )
    country_modes = _usual(known_country_counts, ["scity"], "stocn")
    imputed_df = _filled(
        join_lookup(city_imputed_df, country_modes, ["scity"], keys_from=df), "stocn"
    )
    return imputed_df.select(*df.columns, "stocn_filled", "scity_filled")
