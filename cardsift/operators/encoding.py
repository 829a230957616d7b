"""Encoders and scalers. Each `fit_` function returns a plain DataFrame that can be saved and applied to any data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cardsift.functions.payments import is_domestic, is_fraud
from cardsift.functions.ratios import compare_to_share, sum_counts
from cardsift.operators.counts import (
    lookup_literal,
    count_codes,
    group_share,
    with_row_weight,
)
from cardsift.operators.history import add_row_numbers
from cardsift.operators.lookup import (
    anti_join_candidates,
    build_in_place_mapping,
    join_lookup,
    map_columns,
    get_broadcastable_mappings,
)
from cardsift.operators.relational import aggregate_to_rows, to_long, update_where
from cardsift.schema import ID_FIELDS, OTHER_CODE, POSITION_COLUMN
from cardsift.session import create_small_dataframe
from cardsift.sources.scratch import materialize, materialize_with_count

_ID_KEY = ("column_name", "id_value")
_PAYER_IDS = ("cano", "chid")
_PAYEE_IDS = ("acqic", "mchno")


def find_first_appearances(
    df: DataFrame, columns: Sequence[str], position_col: str = POSITION_COLUMN
) -> DataFrame:
    """Return `first_seen` (the minimum `position_col`) and `n_rows` per `column_name` and `id_value`, including null."""
    long_df = to_long(df, columns, keep=[position_col], value="id_value")
    return long_df.groupBy(*_ID_KEY).agg(
        F.min(position_col).alias("first_seen"), count("*").alias("n_rows")
    )


def assign_codes(first_seen_df: DataFrame) -> DataFrame:
    """Add `code`, which numbers each column's values from 0 in order of `first_seen`."""
    materialized_df, n_values = materialize_with_count(first_seen_df)
    numbered_df = add_row_numbers(
        materialized_df, ["first_seen"], "code", ["column_name"], n_values
    )
    return numbered_df.withColumn("code", col("code") - 1)


def fit_id_codes(
    df: DataFrame, columns: Sequence[str], position_col: str = POSITION_COLUMN
) -> DataFrame:
    """Build a dictionary of `column_name`, `code` and `id_value`, with dense codes in order of first occurrence."""
    first_seen_df = find_first_appearances(df, columns, position_col).drop("n_rows")
    return assign_codes(first_seen_df).select("column_name", "code", "id_value")


def find_first_id_occurrences(df: DataFrame) -> DataFrame:
    """Find the first position of each `column_name` and `id_value`, in one pass that serves both ID codes and holders.

    A card is listed once for every `chid` that it occurs with.
    """
    ids_df = to_long(
        df, ["cano", "mchno", "acqic"], keep=["chid", POSITION_COLUMN], value="id_value"
    )
    holder = when(col("column_name") == "cano", col("chid")).alias("chid")
    return ids_df.groupBy(*_ID_KEY, holder).agg(
        F.min(POSITION_COLUMN).alias(POSITION_COLUMN)
    )


def build_id_dictionary(occurrences_df: DataFrame) -> DataFrame:
    """Build the `fit_id_codes` dictionary for all four ID columns from the output of `find_first_id_occurrences`."""
    id_entry = struct(*_ID_KEY)
    holder_entry = struct(
        lit("chid").alias("column_name"), col("chid").alias("id_value")
    )
    entries = when(
        col("column_name") == "cano", array(id_entry, holder_entry)
    ).otherwise(array(id_entry))
    grouped = occurrences_df.select(POSITION_COLUMN, inline(entries)).groupBy(*_ID_KEY)
    return assign_codes(grouped.agg(F.min(POSITION_COLUMN).alias("first_seen"))).select(
        "column_name", "code", "id_value"
    )


def assign_new_id_codes(
    dictionary_df: DataFrame, df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return entries for the IDs in `df` that are missing from the dictionary, continuing each column's numbering."""
    new_ids_df = anti_join_candidates(
        dictionary_df,
        materialize(find_first_appearances(df, columns, position_col)),
        _ID_KEY,
    )
    code_offsets = dict(
        dictionary_df.groupBy("column_name").agg(F.max("code") + 1).collect()
    )
    code = col("code") + coalesce(lookup_literal("column_name", code_offsets), lit(0))
    return assign_codes(new_ids_df).select(
        "column_name", code.alias("code"), "id_value"
    )


def encode_ids(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Replace IDs with their codes. IDs missing from the dictionary become null."""
    return map_columns(
        df,
        dictionary_df,
        "id_value",
        "code",
        build_in_place_mapping(columns),
        null_safe=True,
        keys_from=keys_from,
    )


def decode_ids(
    df: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    code_suffix: str = "",
) -> DataFrame:
    """Restore the original IDs in `columns` from the codes in `<column><code_suffix>`. Unknown codes become null."""
    return map_columns(
        df,
        dictionary_df,
        "code",
        "id_value",
        {name: (name + code_suffix, name) for name in columns},
    )


def encode_cards(
    cards_df: DataFrame, dictionary_df: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `card_code` and `holder_code` to a DataFrame of `cano` and `holder`, and drop `holder`."""
    column_mapping = {"cano": ("cano", "card_code"), "chid": ("holder", "holder_code")}
    encoded_df = map_columns(
        cards_df,
        dictionary_df,
        "id_value",
        "code",
        column_mapping,
        null_safe=True,
        keys_from=keys_from,
    )
    return encoded_df.drop("holder")


def encode_payees_without_shuffle(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Encode acquirer and merchant IDs where the mapping can be broadcast, so a later shuffle moves narrower rows."""
    return encode_ids(
        df,
        dictionary_df,
        get_broadcastable_mappings(dictionary_df, "id_value", "code", _PAYEE_IDS),
    )


def encode_with_merged_holders(
    df: DataFrame, dictionary_df: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Encode all four IDs of rows already joined to `encode_cards` output, replacing `chid` with the card's holder.

    That join replaces three lookups: card code, holder and holder code. Already encoded IDs are left unchanged.
    """
    payers_encoded_df = df.drop("cano", "chid").withColumnsRenamed(
        {"card_code": "cano", "holder_code": "chid"}
    )
    dtypes = dict(df.dtypes)
    return encode_ids(
        payers_encoded_df,
        dictionary_df,
        [name for name in _PAYEE_IDS if dtypes[name] == "string"],
        keys_from,
    )


def decode_with_merged_holders(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Apply `decode_ids` to all four ID columns of a materialized DataFrame, minimizing shuffled data.

    Decoded IDs are wide, so broadcastable mappings are applied last. If both card and holder need a shuffle, their
    distinct pairs (about one per card) are decoded instead, and `df` is shuffled once for both.
    """
    broadcast_cols = get_broadcastable_mappings(
        dictionary_df, "code", "id_value", ID_FIELDS
    )
    paired_cols = () if set(_PAYER_IDS) & set(broadcast_cols) else _PAYER_IDS
    decoded_df = decode_ids(
        df,
        dictionary_df,
        [name for name in ID_FIELDS if name not in (*broadcast_cols, *paired_cols)],
    )
    if paired_cols:
        code_names = {name: f"{name}_code" for name in paired_cols}
        pairs_df = df.select(*paired_cols).withColumnsRenamed(code_names)
        lookup_df = materialize(
            decode_ids(
                materialize(pairs_df.distinct()), dictionary_df, paired_cols, "_code"
            )
        )
        decoded_df = join_lookup(
            decoded_df.withColumnsRenamed(code_names),
            lookup_df,
            pairs_df.columns,
            null_safe=True,
            keys_from=pairs_df,
        )
    return decode_ids(decoded_df, dictionary_df, broadcast_cols).select(*df.columns)


def fit_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and its `share` of the column's non-null rows for each `column_name` and `code`."""
    if not columns:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "column_name string, code int, n_rows long, share double",
        )
    return count_codes(df, columns).withColumn(
        "share", group_share("n_rows", "column_name")
    )


def encode_frequencies(
    df: DataFrame, frequencies_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace codes with their relative frequencies. Nulls and unseen codes become null."""
    return map_columns(
        df, frequencies_df, "code", "share", build_in_place_mapping(columns)
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a 0-based one-hot index (`slot`) to each `column_name` and non-null `code`, ordered by column, then code."""
    column_position = array_position(lit(list(columns)), col("column_name"))
    slot = row_number().over(Window.orderBy(column_position, "code")) - 1
    return count_codes(df, columns).select("column_name", "code", slot.alias("slot"))


def encode_one_hot(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `width` (the vocabulary size) and `hot` (the active indices). Nulls and unseen codes activate no index."""
    slot_mapping = {name: (name, f"_{name}_slot") for name in columns}
    slot_cols = [slot for _, slot in slot_mapping.values()]
    mapped_df = map_columns(df, vocabulary_df, "code", "slot", slot_mapping)
    one_hot_exprs = {
        "width": lit(vocabulary_df.count()),
        "hot": array_compact(array(*slot_cols)),
    }
    return mapped_df.withColumns(one_hot_exprs).drop(*slot_cols)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `mean` and population standard `deviation`, which is set to 1 for a constant column."""

    def build_scale_exprs(name: str) -> dict:
        value = col(name).cast("double")
        is_constant = F.min(value) == F.max(value)
        return {
            "column_name": name,
            "mean": when(is_constant, F.min(value)).otherwise(avg(value)),
            "deviation": when(is_constant, 1.0).otherwise(stddev_pop(value)),
        }

    return aggregate_to_rows(df, map(build_scale_exprs, columns))


def apply_scaling(df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Standardize the fitted columns. A column that had no non-null values at fit time becomes null."""
    return df.withColumns(
        {
            scale.column_name: try_divide(
                col(scale.column_name) - lit(scale.mean).cast("double"),
                lit(scale.deviation).cast("double"),
            )
            for scale in scales_df.collect()
        }
    )


def rank_domestic_cities_by_fraud(
    df: DataFrame, fraud_coverage: float = 0.9, weight_col: str | None = None
) -> DataFrame:
    """Rank domestic cities by fraud count, setting `is_kept` while the cumulative share is below `fraud_coverage`.

    Frauds with a null city count towards the total. Only cities with labelled domestic rows are returned.
    """
    labelled_df = with_row_weight(df, weight_col).filter(
        is_domestic() & col("label").isNotNull()
    )
    count_exprs = F.sum("n_rows").alias("labelled"), sum_counts(
        "n_rows", is_fraud()
    ).alias("frauds")
    cities_df = labelled_df.groupBy("scity").agg(*count_exprs)
    rank_window = Window.orderBy(col("scity").isNull(), desc("frauds"), "scity")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_frauds = F.sum("frauds").over(rank_window)
    total_frauds = F.sum("frauds").over(unbounded_window)
    return cities_df.withColumns(
        {
            "place": row_number().over(rank_window),
            "cumulative_share": try_divide(cumulative_frauds, total_frauds),
            "is_kept": compare_to_share(cumulative_frauds, total_frauds, fraud_coverage)
            < 0,
        }
    ).filter(col("scity").isNotNull())


def fit_retained_locations(
    df: DataFrame,
    min_country_rows: int,
    fraud_coverage: float = 0.9,
    weight_col: str | None = None,
) -> DataFrame:
    """Return `column_name` and `code` for countries with more than `min_country_rows` rows and retained domestic cities."""
    countries_df = (
        count_codes(df, ["stocn"], weight_col)
        .filter(col("n_rows") > min_country_rows)
        .drop("n_rows")
    )
    cities_df = rank_domestic_cities_by_fraud(df, fraud_coverage, weight_col).filter(
        "is_kept"
    )
    return countries_df.unionByName(to_long(cities_df, ["scity"], value="code"))


def group_rare_locations(df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Add `new_stocn` and `new_scity`, with -1 for countries and domestic cities that are not in `retained_df`."""
    column_mapping = {"stocn": ("stocn", "_country"), "scity": ("scity", "_city")}
    mapped_df = map_columns(
        df,
        retained_df.withColumn("kept_code", col("code")),
        "code",
        "kept_code",
        column_mapping,
    )
    recoded_df = mapped_df.withColumns(
        {"new_stocn": coalesce("_country", lit(OTHER_CODE)), "new_scity": col("scity")}
    )
    recoded_df = update_where(
        recoded_df, is_domestic(), {"new_scity": coalesce("_city", lit(OTHER_CODE))}
    )
    return recoded_df.drop("_country", "_city")
