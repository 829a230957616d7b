"""Tests for shuffles and writes when encoding and decoding the feature table. All IDs are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from cardsift.operators import encoding
from cardsift.operators.lookup import BROADCAST_LIMIT_SETTING
from cardsift.session import create_small_dataframe
from cardsift.sources.scratch import materialize
from tests.comparison import shuffle_subplans
from tests.scenarios import setting


@pytest.mark.parametrize(("limit", "n_shuffles"), [(500, 2), (1_500, 1)])
def test_card_and_holder_are_decoded_in_one_shuffle(spark, limit, n_shuffles):
    cardinalities = {"chid": 20, "cano": 40, "mchno": 15, "acqic": 3}
    entries = [
        (column, code, f"{column}{code}" if code else None)
        for column, n_codes in cardinalities.items()
        for code in range(n_codes)
    ]
    dictionary_df = create_small_dataframe(
        spark, entries, "column_name string, code bigint, id_value string"
    )
    # Include null and unknown codes, and cards that map to multiple holders.
    code_columns = {
        column: nullif(col("id") % (n_codes + 2), lit(1))
        for column, n_codes in cardinalities.items()
    }
    encoded_df = materialize(
        spark.range(300).withColumns({**code_columns, "conam": col("id") * 1.5})
    )

    with setting(spark, BROADCAST_LIMIT_SETTING, str(limit)):
        decoded_df = encoding.decode_with_merged_holders(encoded_df, dictionary_df)
    assert (
        sum("conam" in subplan for subplan in shuffle_subplans(decoded_df))
        == n_shuffles
    )
    assert sorted(decoded_df.collect()) == sorted(
        encoding.decode_ids(encoded_df, dictionary_df, list(cardinalities)).collect()
    )
