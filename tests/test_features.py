from datetime import datetime, timezone

import pandas as pd
import pytest
from cardsift.ml.forest_imputer import ForestSettings
from cardsift.operators.encoding import decode_ids
from cardsift.plans.feed.merges import apply_fitted_features, extend_id_dictionary
from cardsift.session import map_concurrently
from tests.builders import (
    add_file,
    make_edge_case_tables,
    make_transaction,
    write_inputs,
)
from tests.comparison import to_pandas

SMALL_FOREST = ForestSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Return a base directory with edge-case inputs whose feed is limited to delivery IDs below 300."""
    base_dir = tmp_path_factory.mktemp("features")
    tables = make_edge_case_tables()
    tables["txn_feed"] = [row for row in tables["txn_feed"] if row["delivery_id"] < 300]
    write_inputs(base_dir / "in", **tables)
    return base_dir


def test_keys_and_gaps_are_independent_of_feed_batching(spark, tmp_path):
    received_at = datetime(2025, 5, 3, tzinfo=timezone.utc)
    feed = [
        make_transaction(delivery_id=n, received_at=received_at, txkey=key, locdt=8)
        for n, key in enumerate("aba", 1)
    ]

    def merge_batches(batches):
        base_dir = tmp_path / str(len(batches))
        input_dir = write_inputs(
            base_dir / "in", txn_labelled=[make_transaction(row_ord=1)]
        )
        for batch in batches:
            add_file(base_dir / "in", "txn_feed", batch)
            result_df = apply_fitted_features(spark, input_dir, str(base_dir / "out"))
        return sorted(
            result_df.where("split = 'feed'").collect(), key=lambda row: row.txkey
        )

    single_batch_rows, multi_batch_rows = map_concurrently(
        spark, merge_batches, [[feed], [feed[:2], feed[2:]]]
    )
    assert single_batch_rows == multi_batch_rows
    added_rows = [
        (row.txkey, row.row_ord, row.delivery_id, row.diff_locdt)
        for row in single_batch_rows
    ]
    assert added_rows == [("a", None, 3, 8), ("b", None, 2, 0)]
