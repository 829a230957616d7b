from datetime import datetime, timezone

import pytest

from cardsift.catalog import get_equivalent_sql
from cardsift.plans.feed.merges import (
    extend_id_dictionary,
    refresh_card_gaps,
    upsert_feed,
)
from tests.builders import (
    add_file,
    make_edge_case_tables,
    make_transaction,
    write_inputs,
)
from tests.comparison import assert_matches_sql
from tests.scenarios import interrupt_before_publish, written_files


@pytest.mark.parametrize("job", [upsert_feed, refresh_card_gaps, extend_id_dictionary])
def test_resumed_incremental_merge_matches_full_rebuild(spark, tmp_path, job):
    tables = make_edge_case_tables(seed=1, n_rows=200)
    output_dir = tmp_path / "out"
    feed = tables["txn_feed"]
    if job is extend_id_dictionary:
        # Assigned codes are immutable, so they only match a full rebuild if the feed arrives in delivery_id order.
        feed.sort(key=lambda delivery: delivery["delivery_id"])
    input_dir = write_inputs(tmp_path / "in", **tables | {"txn_feed": feed[:50]})
    initial_df = job(spark, input_dir, str(output_dir))
    assert_matches_sql(initial_df, get_equivalent_sql(job), input_dir)
    initial_files = written_files(output_dir)

    add_file(tmp_path / "in", "txn_feed", feed[40:])
    with interrupt_before_publish("from_feed"):
        job(spark, input_dir, str(output_dir))
    assert written_files(output_dir) == initial_files

    assert_matches_sql(
        job(spark, input_dir, str(output_dir)), get_equivalent_sql(job), input_dir
    )
    final_files = written_files(output_dir)
    assert_matches_sql(
        job(spark, input_dir, str(output_dir)), get_equivalent_sql(job), input_dir
    )
    assert written_files(output_dir) == final_files


def test_moving_first_transaction_of_day_updates_gaps_at_old_and_new_positions(
    spark, tmp_path
):
    history = {
        "a": (1, 0),
        "b": (4, 10),
        "c": (4, 20),
        "d": (4, 30),
        "e": (6, 0),
        "f": (9, 0),
    }
    labelled_rows = [
        make_transaction(row_ord=position, txkey=key, locdt=day, loctm=time)
        for position, (key, (day, time)) in enumerate(history.items())
    ]
    received_at = datetime(2025, 5, 3, tzinfo=timezone.utc)
    feed = [
        make_transaction(delivery_id=1, received_at=received_at, txkey="b", locdt=2),
        make_transaction(
            delivery_id=2, received_at=received_at, txkey="e", locdt=6, cano="another"
        ),
    ]
    updated_df = refresh_card_gaps(
        spark, write_inputs(tmp_path, txn_labelled=labelled_rows, txn_feed=feed)
    )
    gaps = {row.txkey: (row.old_gap, row.new_gap) for row in updated_df.collect()}
    assert gaps == {"b": (3, 1), "c": (0, 2), "e": (2, -1), "f": (3, 5)}
