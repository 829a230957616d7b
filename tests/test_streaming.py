from pathlib import Path

import pytest

from cardsift.catalog import get_equivalent_sql
from cardsift.streaming.feed import (
    stream_daily_channel_risk,
    stream_holder_cards,
    stream_missing_monitor,
    stream_upsert_feed,
)
from cardsift.streaming.gaps import stream_card_gaps
from cardsift.streaming.scoring import stream_score
from tests.builders import add_file, make_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.scenarios import interrupt_after_publish, interrupt_before_publish


@pytest.mark.parametrize(
    ("job", "source", "stored"),
    [
        (stream_upsert_feed, "txn_feed", "current"),
        (stream_missing_monitor, "txn_feed", "counts"),
        (stream_daily_channel_risk, "txn_feed", "rates"),
        (stream_holder_cards, "txn_feed", "holders"),
        (stream_card_gaps, "txn_labelled", "gaps"),
    ],
)
def test_stream_matches_sql_after_late_data_and_restarts(
    spark, tmp_path, job, source, stored
):
    rows = make_edge_case_tables(seed=2, n_rows=300)[source]
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for file_index in range(3):
        add_file(tmp_path / "in", source, rows[file_index::4])

    with interrupt_before_publish(f"{stored}/0000000001"):
        job(spark, input_dir, output_dir, files_per_batch=1)
    with interrupt_after_publish(f"{stored}/0000000002"):
        job(spark, input_dir, output_dir, files_per_batch=1)
    add_file(tmp_path / "in", source, rows[3::4])
    assert_matches_sql(
        job(spark, input_dir, output_dir), get_equivalent_sql(job), input_dir
    )


def test_scratch_tables_do_not_leak_across_micro_batches(spark, tmp_path):
    rows = make_edge_case_tables(seed=3, n_rows=200)["txn_feed"]
    input_dir = str(tmp_path / "in")
    for file_index in range(20):
        add_file(tmp_path / "in", "txn_feed", rows[file_index::20])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*/table-*"))
    rates_df = stream_daily_channel_risk(
        spark, input_dir, str(tmp_path / "out"), files_per_batch=1
    )
    assert set(checkpoint_dir.glob("*/table-*")) == tables_before and list(
        tmp_path.glob("out/counted/*-snapshot")
    )
    assert_matches_sql(
        rates_df, get_equivalent_sql(stream_daily_channel_risk), input_dir
    )
