import json
import math

import pandas as pd
import pytest
from cardsift.ml.forest_imputer import ForestSettings
from cardsift.plans.cleaning.imputers import impute_field
from cardsift.plans.modelling.evaluation import backtest_by_week, choose_alert_threshold
from cardsift.session import map_concurrently
from tests.builders import make_edge_case_tables, write_inputs
from tests.comparison import to_pandas

SMALL_FOREST = ForestSettings(trees=3, max_depth=3)


def test_backtest_does_not_leak_current_week_labels_or_future_data(
    spark, awkward_dir, tmp_path
):
    rows = [
        row | {"label": row["label"] ^ (row["locdt"] >= 14)}
        for row in make_edge_case_tables()["txn_labelled"]
    ]
    modified_dir = write_inputs(
        tmp_path, txn_labelled=[row for row in rows if row["locdt"] < 21]
    )

    def run_backtest(input_dir):
        return to_pandas(backtest_by_week(spark, input_dir, trees=2)).set_index(
            "row_ord"
        )

    baseline_pdf, modified_pdf = map_concurrently(
        spark, run_backtest, [awkward_dir, modified_dir]
    )
    assert (
        modified_pdf.score.equals(baseline_pdf.score[modified_pdf.index])
        and (modified_pdf.score.isna() == (modified_pdf.week == 0)).all()
    )
