import json
import math

import pandas as pd
import pytest
from cardsift.ml.forest_imputer import TARGET_COVERAGE, ForestSettings
from cardsift.ml.training import InsufficientTrainingDataError
from cardsift.plans.cleaning.clean import clean_transactions
from cardsift.plans.cleaning.imputers import (
    select_imputation_classes,
    forest_imputer_check,
    impute_field,
)
from cardsift.schema import CODE_FIELDS
from tests.builders import make_edge_case_tables, make_transaction, write_inputs
from tests.comparison import index_by_row_key, read_both_exports, read_input, to_pandas
from tests.scenarios import interrupt_before_publish, written_files

SMALL_FOREST = ForestSettings(trees=3, max_depth=3)


@pytest.fixture(scope="module")
def cleaned(spark, awkward_dir):
    return index_by_row_key(clean_transactions(spark, awkward_dir, forest=SMALL_FOREST))


def test_cleaning_imputes_all_missing_codes_and_preserves_other_values(
    cleaned, awkward_dir
):
    raw = read_both_exports(awkward_dir)
    assert cleaned[list(CODE_FIELDS)].notna().all().all()
    restored = cleaned.assign(
        **{name: cleaned[name].where(raw[name].notna()) for name in CODE_FIELDS}
    )
    pd.testing.assert_frame_equal(restored, raw, check_dtype=False)


def test_resumed_run_reuses_fitted_forests_and_imputation_ignores_labels(
    spark, cleaned, tmp_path
):
    tables = make_edge_case_tables()
    tables["txn_labelled"] = [
        row | {"label": 1 - row["label"]} for row in reversed(tables["txn_labelled"])
    ]
    input_dir = write_inputs(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    with interrupt_before_publish("imputers/stocn/forest"):
        clean_transactions(spark, input_dir, str(output_dir), SMALL_FOREST)
    files_before_resume = written_files(output_dir)
    assert (output_dir / "imputers/etymd/forest").exists() and not (
        output_dir / "cleaned"
    ).exists()

    resumed = index_by_row_key(
        clean_transactions(spark, input_dir, str(output_dir), SMALL_FOREST)
    )
    assert files_before_resume.items() <= written_files(output_dir).items()
    pd.testing.assert_frame_equal(
        resumed.drop(columns="label"), cleaned.drop(columns="label")
    )
    predictors = json.loads((output_dir / "imputers/stocn/inputs.json").read_text())[
        "predictors"
    ]
    assert len(predictors) == 14 and not {"label", "row_ord", *TARGET_COVERAGE} & set(
        predictors
    )


def test_cleaning_skips_complete_fields_and_imputes_single_class_fields(
    spark, tmp_path
):
    rows = [
        make_transaction(row_ord=i, etymd=7 if i else None, scity=i) for i in range(20)
    ]
    input_dir = write_inputs(tmp_path / "in", txn_labelled=rows)
    result = index_by_row_key(
        clean_transactions(spark, input_dir, str(tmp_path / "out"), SMALL_FOREST)
    )
    assert (list(result.etymd), list(result.scity)) == ([7] * 20, list(range(20)))
    assert [path.name for path in (tmp_path / "out/imputers").iterdir()] == ["etymd"]


def test_all_null_field_raises_insufficient_training_data_error(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        txn_labelled=[make_transaction(row_ord=i, stocn=None) for i in range(5)],
    )
    with pytest.raises(InsufficientTrainingDataError, match="Cannot impute stocn"):
        clean_transactions(spark, input_dir)


def test_forest_imputer_beats_mode_baseline_on_held_out_values(spark, medium_dir):
    transactions = read_input(medium_dir, "txn_labelled").set_index("row_ord")
    result = to_pandas(forest_imputer_check(spark, medium_dir))
    assert set(result.target) == set(TARGET_COVERAGE)
    for target, held_out in result.groupby("target"):
        assert (
            len(held_out)
            == held_out.row_ord.nunique()
            == math.ceil(transactions[target].count() / 5)
        )
        assert list(held_out.true_code) == list(transactions[target][held_out.row_ord])
        train_counts = (
            transactions[target].drop(held_out.row_ord).value_counts().sort_index()
        )
        coverage = (
            train_counts.sort_values(ascending=False, kind="stable").cumsum()
            / train_counts.sum()
        )
        assert set(held_out.filled_code) <= set(
            coverage.index[coverage <= TARGET_COVERAGE[target]]
        )
        assert (held_out.filled_code == held_out.true_code).mean() > (
            held_out.true_code == transactions[target].mode()[0]
        ).mean()


def test_impute_field_trains_on_sample_of_frequent_codes(spark, medium_dir):
    result = index_by_row_key(impute_field(spark, medium_dir))
    recorded = read_both_exports(medium_dir).mcc
    counts = (
        recorded.value_counts().sort_index().sort_values(ascending=False, kind="stable")
    )
    eligible = counts.index[counts.cumsum() <= 0.9 * counts.sum()]
    assert (
        result.recorded_code.equals(recorded)
        and result.predicted_code.isin(eligible).all()
    )
    assert (result.filled_code == recorded.fillna(result.predicted_code)).all()
    assert recorded[result.in_sample].isin(eligible).all()
    assert result.in_sample.sum() == round(0.3 * counts[eligible].sum())
    held_out = result[recorded.isin(eligible) & ~result.in_sample]
    assert (held_out.predicted_code == held_out.recorded_code).mean() > (
        held_out.recorded_code == eligible[0]
    ).mean()
