import json
from dataclasses import asdict

import pandas as pd
import pytest

from cardsift import cli
from cardsift.catalog import get_all_jobs
from cardsift.ml.forest_imputer import ForestSettings
from tests.builders import make_transaction, write_inputs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_writes_to_named_directory(
    small_dir, tmp_path, capsys
):
    cli.main(
        [
            "top_cities_class_counts",
            small_dir,
            "--top",
            "3",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "top_cities_class_counts").place) == [
        1,
        2,
        3,
    ]
    assert "domestic_fraud" in capsys.readouterr().out


def test_exploration_job_writes_table_and_preview(small_dir, tmp_path):
    cli.main(["build_exploration_table", small_dir, "--output-dir", str(tmp_path)])
    preview = pd.read_parquet(tmp_path / "preview")
    table = pd.read_parquet(tmp_path / "exploration")
    assert set(preview.split) == {"public"}
    assert list(preview.row_ord) == sorted(table.row_ord[table.split == "public"])[:10]


def test_settings_fields_are_exposed_as_cli_options(tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", txn_labelled=[make_transaction(row_ord=1)]
    )
    cli.main(
        [
            "clean_transactions",
            input_dir,
            "--output-dir",
            str(tmp_path / "out"),
            "--forest-max-depth",
            "12",
        ]
    )
    assert json.loads((tmp_path / "out/run.json").read_text())["forest"] == asdict(
        ForestSettings(max_depth=12)
    )


def test_sort_keys_accept_direction_suffix(tmp_path):
    rows = [
        make_transaction(row_ord=i, conam=amount)
        for i, amount in enumerate([2.0, None, 3.0, 1.0])
    ]
    input_dir = write_inputs(tmp_path / "in", txn_labelled=rows)
    cli.main(
        [
            "sort_transactions",
            input_dir,
            "--output-dir",
            str(tmp_path / "out"),
            "--order",
            "locdt",
            "conam:desc",
        ]
    )
    assert list(
        pd.read_parquet(tmp_path / "out/sorted").sort_values("sort_position").row_ord
    ) == [2, 0, 3, 1]
