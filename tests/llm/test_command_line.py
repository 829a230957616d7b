import runpy

import pandas as pd

from cardsift import cli
from tests.comparison import read_input


def test_cli_passes_options_to_corpus_query(spark, small_dir, tmp_path, monkeypatch):
    arguments = [
        "shard_documents",
        small_dir,
        "--output-dir",
        str(tmp_path / "shards"),
        "--n-shards",
        "3",
    ]
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["cardsift.llm", *arguments])
    runpy.run_module("cardsift.llm", run_name="__main__")
    output = pd.read_parquet(tmp_path / "shards")
    assert set(output.shard) == {0, 1, 2} and sorted(output.text) == sorted(
        read_input(small_dir, "documents").text
    )
