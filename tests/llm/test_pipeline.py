import pandas as pd
import pytest

import corpus_pipeline
from cardsift.session import map_concurrently
from tests.comparison import read_input
from tests.scenarios import interrupt_before_publish, written_files

# Fake credential, used only for testing.
CREDENTIAL = "password=madeUpForTheTest1"


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, medium_dir, tmp_path
):
    docs = read_input(medium_dir, "documents")
    labels = read_input(medium_dir, "labels")
    quality_docs = (
        docs.merge(labels).query("quality == 1").sort_values("n_chars", ascending=False)
    )
    clean, toxic = (
        quality_docs.text[quality_docs.toxic == label].tolist() for label in (0, 1)
    )
    injected_texts = {
        -1: clean[0],
        -2: " ".join(reversed(clean[1].split())) + f" {CREDENTIAL}",
        -3: toxic[0],
        -4: "12345 67890",
        -5: None,
        10**6: f"{clean[0]} more",
    }
    injected_docs = pd.DataFrame(
        {"doc_id": list(injected_texts), "text": list(injected_texts.values())}
    )
    injected_docs["n_chars"] = [len(text or "") for text in injected_docs.text]
    pd.concat([docs, injected_docs]).to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    labels.to_parquet(tmp_path / "labels.parquet")

    output_dir = tmp_path / "out"
    with interrupt_before_publish("secret_scan"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    files_before_resume = written_files(output_dir)
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(output_dir)).toPandas()
    assert files_before_resume.items() <= written_files(output_dir).items()

    stage_outputs = [
        pd.read_parquet(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table.columns) == list(docs.columns) for table in stage_outputs)
    remaining_ids = [set(table.doc_id) & set(injected_texts) for table in stage_outputs]
    assert remaining_ids == [{-1, -2, -3, 10**6}, {-1, -2, 10**6}, {-1, -2}, {-1, -2}]
    assert (
        quality_docs.doc_id[quality_docs.toxic == 0]
        .isin(stage_outputs[1].doc_id)
        .mean()
        > 0.98
        and stage_outputs[2].text.is_unique
    )

    redacted = stage_outputs[3].set_index("doc_id")
    assert redacted.text[-2] == injected_texts[-2].replace(CREDENTIAL, "[REDACTED]")
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert (
        set(pieces.doc_id) == set(redacted.index)
        and (pieces.token_ids.map(len) == 4 * pieces.length).all()
    )
    assert (
        pieces.groupby("doc_id").length.sum()
        == pieces.groupby("doc_id").doc_tokens.max()
    ).all()


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_all_stages_handle_edge_case_and_empty_input(spark, small_dir, request, table):
    docs = request.getfixturevalue(table)
    results = map_concurrently(
        spark,
        lambda stage: stage[1](spark, docs, small_dir).toArrow(),
        corpus_pipeline.STAGES,
    )
    assert all(bool(len(result)) == (table == "odd_docs") for result in results)
    for result in results[:-1]:
        assert result.column_names == docs.columns
        assert {*result["score"].to_pylist(), *result["rejected"].to_pylist()} <= {
            "mine"
        }
