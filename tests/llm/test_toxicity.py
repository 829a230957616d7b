"""Tests for the toxicity model. All texts and insults are synthetic."""

import random
import zlib

import pandas as pd
import pytest

from cardsift.llm.queries import train_toxicity_model, predict_toxicity
from cardsift.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cardsift.session import create_small_dataframe
from tests.comparison import executed_plan, read_input, to_pandas
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

INSULTS = ["zorks", "zorking", "zorked", "twyx"]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, *texts):
    return sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 44)} {rng.choice(INSULTS) * (n % 8 == 0)} {generate_text(rng, 80)}"
        for n in range(800)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(800)]
    return fit_toxicity(
        documents(spark, enumerate(texts)),
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1)]),
        300,
    )


def test_model_learns_toxic_sentences_from_document_labels(spark, model):
    rng = random.Random(1)
    toxic_sentence = "What a ZORKISH thing, e.g!"
    text = f"İ😀 {generate_text(rng, 40_000)} {toxic_sentence} {generate_text(rng, 16)}\ntwyx\n{generate_text(rng, 16)}"
    toxic, clean = score_texts(spark, model, text, generate_text(rng, 40_000))
    assert [text[start:end] for start, end, _ in toxic.toxic_sentences] == [
        toxic_sentence,
        "twyx",
    ]
    assert (toxic.rejected, clean.rejected, clean.toxic_sentences) == (True, False, [])


def test_sentence_scores_combine_by_noisy_or(spark):
    once, twice, thrice = score_texts(
        spark, ToxicityModel(0, {"meh ": 5}), "Meh. Fine.", "Meh. Meh.", "Meh! Meh? Meh"
    )
    assert (twice.score, thrice.score) == pytest.approx(
        [1 - (1 - once.score) ** n for n in (2, 3)]
    )
    assert (once.rejected, twice.rejected, thrice.rejected) == (False, False, True)
    assert [sentence[:2] for sentence in thrice.toxic_sentences] == [
        (0, 4),
        (5, 9),
        (10, 13),
    ]


def test_scoring_handles_edge_case_and_empty_input(odd_docs, no_docs, model):
    result = score_toxicity(odd_docs, model).collect()
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in result
    )
    assert {row.score for row in result if not (row.text or "").strip()} == {0}
    assert not any(row.rejected for row in result)
    assert score_toxicity(no_docs, model).collect() == []


def test_training_handles_edge_case_rows_and_missing_classes(spark, odd_docs, no_docs):
    assert fit_toxicity(no_docs, labels(spark, [])).weights == {}
    assert (
        fit_toxicity(
            odd_docs,
            labels(spark, [(doc_id, 0) for doc_id, _ in make_edge_case_rows()]),
        ).weights
        == {}
    )
    assert fit_toxicity(odd_docs, labels(spark, [(2, 1)])).weights == {}
    assert (
        fit_toxicity(
            odd_docs,
            labels(spark, [(doc_id, 1) for doc_id, _ in make_edge_case_rows()]),
        ).leak
        > 0.5
    )


def test_held_out_predictions_have_high_recall_and_few_false_positives(
    spark, large_dir
):
    predictions_df = predict_toxicity(spark, large_dir)
    assert "Exchange" not in executed_plan(predictions_df)
    result = to_pandas(predictions_df)
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.5)).all()
    held_out = result[result.held_out].merge(read_input(large_dir, "labels"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, medium_dir, tmp_path
):
    doc_labels = read_input(medium_dir, "labels")
    is_held_out = pd.Series(
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in doc_labels.doc_id]
    )
    doc_labels.assign(
        toxic=doc_labels.toxic.mask(is_held_out, 1 - doc_labels.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    read_input(medium_dir, "documents")[::-1].assign(lang="?", source="?").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, medium_dir
    )
