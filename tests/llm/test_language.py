import random
import zlib

import pytest

from cardsift.llm.language import fit_dictionaries, identify_language
from cardsift.llm.queries import train_language_dictionaries, predict_languages
from cardsift.llm.training_sample import (
    collect_texts,
    count_labels,
    downsample_by_label,
)
from cardsift.session import create_small_dataframe
from tests.comparison import executed_plan, read_input, to_pandas
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# The alphabet of each synthetic language.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζηθ"}


def run_language_id(spark, dictionaries, *texts, **options):
    return sorted(
        identify_language(
            documents(spark, enumerate(texts)), dictionaries, **options
        ).collect()
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(100)
    ]
    rows += [(1, "no language", None), (2, None, "dd"), (3, "123", "ee")]
    return fit_dictionaries(
        documents(spark, rows), dictionary_bytes=8_000, max_texts=50
    )


def test_fits_bounded_dictionary_for_each_language_with_words(dictionaries):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(ALPHABETS, 8_000)


def test_prediction_is_robust_to_case_punctuation_and_length(spark, dictionaries):
    rng = random.Random(1)
    for lang, alphabet in ALPHABETS.items():
        noisy_text = generate_text(rng, 50, alphabet).upper().replace(" ", "!! | ")
        texts = [
            generate_text(rng, 4, alphabet),
            noisy_text,
            generate_text(rng, 20_000, alphabet),
        ]
        assert {
            (row.lang_pred, row.rejected)
            for row in run_language_id(spark, dictionaries, *texts)
        } == {(lang, False)}


def test_scores_full_text_and_rejects_low_margin(spark, dictionaries):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 1_000, ALPHABETS['aa'])} {generate_text(rng, size, ALPHABETS['bb'])}"
        for size in (1_000, 9_000)
    ]
    balanced, skewed = run_language_id(spark, dictionaries, *texts, min_margin=0.05)
    assert (balanced.rejected, skewed.rejected, skewed.lang_pred) == (True, False, "bb")


def test_ties_break_alphabetically_and_single_language_is_accepted(spark):
    (tied_row,) = run_language_id(
        spark, {"zz": b"some words", "yy": b"some words"}, "some words"
    )
    (single_language_row,) = run_language_id(spark, {"zz": b"a"}, "some words")
    assert (tied_row[-3:], single_language_row[-3:]) == (
        ("yy", 0, True),
        ("zz", 1, False),
    )


def test_language_is_undetermined_without_letters_or_dictionaries(
    odd_docs, no_docs, dictionaries
):
    result = identify_language(odd_docs, dictionaries).collect()
    assert len(result) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in result
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in result
    )
    untrained_predictions = identify_language(
        odd_docs, fit_dictionaries(no_docs)
    ).select("lang_pred", "score", "rejected")
    assert set(untrained_predictions.collect()) == {("und", 0, True)}
    assert identify_language(no_docs, dictionaries).collect() == []


def test_sample_is_capped_per_label_with_distinct_untruncated_texts(spark):
    rows = [("big", f"text {i:05}") for i in range(5_000)] + [("hot", "again")] * 2_000
    rows += [("rare", "x" * 9_000), ("rare", "short")]
    rows = create_small_dataframe(
        spark,
        [(*row, doc_id) for doc_id, row in enumerate(rows)],
        "label string, text string, doc_id long",
    )
    sample = downsample_by_label(rows, count_labels(rows), 200)
    assert sample.where("label = 'big'").count() == pytest.approx(200, abs=50)
    texts = collect_texts(sample, max_chars=1_000)
    assert (len(set(texts["big"])), texts["rare"], texts["hot"]) == (
        100,
        ["short"],
        ["again"],
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = predict_languages(spark, medium_dir)
    assert "Exchange" not in executed_plan(predictions)
    result = to_pandas(predictions).merge(read_input(medium_dir, "documents"))
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.02


def test_dictionaries_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    docs = read_input(small_dir, "documents")
    docs.loc[
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.doc_id], "lang"
    ] = "??"
    docs[::-1].to_parquet(tmp_path / "documents.parquet")
    assert train_language_dictionaries(
        spark, str(tmp_path)
    ) == train_language_dictionaries(spark, small_dir)
