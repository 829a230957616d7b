import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardsift.llm.fingerprints import (
    delete,
    fingerprint,
    aggregate_fingerprints,
    insert,
    likeness,
)
from cardsift.session import create_small_dataframe
from tests.llm.corpus import to_sorted_tuples, make_edge_case_rows


def reference_fingerprint(*texts):
    total = np.zeros(64, np.uint32)
    for paragraph in filter(
        None, re.split("[\r\n]", "\n".join(text or "" for text in texts))
    ):
        vector = np.pad(
            np.frombuffer(hashlib.sha512(paragraph.encode()).digest(), ">u4"), (0, 48)
        )
        vector[16 + vector[0] % 48] = vector[1] | 1
        total += vector
    return total.astype(">u4").tobytes().hex()


def apply_to_fingerprint_pairs(spark, function, *pairs):
    pairs_df = create_small_dataframe(spark, pairs, "one string, other string")
    return [
        value
        for (value,) in pairs_df.select(
            function(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]


def test_fingerprint_matches_reference_on_edge_case_rows(odd_docs):
    actual = odd_docs.select("doc_id", fingerprint("text")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_edge_case_rows()
    )


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nb", "b\r\n\na\nb\n"),
        ("a\nb\nb", "a\nb"),
        ("a\nb", "a b"),
        (None, ""),
    ]
    assert apply_to_fingerprint_pairs(
        spark, lambda left, right: left == right, *pairs
    ) == [True, False, False, True]


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    full_text = "\n".join(f"paragraph {i % 900}" for i in range(3_000))
    assert apply_to_fingerprint_pairs(spark, insert, (full_text, "new\nnew")) == [
        reference_fingerprint(full_text, "new", "new")
    ]
    assert apply_to_fingerprint_pairs(
        spark, delete, (f"old\n{full_text}", "old"), ("a", "a")
    ) == [reference_fingerprint(full_text), reference_fingerprint("")]
    assert apply_to_fingerprint_pairs(
        spark, lambda left, right: insert(delete(left, right), right), ("a", "absent")
    ) == [reference_fingerprint("a")]


def test_likeness_estimates_paragraph_jaccard_similarity(spark):
    def make_text(trial, start):
        return "\n".join(f"{trial} {i}" for i in range(start, start + 8))

    assert apply_to_fingerprint_pairs(
        spark, likeness, ("a\nb", "b\na"), ("a", "b"), ("", None), ("", "a")
    ) == [1, 0, 1, 0]
    assert apply_to_fingerprint_pairs(
        spark, lambda left, _: likeness(left, lit(None)), ("a", "a")
    ) == [None]
    estimates = apply_to_fingerprint_pairs(
        spark,
        likeness,
        *((make_text(trial, 0), make_text(trial, 2)) for trial in range(100)),
    )
    assert np.mean(estimates) == pytest.approx(6 / 10, abs=0.05)


def test_aggregated_fingerprint_matches_concatenated_texts(odd_docs, no_docs):
    fingerprinted_docs = odd_docs.withColumn("fingerprint", fingerprint("text"))
    expected = {
        doc_id: reference_fingerprint(
            *(
                text
                for row_doc_id, text in make_edge_case_rows()
                if row_doc_id == doc_id
            )
        )
        for doc_id, _ in make_edge_case_rows()
    }
    assert (
        dict(aggregate_fingerprints(fingerprinted_docs, ["doc_id"]).collect())
        == expected
    )
    assert aggregate_fingerprints(
        no_docs.withColumn("fingerprint", fingerprint("text")), []
    ).collect() == [(reference_fingerprint(),)]
