"""Check that recomputed shuffle output is consistent with the output of tasks that were not retried."""

import pytest

from cardsift.llm import queries
from tests.llm.corpus import to_sorted_tuples
from tests.scenarios import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [queries.shard_documents, queries.group_near_duplicates, queries.search_embeddings],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, medium_dir, query):
    with losing_shuffle_output(spark):
        recovered = query(spark, medium_dir).collect()
    assert recovered and to_sorted_tuples(recovered) == to_sorted_tuples(
        query(spark, medium_dir).collect()
    )
