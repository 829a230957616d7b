"""Tests that partitions recomputed after shuffle output loss are consistent with the surviving partitions."""

import pytest

from cardsift.catalog import get_equivalent_sql
from cardsift.plans.cards.histories import card_gaps
from cardsift.plans.cards.holders import canonical_holder
from cardsift.plans.intake.exports import sort_transactions
from tests.comparison import assert_matches_sql
from tests.scenarios import disable_lookup_broadcast, losing_shuffle_output


@pytest.mark.parametrize("job", [card_gaps, canonical_holder, sort_transactions])
def test_blocks_and_salts_are_consistent_after_shuffle_output_loss(
    spark, medium_dir, job
):
    with disable_lookup_broadcast(spark), losing_shuffle_output(spark):
        assert_matches_sql(job(spark, medium_dir), get_equivalent_sql(job), medium_dir)
