"""Prefiltering rows must never produce false negatives, even when the filter is saturated."""

import pytest

from farestage import fields
from farestage.operators import cleaning, sieve
from tests import made_up


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_deduplication_is_exact_even_with_saturated_filter(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    rows = [made_up.ticket(ticket_no=number) for number in range(300)]
    deduplicated_df = cleaning.drop_copies(
        made_up.make_df(spark, "tickets", rows + rows[:100])
    )
    assert sorted(
        int(row[fields.TICKET_NO]) for row in deduplicated_df.collect()
    ) == list(range(300))


def test_split_by_keys_matches_null_and_differently_typed_keys(spark):
    df = spark.range(100).selectExpr("nullif(int(id), 0) AS key")
    keys_df = spark.sql("SELECT explode(array(5L, 5L, NULL, 9999999999L)) AS key")
    matched_df, unmatched_df = sieve.split_by_keys(df, keys_df, ["key"])
    assert (
        sorted(matched_df.collect(), key=repr) == [(5,), (None,)]
        and unmatched_df.count() == 98
    )
