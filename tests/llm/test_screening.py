"""Tests for joins with a Bloom pre-filter, checked against regular joins."""

import pytest

from spillwatt.llm.screening import join_stored, add_bloom_filter_flag
from spillwatt.operators.joins import join_null_safe
from tests.support import to_sorted_tuples

KEY_COLUMNS = ["number", "name"]


def make_keyed_rows(ids_df, value_expr):
    """Build a DataFrame with two join keys, one or both of which are null in some rows."""
    return ids_df.selectExpr(
        "if(id % 35 = 0, NULL, id) AS number",
        "if(id % 21 = 0, NULL, string(id)) AS name",
        value_expr,
    )


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr("spillwatt.operators.joins.BROADCAST_BYTES", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_stored_matches_regular_join(spark, how):
    left_df = make_keyed_rows(spark.range(3000).union(spark.range(50)), "id")
    stored_df = make_keyed_rows(spark.range(0, 4000, 7), "-id AS found")
    assert to_sorted_tuples(
        join_stored(left_df, stored_df, KEY_COLUMNS, how)
    ) == to_sorted_tuples(left_df.join(stored_df, KEY_COLUMNS, how))
    for right_df in (stored_df, stored_df.limit(0)):
        expected = to_sorted_tuples(join_null_safe(left_df, right_df, KEY_COLUMNS, how))
        assert (
            to_sorted_tuples(
                join_stored(left_df, right_df, KEY_COLUMNS, how, null_safe=True)
            )
            == expected
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = add_bloom_filter_flag(
        spark.range(200_000), spark.range(10_000), ["id"]
    ).where("passes")
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 0.01 * 190_000


def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr("spillwatt.llm.screening.MOST_PAGES", 1)
    stored_df = spark.range(0, 6000, 3).selectExpr("id", "true AS found")
    joined_df = join_stored(spark.range(6000), stored_df, ["id"], "left")
    assert sorted(map(tuple, joined_df.collect())) == [
        (n, n % 3 == 0 or None) for n in range(6000)
    ]
