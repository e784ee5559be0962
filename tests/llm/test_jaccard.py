"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from spillwatt.llm import jobs, statements
from spillwatt.llm.arrays import Ragged
from spillwatt.llm.jaccard import leaves, neighbourhoods, voronoi
from spillwatt.llm.jaccard.join import jaccard_join, keep_group_representatives
from tests.llm.support import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_components(texts, threshold_pct):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    link_counts, components = [0] * len(shingles), list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(shingles)), map(len, shingles), link_counts, components))


@pytest.fixture(scope="module")
def texts():
    """Return a shuffled corpus with several similarity patterns.

    It contains a chain of successive edits, dense and sparse near-duplicate clusters, texts with a
    shared prefix, exact duplicates and unrelated texts.
    """
    rng = random.Random(0)
    edit_chain = [generate_text(0, 120)]
    for _ in range(200):
        edit_chain.append(
            apply_random_edits(edit_chain[-1], rng, rng.choice([1, 1, 2, 3, 4]))
        )
    dense_cluster = [
        apply_random_edits(generate_text(1, 300), rng, rng.randrange(3))
        for _ in range(80)
    ]
    sparse_cluster = [
        apply_random_edits(generate_text(2, 80), rng, rng.randrange(5))
        for _ in range(80)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(i, i % 25)}" for i in range(10, 70)
    ]
    other_texts = [generate_text(i, i % 9 + 1) for i in range(100, 130)] * 2 + [
        generate_text(1, 300).upper()
    ]
    corpus = (
        edit_chain + dense_cluster + sparse_cluster + shared_prefix_texts + other_texts
    )
    return rng.sample(corpus, len(corpus))


def test_job_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(
        statements.NEAR_DUPLICATE_GROUPS_SQL, supplied_tables, "documents"
    )
    assert_same_rows(
        jobs.near_duplicate_groups(spark, supplied_tables).toArrow(), expected
    )


@pytest.mark.parametrize("percent", [75, 50])
def test_recursive_partitioning_and_tiling_match_brute_force(
    spark, texts, percent, monkeypatch
):
    placements_spy = Mock(wraps=voronoi._placements)
    monkeypatch.setattr(voronoi, "_placements", placements_spy)
    joined_df = jaccard_join(
        create_documents_df(spark, enumerate(texts)), percent / 100, leaf_sets=12
    )
    assert to_sorted_tuples(joined_df, *RESULT_COLUMNS) == brute_force_components(
        texts, percent
    )
    assert placements_spy.call_count > 1


def test_components_are_unchanged_without_link_counts(spark, texts):
    joined_df = jaccard_join(
        create_documents_df(spark, enumerate(texts)), count_links=False, leaf_sets=40
    )
    expected = [
        (doc_id, component_id)
        for doc_id, *_, component_id in brute_force_components(texts, 75)
    ]
    assert to_sorted_tuples(joined_df, "doc_id", "component_id") == expected


def test_links_large_near_duplicate_cluster_without_pairwise_comparisons(
    spark, monkeypatch
):
    def fail(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(leaves, "_join_tile", fail)
    joined_df = jaccard_join(
        create_documents_df(
            spark, [(i, f"{generate_text(1, 60)} {i}") for i in range(3000)]
        )
    )
    assert set(to_sorted_tuples(joined_df, "n_links", "component_id")) == {(2999, 0)}


def test_threshold_is_inclusive_with_broadcast_disabled(spark, monkeypatch, setting):
    monkeypatch.setattr("spillwatt.operators.joins.BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [
        generate_text(1, 104),
        generate_text(1, 79),
        generate_text(2, 104),
        generate_text(2, 78),
        "É b",
        "é B",
        "é\tb",
    ]
    assert to_sorted_tuples(
        jaccard_join(create_documents_df(spark, enumerate(texts))), *RESULT_COLUMNS
    ) == [
        (0, 100, 1, 0),
        (1, 75, 1, 0),
        (2, 100, 0, 2),
        (3, 74, 0, 3),
        (4, 1, 0, 4),
        (5, 1, 1, 5),
        (6, 1, 1, 5),
    ]


def test_broadcasts_only_bloom_filters_above_size_limit(
    spark, texts, monkeypatch, written_plans
):
    monkeypatch.setattr(
        "spillwatt.operators.joins.STEP_BROADCAST_BYTES", 0, raising=False
    )
    joined_df = jaccard_join(create_documents_df(spark, enumerate(texts)))
    assert to_sorted_tuples(joined_df, *RESULT_COLUMNS) == brute_force_components(
        texts, 75
    )
    joins = [
        line for plan in written_plans for line in plan.splitlines() if "Join" in line
    ]
    broadcast_joins = [line for line in joins if "Broadcast" in line]
    assert broadcast_joins and all("_page" in line for line in broadcast_joins)


def collect_bucket_reports(texts, num_buckets):
    """Return the shared-shingle counts from every bucket, processing texts in batches of 20."""
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(20)
    outputs = (
        neighbourhoods._partition_shingles(5, num_buckets, np.int32, batch)
        for batch in batches
    )
    bucketed = pa.Table.from_batches([batch for output in outputs for batch in output])
    groups = (
        bucketed.filter(bucketed["bucket"].to_numpy() == bucket)
        for bucket in range(num_buckets)
    )
    return pa.concat_tables(
        neighbourhoods._count_shared_shingles(num_buckets, group) for group in groups
    )


def compute_shared_counts(texts, num_buckets):
    return sorted(
        neighbourhoods._sum_shared_counts(collect_bucket_reports(texts, num_buckets))[
            "shared"
        ].to_pylist()
    )


@pytest.mark.parametrize("buckets", [1, 40])
def test_buckets_emit_no_rows_for_unrelated_texts_or_exact_duplicates(buckets):
    texts = [generate_text(i, 100) for i in range(30)] * 2 + [None] * 20 + ["", " "]
    assert collect_bucket_reports(texts, buckets).num_rows == 0


def test_counts_shared_shingles_once_within_and_across_batches():
    unrelated = [generate_text(i, 30) for i in range(100, 120)]
    assert compute_shared_counts(
        [generate_text(1, 104), generate_text(1, 54), *unrelated], 7
    ) == [50, 50]
    assert compute_shared_counts(
        [generate_text(1, 104), *unrelated, generate_text(1, 54), *unrelated] * 2, 7
    ) == [50, 50]


def test_counts_all_shingles_in_a_set_despite_bucket_collisions(monkeypatch):
    def make_colliding_shingles(texts, _):
        values = np.arange(3 + len(texts), dtype=np.uint64)
        return Ragged(values, np.array([0, len(values)]))

    monkeypatch.setattr(neighbourhoods, "shingle_sets", make_colliding_shingles)
    assert min(compute_shared_counts([""] * 21, 1)) == 4


def test_wide_fingerprints_for_large_corpora_match_brute_force(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "_SHORT_MARK_SETS", 0)
    monkeypatch.setattr(neighbourhoods, "_BUCKET_SHINGLES", 10_000)
    joined_df = jaccard_join(create_documents_df(spark, enumerate(texts)))
    assert to_sorted_tuples(joined_df, *RESULT_COLUMNS) == brute_force_components(
        texts, 75
    )


def test_handles_edge_case_rows(spark):
    near_duplicates = [(950, generate_text(903, 59_000)), (951, generate_text(907, 29))]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + near_duplicates)
    )
    joined_df = jaccard_join(docs_df)
    assert to_sorted_tuples(joined_df, "doc_id", "n_links", "component_id") == [
        (None, 0, None),
        (None, 1, 951),
        (900, 0, 900),
        (901, 0, 901),
        (902, 0, 902),
        (903, 1, 903),
        (904, 1, 904),
        (904, 1, 904),
        (905, 0, 905),
        (905, 0, 905),
        (908, 0, 908),
        (909, 0, 909),
        (950, 1, 903),
        (951, 1, 951),
    ]
    deduplicated_df = keep_group_representatives(docs_df, joined_df)
    expected_ids = [None, 900, 901, 902, 903, 904, 905, 905, 908, 909, 951]
    assert deduplicated_df.columns == docs_df.columns and to_sorted_tuples(
        deduplicated_df, "doc_id"
    ) == [(doc_id,) for doc_id in expected_ids]


def test_handles_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()
