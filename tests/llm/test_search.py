"""Tests for KD-tree nearest-neighbour search, checked against brute force."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from spillwatt.llm import jobs, search, statements
from spillwatt.llm.kd_tree import METRICS, KdTree, Metric
from spillwatt.sources.frames import create_small_dataframe
from tests.llm.support import run_sql, with_conflicting_columns, write_table
from tests.support import assert_same_rows, to_sorted_tuples


def create_embeddings_df(spark, rows, element_type="bigint"):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_small_dataframe(
        spark, records, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_job_matches_reference_sql(spark, supplied_tables):
    expected = run_sql(statements.NEAREST_VECTORS_SQL, supplied_tables, "embeddings")
    assert_same_rows(jobs.nearest_vectors(spark, supplied_tables).toArrow(), expected)


@pytest.mark.parametrize(
    "metric, number", [("inner_product", "bigint"), ("euclidean", "double")]
)
def test_top_k_matches_brute_force_with_many_shards_and_ties(spark, metric, number):
    points = np.random.default_rng(0).integers(-3, 4, (600, 3))
    points[::3] = points[0]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, enumerate(points.tolist()), number)
    )
    neighbours_df = search.top_k(
        embeddings_df.where("vec_id % 10 = 0"),
        embeddings_df,
        7,
        metric,
        100,
        16,
        leaf_size=4,
    )
    expected = []
    for query_id in range(0, 600, 10):
        squared_distances = ((points - points[query_id]) ** 2).sum(axis=1)
        scores = (
            points @ points[query_id]
            if metric == "inner_product"
            else -squared_distances
        )
        top_matches = sorted(
            (-score, n) for n, score in enumerate(scores) if n != query_id
        )[:7]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_matches, 1)
        ]
    assert to_sorted_tuples(neighbours_df) == expected


def test_bounds_and_score_threshold_prune_most_leaves():
    points = np.random.default_rng(1).random((4096, 2))
    tree = KdTree(np.arange(4096), points, 16)
    euclidean = METRICS["euclidean"]
    metric_spy = Metric(Mock(wraps=euclidean.scores), euclidean.bounds)
    assert len(tree.search(points[0], 0, 5, metric_spy)) == 5
    assert metric_spy.scores.call_count <= 6
    metric_spy.scores.reset_mock()
    assert tree.search(np.array([3.0, 3.0]), -1, 5, metric_spy, floor=-1.0) == []
    assert metric_spy.scores.call_count == 0


def test_job_handles_edge_case_vectors(spark, tmp_path):
    rows = [
        (0, [1, -0.0001]),
        (0, [1, -0.0001]),
        (1, None),
        (2, [1, None]),
        (3, [np.nan, 1]),
    ]
    rows += [
        (100, [np.inf, 1]),
        (None, [1, 1]),
        (4, []),
        (5, [0.5]),
        (6, [2.0**40, 0, 7]),
    ]
    ids, vectors = zip(*rows)
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    input_dir = write_table(
        tmp_path, "embeddings", vec_id=list(ids), embedding=embedding
    )
    assert to_sorted_tuples(jobs.nearest_vectors(spark, input_dir)) == [
        (0, 1, 6, 2**60),
        (0, 2, 5, 1024 * 512),
        (0, 3, 4, 0),
    ]


def test_scores_saturate_on_overflow_and_empty_inputs_return_no_rows(spark):
    embeddings_df = create_embeddings_df(spark, [(1, [2**62]), (2, [8]), (3, [-8])])
    neighbours_df = search.top_k(embeddings_df.where("vec_id = 1"), embeddings_df)
    assert to_sorted_tuples(neighbours_df, "vec_id", "score") == [
        (2, 2**63 - 1),
        (3, -(2**63)),
    ]
    assert search.top_k(embeddings_df.limit(0), embeddings_df).isEmpty()
    assert search.top_k(embeddings_df, embeddings_df.limit(0)).isEmpty()
