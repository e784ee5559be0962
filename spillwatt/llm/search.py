"""Exact top-k vector search with one KD-tree per shard."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spillwatt.llm.arrays import Ragged, to_numpy
from spillwatt.llm.kd_tree import METRICS, KdTree
from spillwatt.llm.tasks import ship_package
from spillwatt.session import materialize

_QUERY_KEY = ["query_id", "query_hash"]
_MIN_SHARDS = 4
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    shard_rows: int = 32_768,
    block_queries: int = 2_048,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the ``inner_product``, or the
    negative squared distance for ``euclidean``. It is an exact integer if both sides hold integers,
    clamped to the range of a long, and a double otherwise.

    Vectors are hash-partitioned into shards and queries into blocks, and each task searches one
    shard's tree for one block. The first shard is searched before the others, which then use each
    query's k-th score from it as a lower bound to prune bounding boxes.

    Ties go to the smaller ``vec_id``, and a query never matches its own id. Rows with a null id, a
    null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate vector rows match once per occurrence; duplicate query rows are deduplicated. The
    result is empty if either input is empty.
    """
    if metric not in METRICS or min(k, shard_rows, block_queries, leaf_size) < 1:
        raise ValueError(
            f"metric must be one of {list(METRICS)} and the sizes positive"
        )
    ship_package(vectors.sparkSession)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_shards = max(_MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
    sharded_df = _select_valid_vectors(vectors, numeric_type).withColumn(
        "shard", _hash_partition_id(num_shards, "vec_id", "embedding")
    )
    queries_df = materialize(
        _select_valid_vectors(queries, numeric_type)
        .toDF("query_id", "embedding")
        .distinct()
    )
    num_blocks = max(1, math.ceil(queries_df.count() / block_queries))
    queries_df = queries_df.withColumns(
        {
            "query_hash": F.xxhash64("embedding"),
            "block": _hash_partition_id(num_blocks, "query_id", "embedding"),
        }
    )

    def search_shards(
        bounded_queries_df: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        shard_queries_df = bounded_queries_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(first_shard), F.lit(last_shard)))
        )
        shard_vectors_df = sharded_df.where(
            F.col("shard").between(first_shard, last_shard)
        )
        shard_vectors_df = shard_vectors_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        cogrouped = shard_queries_df.groupBy("shard", "block").cogroup(
            shard_vectors_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            partial(_search_shard, k, metric, leaf_size, numeric_type == "bigint"),
            f"query_id bigint, query_hash bigint, vec_id bigint, score {numeric_type}",
        )

    initial_matches_df = materialize(
        search_shards(
            queries_df.withColumn("floor", F.lit(None).cast(numeric_type)), 0, 0
        )
    )
    min_scores_df = initial_matches_df.groupBy(*_QUERY_KEY).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    matches_df = initial_matches_df.union(
        search_shards(
            queries_df.join(min_scores_df, _QUERY_KEY, "left"), 1, num_shards - 1
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return df.where(f"vec_id IS NOT NULL AND {all_finite}").select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )


def _hash_partition_id(num_partitions: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), num_partitions).cast("int")


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vector columns to equal-width matrices, using Python ints if int64 may overflow."""
    ragged_arrays = [Ragged.of(column) for column in columns]
    width = max(int(ragged.lengths.max(initial=1)) for ragged in ragged_arrays)
    max_abs = max(
        np.abs(ragged.values.astype(float)).max(initial=0) for ragged in ragged_arrays
    )
    matrices = []
    for ragged in ragged_arrays:
        matrix = np.zeros((len(ragged.lengths), width), ragged.values.dtype)
        matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
        may_overflow = (
            matrix.dtype == np.int64 and 8 * width * max_abs**2 > _INT64_INFO.max
        )
        matrices.append(matrix.astype(object) if may_overflow else matrix)
    return matrices


def _search_shard(
    k: int,
    metric: str,
    leaf_size: int,
    integral: bool,
    queries: pa.Table,
    vectors: pa.Table,
) -> pa.Table:
    matches = []
    if queries.num_rows and vectors.num_rows:
        query_matrix, vector_matrix = _to_padded_matrices(
            queries["embedding"], vectors["embedding"]
        )
        tree = KdTree(to_numpy(vectors["vec_id"]), vector_matrix, leaf_size)
        for query, row in zip(
            query_matrix, queries.drop_columns("embedding").to_pylist()
        ):
            min_score = (
                -np.inf if row["floor"] in (None, _INT64_INFO.min) else row["floor"]
            )
            for score, vec_id in tree.search(
                query, row["query_id"], k, METRICS[metric], min_score
            ):
                score = (
                    min(max(score, _INT64_INFO.min), _INT64_INFO.max)
                    if integral
                    else score
                )
                matches.append(row | {"vec_id": vec_id, "score": score})
    fields = dict.fromkeys([*_QUERY_KEY, "vec_id"], pa.int64())
    fields["score"] = pa.int64() if integral else pa.float64()
    return pa.Table.from_pylist(matches, pa.schema(fields))
