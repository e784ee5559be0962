"""Tests for shard balancing with the largest differencing method (Karmarkar-Karp)."""

from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from spillwatt.llm import jobs, sharding
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import to_sorted_tuples


def shard(docs_df, num_shards, **options):
    return sharding.assign_shards(
        docs_df, F.octet_length("text"), F.col("text"), num_shards, **options
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_outperforms_greedy_partitioning_on_textbook_example():
    # Greedily assigning the largest weight to the least-loaded partition gives 17 and 13.
    weights = np.array([8, 7, 6, 5, 4])
    assignments = sharding.partition_by_differencing(weights, np.zeros(2, np.int64))
    assert sorted(np.bincount(assignments, weights)) == [14, 16]


def test_differencing_balances_partitions_with_initial_loads():
    weights = np.random.default_rng(0).integers(1, 1000, 500)
    initial_loads = np.array([0, 9000, 0, 400])
    assert (
        np.ptp(
            np.bincount(
                sharding.partition_by_differencing(weights, initial_loads), weights
            )
            + initial_loads
        )
        <= 2
    )


def test_shards_are_balanced_and_deterministic_with_skewed_key(spark, many_partitions):
    sizes = np.random.default_rng(1).integers(5, 400, 2000)
    rows = [(n, f"{n}".ljust(size, ".")) for n, size in enumerate(sizes)]
    rows += [(n, "copy".ljust(50)) for n in range(2000, 3000)]
    sharded_rows = shard(
        create_documents_df(spark, rows), 5, groups_per_shard=64
    ).collect()
    loads = Counter()
    for row in sharded_rows:
        loads[row.shard] += len(row.text)
    assert sorted(loads) == list(range(5)) and np.ptp(list(loads.values())) <= 30
    assert len({row.shard for row in sharded_rows if row.doc_id >= 2000}) == 1
    assert_contiguous_slots(sharded_rows)
    rerun_df = shard(create_documents_df(spark, rows[::-1], 7), 5, groups_per_shard=64)
    assert sorted(sharded_rows) == sorted(rerun_df.collect())


def test_job_reports_metadata_for_edge_case_rows(spark, tmp_path):
    ids, texts = map(list, zip(*make_edge_case_rows()))
    result_df = jobs.balanced_shards(
        spark, write_table(tmp_path, "documents", doc_id=ids, text=texts)
    )
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(utf8) + 16, crc32(utf8), "bytes", None)
        for doc_id, utf8 in zip(ids, encoded_texts)
    ]
    actual = to_sorted_tuples(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert Counter(actual) == Counter(expected)
    assert (
        result_df.select("text_crc32", "shard").where("size > 16").distinct().count()
        == 8
    )
    assert_contiguous_slots(result_df.collect())


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).withColumn("shard", F.lit("old"))
    sharding.write_shards(shard(docs_df, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df, "doc_id", "text", "key") == to_sorted_tuples(
        docs_df, "doc_id", "text", "key"
    )
    assert {*CONFLICTING_COLUMNS, "slot"} < set(written_df.columns)
    assert shard(docs_df.limit(0), 3).isEmpty()
