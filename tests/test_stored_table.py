"""Tests for atomic table writes and materialization of intermediate results."""

import pytest
from pyspark.errors import PySparkException

from spillwatt.errors import MissingDataError
from spillwatt.session import CHECKPOINT_DIR_KEY, materialize
from spillwatt.sources.frames import create_small_dataframe
from tests.support import to_sorted_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.table("example", partition_by="part")


def rows(spark, *row_tuples):
    records = [dict(zip(("part", "key", "value"), row)) for row in row_tuples]
    return create_small_dataframe(spark, records, "part string, key string, value int")


def test_table_does_not_exist_until_published(spark, table):
    table.draft(rows(spark, ("a", "k", 1)))
    assert not table.exists()
    with pytest.raises(MissingDataError):
        table.read()


def test_overwrite_is_atomic_and_earlier_snapshots_stay_readable(spark, table):
    snapshot_df = table.overwrite(rows(spark, ("a", "k", 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            snapshot_df.selectExpr("part", "key", "int(raise_error('broken')) AS value")
        )
    assert to_sorted_tuples(table.read()) == [("a", "k", 1)]
    table.overwrite(rows(spark, ("b", "k", 2)))
    assert to_sorted_tuples(table.read()) == [("b", "k", 2)]
    assert to_sorted_tuples(snapshot_df) == [("a", "k", 1)]


def test_partition_can_be_emptied_and_columns_align_by_name(spark, table):
    table.overwrite(rows(spark, ("2025", "k", 1), ("2026", "k", 2), ("007", "k", 3)))
    new_schema_df = rows(spark, ("2027", "k", 4)).selectExpr(
        "'x' AS extra", "value", "part"
    )
    table.publish(table.draft(new_schema_df), replacing=["2026", "2027"])
    assert to_sorted_tuples(table.read()) == [
        ("007", "k", 3, None),
        ("2025", "k", 1, None),
        ("2027", None, 4, "x"),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.overwrite(
        rows(spark, ("a", "k", 1), ("b/=%", "k", 2), ("b/=%", "j", 3), (None, None, 4))
    )
    unaffected_dirs = table.current().only(["a"]).folders
    for _ in range(2):
        table.upsert(rows(spark, ("b/=%", "k", 20), (None, None, 40)), ["part", "key"])
    assert to_sorted_tuples(table.read(), "value") == [(1,), (3,), (20,), (40,)]
    assert table.current().only(["a"]).folders == unaffected_dirs


def test_write_is_superseded_only_after_all_its_partitions_are_replaced(
    spark, warehouse, table
):
    first_draft = table.draft(rows(spark, ("a", "k", 1), ("b", "k", 2)))
    table.publish(first_draft)
    table.publish(table.draft(rows(spark, ("a", "k", 3))), replacing=["a"])
    assert warehouse.superseded() == []
    table.publish(table.draft(rows(spark, ("b", "k", 4))), replacing=["b"])
    assert warehouse.superseded() == [
        f"{table.path}/{first_draft.folders[0].partition('/')[0]}"
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
