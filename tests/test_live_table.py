"""Tests that streaming writes and retained storage stay proportional to the live row count."""

import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from spillwatt.operators.samples import read_curtailment_samples
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.sources.tables import StreamingTableReader
from spillwatt.streaming.live_table import RETAINED_VERSIONS, LiveTable
from spillwatt.streaming.readings import distinct_readings
from tests.support import add_parquet_file, sample, to_sorted_tuples


def create_batch_df(spark, keys, value, day="d"):
    rows = [{"day": day, "key": key, "value": value} for key in keys]
    return create_small_dataframe(spark, rows, "day string, key int, value int")


def files(table, pattern="write=*/*/*.parquet"):
    return list(Path(table.path.removeprefix("file:")).glob(pattern))


def test_batches_are_compacted_and_old_versions_expire(spark, warehouse):
    table, row_counts = warehouse.table("example", partition_by="day"), {}
    live_table = LiveTable(table, create_batch_df(spark, [], 0).schema)
    for batch_id in range(20):
        live_table.add(
            create_batch_df(spark, range(10 * batch_id, 10 * batch_id + 10), batch_id),
            ["day", "key"],
        )
        row_counts |= {file: pq.read_metadata(file).num_rows for file in files(table)}
        assert sum(row_counts[file] for file in files(table)) <= 2.5 * 10 * (
            batch_id + 1
        )
    assert to_sorted_tuples(table.read(), "key", "value") == [
        (key, key // 10) for key in range(200)
    ]
    assert sum(row_counts.values()) <= 3 * 200
    assert len(table.current().folders) == 2
    assert len(files(table, "_published/*.json")) <= RETAINED_VERSIONS + 1


def test_upsert_rewrites_only_affected_folder_and_preserves_earlier_runs(
    spark, warehouse
):
    table = warehouse.table("example", partition_by="day")
    initial_df = table.overwrite(
        create_batch_df(spark, range(50), 0).union(
            create_batch_df(spark, [0], 0, day="e")
        )
    )
    unaffected_folders = table.current().only(["d"]).folders
    live_table = LiveTable(table, initial_df.schema)
    for value in range(1, RETAINED_VERSIONS + 3):
        live_table.add(
            create_batch_df(spark, [99], value).union(
                create_batch_df(spark, [0], value, day="e")
            ),
            ["day", "key"],
        )
    assert set(unaffected_folders) < set(table.current().folders)
    assert to_sorted_tuples(table.read().where("value > 0")) == [
        ("d", 99, value),
        ("e", 0, value),
    ]
    assert initial_df.count() == 51


def test_storage_amplification_is_bounded_across_micro_batches(
    spark, warehouse, tmp_path
):
    for hour in range(20):
        rows = [sample(f"P{n}", f"2026-03-01 {hour:02d}:00:00", "1") for n in range(10)]
        add_parquet_file(tmp_path, "curtailment_wind", rows)
    samples_df = read_curtailment_samples(
        StreamingTableReader(spark, tmp_path, files_per_batch=1)
    )
    assert distinct_readings(samples_df, warehouse).catch_up().count() == 200
    data_files = files(warehouse.table("live_distinct_samples"))
    assert sum(pq.read_metadata(file).num_rows for file in data_files) <= 2 * 200


def test_readings_are_shuffled_and_written_once(
    spark, warehouse, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(
        "spillwatt.streaming.readings.TASK_READINGS", (10, 20), raising=False
    )
    rows = [
        sample(f"P{n}", f"2026-03-0{day} 00:00:00") for n in range(10) for day in (1, 2)
    ]
    add_parquet_file(tmp_path, "curtailment_wind", rows * 2)
    samples_df = read_curtailment_samples(StreamingTableReader(spark, tmp_path))
    assert distinct_readings(samples_df, warehouse).catch_up().count() == 20
    (plan,) = [plan for plan in written_plans if "partial_count" not in plan]
    assert len(re.findall(r"- Exchange (?!SinglePartition)", plan)) == 1


def test_deduplicates_when_days_are_split_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("spillwatt.streaming.readings.TASK_READINGS", (10, 20))
    table = warehouse.table("live_distinct_samples")

    def ingest_batch(plants, days):
        rows = [
            sample(f"P{n}", f"2026-03-0{day} 00:00:00") for n in plants for day in days
        ]
        add_parquet_file(tmp_path, "curtailment_wind", rows * 2)
        samples_df = read_curtailment_samples(StreamingTableReader(spark, tmp_path))
        stored_rows = to_sorted_tuples(
            distinct_readings(samples_df, warehouse).catch_up(), "id_ons", "sample_time"
        )
        return sorted((int(plant[1:]), time.day) for plant, time in stored_rows)

    assert ingest_batch(range(30), [1, 2]) == list(product(range(30), [1, 2]))
    assert len(files(table)) > 2
    expected = sorted([*product(range(30), [1]), *product(range(70), [2, 3])])
    assert ingest_batch(range(70), [2, 3]) == expected
    write_dirs = set(files(table, "write=*"))
    assert ingest_batch(range(30), [1, 2, 3]) == expected
    assert (
        set(files(table, "write=*")) == write_dirs and len(table.current().folders) == 3
    )
