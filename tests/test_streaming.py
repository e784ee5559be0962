"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

import os
import random
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from spillwatt.crosscheck import get_query
from spillwatt.operators.samples import read_curtailment_samples
from spillwatt.sources.archive import Archive
from spillwatt.sources.tables import StreamingTableReader, Tables
from spillwatt.streaming import arrivals, jobs, readings, totals
from spillwatt.streaming.live_table import LiveTable
from spillwatt.streaming.sinks import StreamPipeline
from spillwatt.warehouse import inventory
from tests import messy
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    run_sql,
    sample,
    to_sorted_tuples,
)

SAMPLE_TABLES = ("curtailment_wind", "curtailment_solar", "generation_hourly")


def open_feed(name: str, reader: StreamingTableReader, warehouse) -> StreamPipeline:
    samples_df = read_curtailment_samples(reader)
    if name == "stream_generation_match":
        return readings.build_generation_match_pipeline(
            samples_df, reader["generation_hourly"], warehouse
        )
    pipeline_builders = {
        "stream_plant_monthly": totals.plant_months,
        "stream_subsystem_windows": totals.subsystem_windows,
        "stream_distinct_samples": readings.distinct_readings,
        "stream_restriction_alerts": readings.restriction_alerts,
    }
    return pipeline_builders[name](samples_df, warehouse)


def crash_before_checkpoint(pipeline: StreamPipeline) -> None:
    """Fail after a micro-batch is written but before it is checkpointed, forcing a replay."""

    def write_then_fail(batch_df, batch_id):
        pipeline.on_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        replace(pipeline, on_batch=write_then_fail).catch_up()


def backdate_new_files(directory, existing_files) -> None:
    """Backdate part files not in ``existing_files`` by 30 days to simulate a moved-in backfill."""
    for file in set(directory.rglob("part-*")) - existing_files:
        os.utime(file, (time.time() - 30 * 86_400,) * 2)


@pytest.mark.parametrize(
    "name",
    [
        "stream_plant_monthly",
        "stream_subsystem_windows",
        "stream_distinct_samples",
        "stream_restriction_alerts",
        "stream_generation_match",
    ],
)
def test_stream_matches_batch_after_backfill_and_replay(
    spark, warehouse, tmp_path, messy_tables, name
):
    tables = messy.tables(seed=1)

    def write_chunk(chunk_index: int) -> None:
        for table in SAMPLE_TABLES:
            rows = random.Random(0).sample(tables[table], len(tables[table]))
            add_parquet_file(tmp_path, table, rows[chunk_index::3])

    def build_pipeline() -> StreamPipeline:
        return open_feed(
            name, StreamingTableReader(spark, tmp_path, files_per_batch=1), warehouse
        )

    write_chunk(0)
    build_pipeline().catch_up()
    existing_files = set(tmp_path.rglob("part-*"))
    write_chunk(1)
    backdate_new_files(tmp_path, existing_files)
    write_chunk(2)
    crash_before_checkpoint(build_pipeline())
    assert_same_rows(
        build_pipeline().catch_up().toArrow(), run_sql(get_query(name), messy_tables)
    )


def test_late_arriving_row_moves_alert_earlier(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*curtailments):
        rows = [
            sample("A", f"2026-03-01 {time_of_day}:00", "0", mw, None, "ENE")
            for time_of_day, mw in curtailments
        ]
        add_parquet_file(tmp_path, "curtailment_wind", rows)
        alerts_df = jobs.stream_restriction_alerts(spark, tmp_path, warehouse.root)
        return [
            (f"{alert_time:%H:%M}", *mwh)
            for _, _, _, alert_time, *mwh in to_sorted_tuples(alerts_df)
        ]

    assert ingest_and_get_alerts(("10:00", "199.9"), ("11:00", "20")) == [
        ("11:00", 109.95, 109.95)
    ]
    assert ingest_and_get_alerts(("09:00", "0.1")) == [("10:00", 100.0, 110.0)]


def test_older_file_versions_never_replace_newer_ones(
    spark, warehouse, tmp_path, messy_tables
):
    archive = Archive.of(Tables(spark, messy_tables))
    inbox = str(tmp_path / "inbox")
    newer_files_df = archive.files.where("published_at >= TIMESTAMP_NTZ'2026-04-01'")
    arrivals.replay_archive(replace(archive, files=newer_files_df), inbox)
    crash_before_checkpoint(arrivals.build_file_arrival_pipeline(inbox, warehouse))

    existing_files = set(tmp_path.rglob("part-*"))
    arrivals.replay_archive(archive, inbox)
    backdate_new_files(tmp_path, existing_files)
    periods = (
        arrivals.build_file_arrival_pipeline(inbox, warehouse).catch_up().toArrow()
    )
    assert_same_rows(periods, run_sql(get_query("stream_file_arrivals"), messy_tables))
    quarantined_count = sum(periods["quarantined_versions"].to_pylist())
    assert inventory.list_quarantined_files(warehouse).count() == quarantined_count


def test_replayed_arrivals_do_not_duplicate_notices(
    spark, warehouse, messy_tables, many_partitions
):
    expected = run_sql(get_query("stream_file_arrivals"), messy_tables)
    for _ in range(2):
        periods_df = jobs.stream_file_arrivals(spark, messy_tables, warehouse.root)
        assert_same_rows(periods_df.toArrow(), expected)
    notices_df = spark.read.text(f"{warehouse.root}/inbox/notices")
    assert notices_df.count() == Tables(spark, messy_tables)["published_files"].count()


def test_matched_hours_are_persisted_and_updated(spark, warehouse, tmp_path):
    add_parquet_file(
        tmp_path,
        "curtailment_wind",
        [sample(plant_id, "2026-03-01", "8") for plant_id in "AB"],
    )
    for metered_mw, expected_gap in (("3", -1), ("2", 1)):
        add_parquet_file(
            tmp_path, "generation_hourly", [sample("A", "2026-03-01", metered_mw)]
        )
        jobs.stream_generation_match(spark, tmp_path, warehouse.root)
        stored_df = warehouse.table("live_generation_match").read()
        assert to_sorted_tuples(stored_df, "id_ons", "gap_mwh") == [("A", expected_gap)]


def test_new_days_are_matched_without_scanning_prior_state(
    spark, warehouse, tmp_path, written_plans
):
    for day_count, day in enumerate(("2026-03-01", "2026-03-02"), 1):
        add_parquet_file(tmp_path, "curtailment_wind", [sample("A", day, "8")])
        add_parquet_file(tmp_path, "generation_hourly", [sample("A", day, "3")])
        written_plans.clear()
        matched_df = jobs.stream_generation_match(spark, tmp_path, warehouse.root)
        assert to_sorted_tuples(matched_df, "gap_mwh") == [(-1,)] * day_count
        _, *publish_plans = written_plans
        assert [plan.count("FileScan") for plan in publish_plans] == [1, 1]
        assert not any("Join" in plan or "Aggregate" in plan for plan in publish_plans)


def test_generation_match_handles_existing_and_new_days_with_incomplete_rows(
    spark, warehouse, tmp_path
):
    def ingest_and_get_matches(curtailment_rows, generation_rows):
        add_parquet_file(tmp_path, "curtailment_wind", curtailment_rows)
        add_parquet_file(tmp_path, "generation_hourly", generation_rows)
        matched_df = jobs.stream_generation_match(spark, tmp_path, warehouse.root)
        return to_sorted_tuples(matched_df, "id_ons", "samples", "gap_mwh")

    existing_day, new_day = "2026-03-01", "2026-03-02"
    incomplete_rows = [
        sample(None, new_day),
        sample("", new_day),
        sample("A", None),
        sample("B", new_day, None),
    ]
    assert ingest_and_get_matches(incomplete_rows, incomplete_rows) == []
    assert (
        ingest_and_get_matches([sample("A", existing_day, "8")], incomplete_rows) == []
    )
    assert warehouse.table("live_generation_match").superseded() == []
    curtailment_rows = [
        *incomplete_rows,
        sample("B", new_day, "2"),
        sample("B", new_day, "2"),
    ]
    generation_rows = [
        *incomplete_rows,
        sample("A", existing_day, "3"),
        sample("B", new_day, "7"),
    ]
    assert ingest_and_get_matches(curtailment_rows, generation_rows) == [
        ("A", 1, -1),
        ("B", 2, 5),
    ]


def test_crash_between_state_and_match_writes_loses_no_data(
    spark, warehouse, tmp_path, monkeypatch
):
    original_add = LiveTable.add

    def fail_on_match_write(live_table, *args, **kwargs):
        if "notes" not in kwargs:
            raise InterruptedError("stopped by the test")
        original_add(live_table, *args, **kwargs)

    add_parquet_file(tmp_path, "curtailment_wind", [sample("A", "2026-03-01", "8")])
    add_parquet_file(tmp_path, "generation_hourly", [sample("A", "2026-03-01", "3")])
    monkeypatch.setattr(LiveTable, "add", fail_on_match_write)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_generation_match(spark, tmp_path, warehouse.root)
    monkeypatch.undo()
    matched_df = jobs.stream_generation_match(spark, tmp_path, warehouse.root)
    assert to_sorted_tuples(matched_df, "samples", "gap_mwh") == [(1, -1)]
