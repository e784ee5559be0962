"""Tests for the release gate and the lineage of published data."""

import json
from pathlib import Path

import pytest

from spillwatt.plans.loading import jobs
from tests.support import archive, make_curtailed_sample, to_sorted_tuples, write_tables

PLANT_REGISTRY = [{"entry_id": 1, "ceg": "C"}]


def month(period: str, num_rows: int = 20, **overrides) -> list[dict]:
    return [
        make_curtailed_sample("A", f"{period}-01", 1, made=1, ceg="C") | overrides
    ] * num_rows


def write_two_run_inputs(tmp_path, revised_march_rows, **file_overrides) -> str:
    tables = archive(
        ("2026-02", "2026-03-01", month("2026-02")),
        ("2026-03", "2026-03-31", month("2026-03")),
        ("2026-03", "2026-04-02", revised_march_rows),
    )
    tables["published_files"][-1] |= file_overrides
    return write_tables(tmp_path, plant_registry=PLANT_REGISTRY, **tables)


@pytest.mark.parametrize(
    "revised, failed",
    [
        (month("2026-03", 6), ["row_floor"]),
        ([], ["row_floor"]),
        (month("2026-03", 18) + month("2026-03", 2, val_geracao="-"), ["nulls"]),
        (
            month("2026-03", 14) + month("2026-03", 6, id_ons="B", ceg="X"),
            ["referential"],
        ),
        (month("2026-03", 19) + month("2026-03", 1, din_instante="soon"), []),
    ],
    ids=["truncated", "header only", "missing values", "unknown plant", "no mart"],
)
def test_failed_run_keeps_mart_and_report(
    spark, warehouse, tmp_path, caplog, revised, failed
):
    result_df = jobs.release_gate(
        spark, write_two_run_inputs(tmp_path, revised), warehouse.root
    )
    march_df = result_df.where("file_period = '2026-03'")
    columns = "run_no", "failed_checks", "published", "live_rows", "live_curtailed_mwh"
    assert to_sorted_tuples(march_df, *columns) == [
        (1, [], True, 2, 40),
        (2, failed, False, 2, 40),
    ]
    assert json.loads(Path(warehouse.report_path.removeprefix("file:")).read_text())
    errors = [
        r for r in caplog.records if "spillwatt" in r.name and r.levelname == "ERROR"
    ]
    assert len(errors) == 1


def test_period_exactly_at_all_three_thresholds_passes(spark, tmp_path):
    revised = month("2026-03", 14) + month("2026-03", 5, id_ons="B", ceg="X")
    input_dir = write_two_run_inputs(tmp_path, revised + month("2026-03", 1, id_ons=""))
    result_df = jobs.release_gate(spark, input_dir, floor_pct=100).where("run_no = 2")
    assert set(
        to_sorted_tuples(result_df, "published", "live_rows", "live_curtailed_mwh")
    ) == {(True, 3, 39)}


def test_lineage_lists_all_source_files_for_month(spark, tmp_path):
    lineage_df = jobs.mart_lineage(
        spark, write_two_run_inputs(tmp_path, month("2026-02", 3))
    )
    assert to_sorted_tuples(
        lineage_df, "month", "url", "samples", "energy_mwh", "stale"
    ) == [
        ("2026-02", "version 0", 20, 20, False),
        ("2026-02", "version 2", 3, 3, False),
    ]


def test_lineage_is_stale_after_quarantined_revision(spark, tmp_path):
    lineage_df = jobs.mart_lineage(
        spark, write_two_run_inputs(tmp_path, [], header_line="id_ons")
    )
    assert to_sorted_tuples(lineage_df, "url", "stale") == [
        ("version 0", False),
        ("version 1", True),
    ]
