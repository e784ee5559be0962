"""Tests for landing, staging and refreshing from a source folder and from the archive."""

import hashlib
import json
from dataclasses import replace
from pathlib import Path

import pytest

from spillwatt.crosscheck import get_query
from spillwatt.errors import MissingDataError
from spillwatt.plans.loading import jobs
from spillwatt.sources.datasets import CURTAILMENT_COLUMNS, SOLAR, WIND, Dataset
from spillwatt.sources.delimited import read_delimited, stored_name
from spillwatt.sources.publishers import FolderPublisher
from spillwatt.warehouse import inventory, staging
from spillwatt.warehouse.landing import LoadOptions, land_files
from spillwatt.warehouse.layout import Warehouse
from spillwatt.warehouse.refresh import load, refresh
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    run_sql,
    sample,
    to_sorted_tuples,
)

OPTIONS = LoadOptions([WIND], months=3, end="2026-03")
MARCH_OPTIONS = replace(OPTIONS, months=1)


class FakePublisher(FolderPublisher):
    """Folder-backed publisher that tests can write source files to."""

    def __init__(self, spark, root: Path):
        super().__init__(spark, root)
        self.folder = root

    def publish(self, period: str, *lines: str, dataset=WIND, end="\n") -> bytes:
        path = self.folder / dataset.folder / dataset.file_name(period)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(("\n".join(lines) + end).encode())
        return path.read_bytes()


@pytest.fixture
def site(spark, tmp_path) -> FakePublisher:
    return FakePublisher(spark, tmp_path)


def line(plant: str, month: str, generation: str = "8") -> str:
    return csv_line(
        sample(plant, f"{month}-01 00:00:00", generation, "20", None, "ENE")
    )


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_landing_statuses_and_manifest_records(warehouse, site):
    def run_landing(options=MARCH_OPTIONS):
        return land_files(warehouse, site, options).first().status

    assert run_landing() == "absent"
    original_bytes = site.publish(
        "2026-03", HEADER + "\r", line("Ç", "2026-03"), end=""
    )
    assert [
        run_landing(),
        run_landing(),
        run_landing(replace(MARCH_OPTIONS, force=True)),
    ] == ["ok", "skipped", "ok"]

    (landed_file,) = local(warehouse.root).glob("raw/*/*/*.csv")
    assert landed_file.read_bytes() == original_bytes
    landed_file.unlink()
    assert run_landing() == "ok"
    site.publish("2026-03", "revised")
    assert run_landing() == "ok"
    site.publish("2026-03", original_bytes.decode(), end="")
    assert [run_landing(), run_landing()] == ["ok", "skipped"]

    assert to_sorted_tuples(warehouse.manifest.records(), "line_no") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    record = warehouse.manifest.current()[WIND.name, "2026-03"]
    assert record.sha256 == hashlib.sha256(original_bytes).hexdigest()
    assert (record.bytes, record.rows, record.status) == (len(original_bytes), 1, "ok")
    assert record.fetched_at.endswith("+00:00")


def test_missing_publisher_folder_raises(spark, tmp_path):
    with pytest.raises(MissingDataError):
        FolderPublisher(spark, tmp_path / "mistyped")


def test_each_period_is_parsed_with_its_own_header(warehouse, site):
    row = sample("A", "2026-02-01", nom_usina='"São ""J""; 2"', note="n")
    columns = ["note", *reversed(CURTAILMENT_COLUMNS)]
    site.publish(
        "2026-02", "\ufeff" + " ; ".join(columns), csv_line(row, columns), end=""
    )
    # Deliberately malformed lines: blank, too few fields and too many fields.
    site.publish(
        "2026-03", HEADER, line("B", "2026-03"), "", "a;b", line("C", "2026-03") + ";"
    )
    land_files(warehouse, site, OPTIONS)

    results_df = staging.stage(warehouse, OPTIONS)
    assert to_sorted_tuples(results_df, "staged_rows", "dropped_lines") == [
        (1, 0),
        (1, 3),
    ]
    assert to_sorted_tuples(warehouse.staged(WIND), "id_ons", "nom_usina", "note") == [
        ("A", 'São "J"; 2', "n"),
        ("B", None, None),
    ]


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, tmp_path):
    path = tmp_path / "file.csv"
    path.write_text("a;b;a\n1;2;3\n4;5\n6;7;8;9\n")
    df = read_delimited(spark, [str(path)], ["a", "b", "a"], ";")
    assert (to_sorted_tuples(df), to_sorted_tuples(df, "a"), df.count()) == (
        [("1", "2")],
        [("1",)],
        1,
    )


def test_stored_column_names_do_not_collide():
    names = ["id_ons", "ID_ONS", "Id_Ons", "id ons", "id.ons", "file_period", "`", "é"]
    assert stored_name("id_ons") == "id_ons"
    assert (
        len({stored_name(name).lower() for name in names} | {"file_period"})
        == len(names) + 1
    )


def test_invalid_revision_preserves_staged_rows_and_empty_revision_clears_them(
    warehouse, site
):
    site.publish("2026-03", HEADER, line("A", "2026-03"))
    load(warehouse, site, MARCH_OPTIONS)

    invalid_bytes = site.publish(
        "2026-03", HEADER.replace("ceg", "CEG"), line("B", "2026-03")
    )
    assert to_sorted_tuples(
        load(warehouse, site, MARCH_OPTIONS), "ok", "staged", "quarantined"
    ) == [(1, 0, 1)]
    assert to_sorted_tuples(warehouse.staged(WIND), "id_ons") == [("A",)]
    quarantined = inventory.list_quarantined_files(warehouse).first()
    assert (quarantined.missing_columns, local(quarantined.path).read_bytes()) == (
        ["ceg"],
        invalid_bytes,
    )

    site.publish("2026-03", HEADER)
    load(warehouse, site, MARCH_OPTIONS)
    assert warehouse.staged(WIND).count() == 0


def test_custom_dataset_loads_from_definition_alone(warehouse, site):
    tides = Dataset(
        "sea.tides", "tides", "sea", "TIDES", ("at", "Höhe"), annual=True, delimiter="|"
    )
    site.publish("2026", 'Höhe|"x|y"|at', "1;5|z|noon", dataset=tides)
    summary_df = load(warehouse, site, LoadOptions([tides], months=12, end="2026-03"))
    assert to_sorted_tuples(summary_df) == [("sea.tides", 1, 0, 1, 1, 0)]
    staged_rows = to_sorted_tuples(
        warehouse.staged(tides), "file_period", "at", stored_name("Höhe")
    )
    assert staged_rows == [("2026", "noon", "1;5")]


def test_refresh_fails_without_curtailment_data(warehouse, site):
    site.publish("2026-03", end="")
    with pytest.raises(MissingDataError):
        refresh(warehouse, site, OPTIONS)
    assert inventory.list_quarantined_files(warehouse).first().missing_columns == list(
        CURTAILMENT_COLUMNS
    )


def test_failed_quality_check_preserves_report_and_guarded_mart(warehouse, site):
    site.publish("2026-03", HEADER, line("A", "2026-03"))
    assert refresh(warehouse, site, OPTIONS).succeeded
    original_report = local(warehouse.report_path).read_text()

    site.publish("2026-03", HEADER, line("B", "2026-03", generation="-4"))
    for guard, expected_plant in ((True, "A"), (False, "B")):
        run = refresh(warehouse, site, OPTIONS, guard)
        assert (run.succeeded, run.report) == (False, None)
        assert to_sorted_tuples(run.mart.rows, "id_ons") == [("B",)]
        assert to_sorted_tuples(warehouse.mart.read(), "id_ons") == [(expected_plant,)]
    assert local(warehouse.report_path).read_text() == original_report


def test_refresh_includes_previously_staged_data_without_rescanning(warehouse, site):
    site.publish("2026-01", HEADER, line("S", "2026-01"), dataset=SOLAR)
    refresh(warehouse, site, replace(OPTIONS, sources=[SOLAR]))
    # Corrupt the staged solar files so that any further read of them would fail.
    for file in local(warehouse.root).glob("staging/**/*.parquet"):
        file.write_bytes(b"damaged")

    site.publish("2026-03", HEADER, line("W", "2026-03"))
    assert to_sorted_tuples(
        refresh(warehouse, site, MARCH_OPTIONS).mart.rows, "id_ons"
    ) == [("S",), ("W",)]
    assert len(json.loads(local(warehouse.report_path).read_text())["monthly"]) == 2


def test_run_resumed_after_every_step_matches_uninterrupted_run(spark, warehouse, site):
    def interrupt(step, files):
        raise InterruptedError(step)

    site.publish("2026-01", HEADER, line("A", "2026-01"))
    site.publish("2026-02", "not;a;header")
    site.publish("2026-03", HEADER, line("A", "2026-03"), line("A", "2026-01"))
    options = replace(OPTIONS, files_per_step=1)
    interrupted_steps = []
    while True:
        try:
            resumed_run = refresh(
                Warehouse(spark, warehouse.root), site, options, progress=interrupt
            )
            break
        except InterruptedError as exc:
            interrupted_steps.append(str(exc))
    assert interrupted_steps == ["landing"] * 3 + ["staging"] * 3

    baseline_warehouse = Warehouse(spark)
    assert to_sorted_tuples(resumed_run.mart.rows) == to_sorted_tuples(
        refresh(baseline_warehouse, site, OPTIONS).mart.rows
    )
    states = [
        to_sorted_tuples(inventory.get_period_states(wh))
        for wh in (warehouse, baseline_warehouse)
    ]
    assert states[0] == states[1]


def test_partially_failed_landing_commits_nothing(warehouse, site):
    site.publish("2026-02", HEADER)
    site.publish("2026-03", HEADER)
    first_file, second_file = site.offers(OPTIONS.wanted())
    site.offers = lambda requested: [
        first_file,
        replace(second_file, location=f"{second_file.location}.gone"),
    ]
    with pytest.raises(Exception, match="gone"):
        land_files(warehouse, site, OPTIONS)
    assert warehouse.manifest.current() == {}
    assert staging.stage(warehouse, OPTIONS).count() == 0


def test_archive_restore_preserves_line_order_across_part_files(
    spark, messy_tables, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.files.maxRecordsPerFile", "7")
    expected = run_sql(get_query("file_fingerprint"), messy_tables)
    assert_same_rows(jobs.file_fingerprint(spark, messy_tables).toArrow(), expected)
