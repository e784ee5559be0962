"""Tests for the audit jobs on small inputs with hand-computed expected results."""

import json
from datetime import datetime

from spillwatt.plans.audits import jobs
from tests.support import archive, make_curtailed_sample, sample, to_sorted_tuples

REDELIVERED_SAMPLES = [
    *[make_curtailed_sample("A", "2026-03-01 00:00:00", 5)] * 2,
    make_curtailed_sample("A", "2026-03-01T00:00:00", 3, made=1, file_period="2026-04"),
    make_curtailed_sample("A", "2026-03-01 00:00:00", 4, nom_usina=""),
]


def test_duplicates_match_on_parsed_timestamp_and_exact_name(run_job):
    duplicates_df = run_job(
        jobs.duplicate_samples, curtailment_wind=REDELIVERED_SAMPLES
    )
    assert to_sorted_tuples(
        duplicates_df, "nom_usina", "copies", "variants", "excess_mwh"
    ) == [(None, 3, 2, 8)]


def test_deduplication_keeps_latest_delivery(run_job):
    monthly_df = run_job(
        jobs.plant_monthly_deduplicated, curtailment_wind=REDELIVERED_SAMPLES
    )
    columns = (
        "superseded_samples",
        "overstated_mwh",
        "curtailed_mwh",
        "curtailment_rate",
    )
    assert to_sorted_tuples(monthly_df, *columns) == [(2, 10, 7, 0.875)]


def test_detects_gaps_longer_than_thirty_minutes(run_job):
    times = ["02-28 23:00:00", "02-28 23:30:00", "03-01 00:00:01", "03-01 01:30:01"]
    gaps_df = run_job(
        jobs.sample_gaps, curtailment_wind=[sample("A", f"2026-{ts}") for ts in times]
    )
    assert to_sorted_tuples(gaps_df, "last_seen", "missing_samples") == [
        (datetime(2026, 2, 28, 23, 30), 1),
        (datetime(2026, 3, 1, 0, 0, 1), 2),
    ]


def test_staging_check_thresholds_are_inclusive(run_job):
    def make_rows(month, row_count, invalid_count):
        return [
            sample("A", f"{month}-01", "n/a" if n < invalid_count else "1")
            for n in range(row_count)
        ]

    rows = (
        make_rows("2026-01", 90, 1)
        + make_rows("2026-02", 100, 1)
        + make_rows("2026-03", 89, 0)
    )
    checks_df = run_job(
        jobs.staging_checks, curtailment_wind=rows + make_rows("2026-04", 121, 2)
    )
    assert to_sorted_tuples(checks_df, "file_period", "floor_ok", "nulls_ok") == [
        ("2026-01", True, False),
        ("2026-02", True, True),
        ("2026-03", False, True),
        ("2026-04", True, False),
    ]


def test_generation_reconciles_within_five_percent_inclusive(run_job):
    observed = [sample(plant, "2026-03-01", "1.2") for plant in "ABC"]
    metered = [
        sample(plant, "2026-03-01", mw)
        for plant, mw in zip("ABD", ("0.63", "0.631", "1"))
    ]
    monthly_df = run_job(
        jobs.generation_crosscheck, curtailment_wind=observed, generation_hourly=metered
    )
    assert to_sorted_tuples(monthly_df, "id_ons", "gap_mwh", "status") == [
        ("A", 0.03, "agree"),
        ("B", 0.031, "differ"),
        ("C", None, "curtailment_only"),
        ("D", None, "generation_only"),
    ]


def test_revision_impact_lists_only_changed_plants(run_job):
    original = [
        make_curtailed_sample("A", "2026-03-01", 1),
        make_curtailed_sample("B", "2026-03-01", 2),
        make_curtailed_sample("C", "2026-03-01", 0),
    ]
    revised = [original[0], make_curtailed_sample("B", "2026-03-01", 0.5)]
    publications = enumerate([original, revised, revised], 1)
    versions = [("2026-03", f"2026-04-0{day}", rows) for day, rows in publications]
    impact_df = run_job(jobs.revision_impact, **archive(*versions))
    assert to_sorted_tuples(
        impact_df, "file_id", "id_ons", "old_mwh", "new_mwh", "delta_mwh"
    ) == [
        (1, "B", 2, 0.5, -1.5),
        (1, "C", 0, None, 0),
    ]


def test_change_to_earlier_hash_counts_as_revert(run_job):
    loads = enumerate("aabac")
    records = [
        {"source": "s", "period": "p", "sha256": digest, "rows": n}
        for n, digest in loads
    ]
    lines = [
        {"line_no": n, "line_text": json.dumps(record)}
        for n, record in enumerate(records)
    ]
    revisions_df = run_job(jobs.manifest_revisions, manifest_log=lines[::-1])
    columns = "loads", "versions", "changes", "reverts", "row_growth"
    assert to_sorted_tuples(revisions_df, *columns) == [(5, 3, 3, 1, 4)]
