"""Tests for the performance and grid analyses against hand-calculated results."""

from decimal import Decimal

from spillwatt.plans.market import jobs
from tests.support import (
    make_curtailed_sample,
    reading,
    sample,
    make_stake,
    to_sorted_tuples,
)

PLANT_REGISTRY = [
    {"entry_id": 1, "ceg": "C", "capacity_mw": Decimal(10), "plant_type": "UHE"},
    {"entry_id": 2, "ceg": "Z", "capacity_mw": Decimal(0), "plant_type": "UHE"},
]
GENERATION = [
    *[
        sample(
            "A", "2026-03-01", "6", ceg="C", id_subsistema="NE", nom_tipousina="hydro"
        )
    ]
    * 2,
    sample("B", "2026-03-01 01:00:00", "8", ceg="C", id_subsistema="NE"),
    sample("", "2026-03-01 02:00:00", "n/a", ceg="C", id_subsistema="NE"),
    sample("D", "2026-03-01 00:00:00", "3", ceg="Z", id_subsistema="S"),
]
POWER_COLUMNS = ("val_potenciainstalada", "val_dispoperacional", "val_dispsincronizada")
AVAILABILITY = [
    sample(
        "A",
        f"2026-03-01 0{hour}:00:00",
        ceg="C",
        **dict(zip(POWER_COLUMNS, powers.split())),
    )
    for hour, powers in [
        (0, "10 0 0"),
        (0, "10 6 3"),
        (1, "10 0 0"),
        (2, "0 0 0"),
        (3, "10 - 1"),
    ]
]


def test_capacity_factor_counts_distinct_hours_and_allows_factor_of_one(run_job):
    result_df = run_job(
        jobs.capacity_factor_monthly,
        generation_hourly=GENERATION,
        plant_registry=PLANT_REGISTRY,
    )
    assert to_sorted_tuples(result_df.drop("month", "capacity_mw")) == [
        ("C", 20, 2, 1, True),
        ("Z", 3, 1, None, None),
    ]


def test_outage_hour_requires_all_usable_samples_to_be_unavailable(run_job):
    result_df = run_job(jobs.availability_monthly, availability_hourly=AVAILABILITY)
    columns = (
        "samples",
        "usable_samples",
        "availability",
        "synchronized_share",
        "outage_hours",
    )
    assert to_sorted_tuples(result_df, *columns) == [(5, 3, 0.2, 0.1, 1)]


def test_fleet_weights_by_ownership_and_excludes_zero_capacity_from_capacity_factor(
    run_job,
):
    result_df = run_job(
        jobs.company_fleet_performance,
        generation_hourly=GENERATION,
        availability_hourly=AVAILABILITY,
        plant_registry=PLANT_REGISTRY,
        plant_owners=[
            make_stake(1, "C", "1", 50),
            make_stake(2, "Z", "1", 100),
            make_stake(3, "Z", "2", 100),
        ],
    )
    assert to_sorted_tuples(result_df) == [
        ("1", "UHE", "2026-03", 2, 5, 13, 1, 0.2),
        ("2", "UHE", "2026-03", 1, 0, 3, None, None),
    ]


def test_generation_mix_counts_identified_plants_and_sums_all_energy(run_job):
    result_df = run_job(jobs.generation_mix, generation_hourly=GENERATION)
    assert to_sorted_tuples(
        result_df, "subsystem", "technology", "generation_mwh", "plants", "share"
    ) == [
        ("NE", "?", 8, 1, 0.4),
        ("NE", "hydro", 12, 1, 0.6),
        ("S", "?", 3, 1, 1),
    ]


INTERCHANGE_READINGS = [
    reading("interchange", "2026-03-01", mw, id_destino="S") for mw in (4, 6)
]


def test_daily_means_average_duplicate_readings_first(run_job):
    hourly_prices = [(0, 0), (0, 20), (1, 40)]
    costs = [
        reading("cmo", f"2026-03-01 0{hour}:00:00", price)
        for hour, price in hourly_prices
    ]
    series = [
        *INTERCHANGE_READINGS,
        *costs,
        reading("load", "2026-03-01", 7, id_subsistema="S"),
    ]
    wind = [make_curtailed_sample(None, "2026-03-01", 2, id_subsistema="NE")]
    daily_df = run_job(
        jobs.subsystem_daily, subsystem_series=series, curtailment_wind=wind
    )
    columns = "subsystem", "load_mw", "marginal_cost", "net_export_mwh", "curtailed_mwh"
    assert to_sorted_tuples(daily_df, *columns) == [
        ("NE", None, 25, 5, 2),
        ("S", 7, None, -5, None),
    ]


def test_demand_is_generation_minus_net_exports(run_job):
    hourly_df = run_job(
        jobs.subsystem_balance,
        subsystem_series=INTERCHANGE_READINGS,
        generation_hourly=GENERATION,
    )
    first_hour_df = hourly_df.where("hour(hour_start) = 0")
    assert to_sorted_tuples(first_hour_df, "subsystem", "demand_mwh") == [
        ("NE", 7),
        ("S", 8),
    ]


def test_price_band_upper_bound_is_inclusive(run_job):
    timestamps = [f"2026-03-01 0{hour}:00:00" for hour in range(4)]
    series = [
        reading("cmo", ts, price) for ts, price in zip(timestamps, (0, 100, 300.5))
    ]
    wind = [make_curtailed_sample("A", ts, 2, id_subsistema="NE") for ts in timestamps]
    bands_df = run_job(
        jobs.curtailment_by_price, subsystem_series=series, curtailment_wind=wind
    )
    expected = {"up to 0": 0, "up to 100": 200, "over 300": 601, "unpriced": None}
    assert dict(to_sorted_tuples(bands_df, "band", "lost_revenue")) == expected
