"""Edge-case tests for prices, covenants and the loan book. All companies are fictitious."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from spillwatt.operators import market
from spillwatt.plans.credit import jobs
from spillwatt.sources.frames import create_small_dataframe
from spillwatt.warehouse import views
from spillwatt.warehouse.dimensions import upsert_plants
from spillwatt.warehouse.layout import Warehouse
from tests import messy
from tests.support import create_input_df, sample, to_sorted_tuples, write_tables


def make_series_row(series, time, value):
    return {
        "series_name": series,
        "id_subsistema": "NE",
        "din_instante": time,
        "val_medida": value,
    }


@pytest.fixture(scope="module")
def one_borrower(tmp_path_factory) -> str:
    """Company 1 owns half of a plant with 30 MWh generated and 10 MWh curtailed, priced at 100."""
    figures = {"revenue": "9", "ebitda": "300.15", "interest": "1", "debt": "4202.10"}
    statements = [
        {
            "filing_id": month,
            "cnpj": "1",
            "doc_type": "ITR",
            "period_end": date(2025, month, 28),
            "filed_at": datetime(2026, 2, 1),
            "figures": {name: Decimal(amount) for name, amount in figures.items()},
        }
        for month in (3, 6, 9, 12)
    ]
    curtailed_sample = sample(
        "A", "2026-03-01", "60", "80", None, "ENE", ceg="C", id_subsistema="NE"
    )
    marginal_costs = [
        make_series_row("cmo", "2026-03-01T00:00:00", "50"),
        make_series_row("cmo", "2026-03-01", "150"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("borrower"),
        curtailment_wind=[curtailed_sample],
        subsystem_series=marginal_costs,
        plant_registry=[{"entry_id": 1, "ceg": "C"}],
        plant_owners=[
            {"stake_id": 1, "ceg": "C", "cnpj": "1", "ownership_pct": Decimal(50)}
        ],
        debenture_offers=[
            {"offer_id": 1, "isin": "ZZ1", "cnpj": "-1-", "volume": Decimal(70)}
        ],
        company_filings=statements,
    )


def test_borrower_exactly_at_covenant_limit_is_not_in_breach(spark, one_borrower):
    headroom_df = jobs.covenant_headroom(spark, one_borrower)
    assert to_sorted_tuples(
        headroom_df, "extra_curtailment_pct", "headroom", "breach"
    ) == [
        (0, 0.0, False),
        (50, -250.0, True),
        (100, -500.0, True),
    ]


def test_credit_mart_excludes_data_after_as_of_date(spark, one_borrower):
    def get_metrics(as_of):
        credit_df = jobs.company_credit(spark, one_borrower, as_of=as_of)
        return to_sorted_tuples(
            credit_df, "curtailed_mwh_12m", "bond_debt", "quarter_end"
        )

    assert get_metrics(date(2026, 3, 31)) == [(5.0, 70, date(2025, 12, 31))]
    assert get_metrics(date(2026, 1, 31)) == [(None, 70, None)]


def test_headroom_excludes_filings_after_as_of_date(spark, one_borrower):
    assert jobs.covenant_headroom(
        spark, one_borrower, as_of=date(2026, 1, 31)
    ).isEmpty()
    assert (
        jobs.covenant_headroom(spark, one_borrower, as_of=date(2026, 2, 1)).count() == 3
    )


def test_loan_exposure_reports_mapping_status_for_every_loan(spark, one_borrower):
    positions = [("ZZ1", None), (None, "0.1"), ("ZZ9", "n/d"), ("ZZ9", "1")]
    loans_df = create_small_dataframe(
        spark,
        [
            {"position_id": n, "isin": isin, "cnpj": cnpj, "principal": 40.0}
            for n, (isin, cnpj) in enumerate(positions)
        ],
        "position_id int, isin string, cnpj string, principal double",
    )
    exposure_df = jobs.loan_exposure(spark, one_borrower, loans_df)
    assert to_sorted_tuples(
        exposure_df, "position_id", "mapping", "worst_ceg", "exposed_principal"
    ) == [
        (0, "mapped", "C", 10.0),
        (1, "no_plants", None, None),
        (2, "unknown_borrower", None, None),
        (3, "mapped", "C", 10.0),
    ]


def test_saved_analyses_query_warehouse_tables(spark, one_borrower, warehouse):
    for job in (jobs.company_credit, jobs.dim_debenture):
        job(spark, one_borrower, warehouse.root)
    views.register_tables(warehouse)
    analyses = views.load_saved_analyses()
    watchlist_df = spark.sql(analyses["borrowers_on_watch"])
    assert to_sorted_tuples(watchlist_df, "cnpj", "warnings") == [
        ("1", ["curtailment"])
    ]
    assert to_sorted_tuples(spark.sql(analyses["debt_due_by_curtailment"])) == [
        (None, "over 15%", 1, 70, 0)
    ]


def test_settlement_uses_latest_price_within_three_hours(spark):
    expected_prices = {
        "09:59:59": None,
        "10:00:00": 5,
        "10:20:00": 7,
        "13:20:00": 7,
        "13:20:01": None,
    }
    samples = [
        sample(ts, f"2026-03-01 {ts}", "1", id_subsistema="NE")
        for ts in expected_prices
    ]
    quotes = [
        make_series_row("pld", "2026-03-01 10:00:00", "5"),
        make_series_row("pld", "2026-03-01 10:20:00", "7"),
    ]
    revenue_df = market.compute_settlement_revenue(
        create_input_df(spark, "generation_hourly", samples),
        create_input_df(spark, "subsystem_series", quotes),
    )
    assert (
        dict(to_sorted_tuples(revenue_df, "id_ons", "capture_price")) == expected_prices
    )


def test_incremental_plant_upserts_match_full_load(spark, warehouse):
    entries = messy.tables(seed=1)["plant_registry"]
    for batch in (entries[25:], entries[:10], entries[5:30], entries[:10]):
        incremental_df = upsert_plants(
            warehouse, create_input_df(spark, "plant_registry", batch)
        )
    full_load_df = upsert_plants(
        Warehouse(spark), create_input_df(spark, "plant_registry", entries)
    )
    assert to_sorted_tuples(incremental_df) == to_sorted_tuples(full_load_df)
