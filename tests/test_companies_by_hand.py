"""Tests for registry, debt and risk jobs with hand-computed results. All companies are fictitious."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from spillwatt.plans.credit import jobs as credit
from spillwatt.plans.networks import jobs as networks
from spillwatt.plans.registers import jobs as registers
from tests.support import (
    make_curtailed_sample,
    reading,
    sample,
    make_stake,
    to_sorted_tuples,
)

PLANT_REGISTRY = [{"entry_id": 1, "ceg": "C"}, {"entry_id": 2, "ceg": "D"}]


def offer(offer_id, isin, volume, maturity=None, cnpj="1", **overrides):
    terms = {
        "isin": isin,
        "cnpj": cnpj,
        "volume": Decimal(volume),
        "maturity": maturity,
    }
    return {"offer_id": offer_id, **terms, **overrides}


def fact(filing_id, subject, cnpj="1"):
    fields = {"doc_type": "IPE", "filed_at": datetime(2026, 3, 1), "subject": subject}
    return {"filing_id": filing_id, "cnpj": cnpj, **fields}


def test_history_adds_version_for_reverted_name_but_not_missing_month(run_job):
    names = {"2025-01": "x", "2025-03": "x", "2025-04": "y", "2025-09": "x"}
    rows = [sample("A", f"{month}-01", nom_usina=name) for month, name in names.items()]
    history_df = run_job(registers.plant_attribute_history, curtailment_wind=rows)
    assert to_sorted_tuples(
        history_df, "version_no", "plant_name", "valid_from", "valid_to"
    ) == [
        (1, "x", "2025-01", "2025-04"),
        (2, "y", "2025-04", "2025-09"),
        (3, "x", "2025-09", None),
    ]


def test_bridge_keeps_latest_stake_and_checks_totals_within_tolerance(run_job):
    stakes = [
        make_stake(1, "C", "0.1", 10),
        make_stake(2, "C", "01", "49.99"),
        make_stake(3, "C", "2", 50),
    ]
    stakes += [
        make_stake(4, "D", "2", "100.0101"),
        make_stake(5, "D", "3", 5),
        make_stake(6, "D", "3", 0),
    ]
    bridge_df = run_job(
        registers.plant_owner_bridge, plant_owners=[*stakes, make_stake(7, "-", "3", 9)]
    )
    assert to_sorted_tuples(bridge_df, "ceg", "cnpj", "owners", "complete") == [
        ("C", "01", 2, True),
        ("C", "2", 2, True),
        ("D", "2", 1, False),
    ]


def test_placeholders_are_grouped_under_one_null_orphan_key(run_job):
    orphans_df = run_job(
        registers.referential_checks,
        plant_registry=PLANT_REGISTRY,
        curtailment_wind=[
            sample("A", None, ceg=code) for code in ("C", "c", "-", "", None)
        ],
        plant_owners=[make_stake(1, "C", "1", 100)],
        debenture_offers=[offer(1, "ZZ1", 1), offer(2, "ZZ2", 1, cnpj="0-9")],
    )
    assert to_sorted_tuples(orphans_df) == [
        ("curtailment_wind", None, 3),
        ("curtailment_wind", "c", 1),
        ("debenture_offers", "09", 1),
    ]


def test_bond_maturing_on_reporting_date_is_not_outstanding(run_job):
    offers = [
        offer(1, "ZZ1", 99, date(2030, 1, 1)),
        offer(
            2,
            "ZZ1",
            10,
            date(2026, 4, 1),
            issue_date=date(2026, 3, 31),
            lei12431_flag=True,
        ),
        offer(3, "ZZ2", 99, date(2026, 3, 31)),
        offer(4, "ZZ3", 99, issue_date=date(2026, 4, 1)),
        offer(5, "", 1, guarantees=["shares"]),
        offer(6, "", 2),
    ]
    assert to_sorted_tuples(run_job(credit.debt_schedule, debenture_offers=offers)) == [
        ("1", None, 2, 3, 0, 1, 13),
        ("1", 2026, 1, 10, 10, 0, 10),
    ]


def test_material_fact_with_two_events_is_flagged_once(run_job):
    subjects = ["WAIVER de Vencimento\n antecipado", "vencimento-antecipado", None]
    flags_df = run_job(
        credit.material_fact_flags, company_filings=[*map(fact, range(3), subjects)]
    )
    assert to_sorted_tuples(flags_df) == [("1", "2026-03", 3, 1, True, True, False)]


@pytest.mark.parametrize("days, rank", [(20, 19), (21, 20)])
def test_p95_daily_loss_uses_nearest_rank(run_job, days, rank):
    times = [f"2026-03-{day:02d}" for day in range(1, days + 1)]
    risk_df = run_job(
        credit.revenue_at_risk,
        curtailment_wind=[
            make_curtailed_sample("A", ts, mwh, ceg="C", id_subsistema="NE")
            for mwh, ts in enumerate(times, 1)
        ],
        subsystem_series=[reading("cmo", ts, 2) for ts in times],
        plant_registry=PLANT_REGISTRY,
        plant_owners=[make_stake(1, "C", "1", 50)],
    )
    assert to_sorted_tuples(risk_df) == [
        ("1", days, days * (days + 1) / 2, (days + 1) / 2, rank, days)
    ]


def test_main_reason_breaks_ties_by_lowest_code(run_job):
    wind_rows = [
        make_curtailed_sample("A", None, 3, reason="REL"),
        make_curtailed_sample("A", None, 3, reason="CNF"),
    ]
    holdings_df = run_job(
        credit.borrower_curtailment_at_risk,
        curtailment_wind=[
            *wind_rows,
            sample("A", None, ceg="C"),
            make_curtailed_sample("B", None, 1, ceg="D"),
        ],
        plant_registry=PLANT_REGISTRY,
        plant_owners=[
            make_stake(1, "C", "1", 50),
            make_stake(2, "D", "1", 100),
            make_stake(3, "C", "2", 50),
        ],
        debenture_offers=[offer(1, "ZZ1", 5)],
    )
    assert to_sorted_tuples(holdings_df) == [
        ("1", "C", 50, 3, 0.75, "CNF"),
        ("1", "D", 100, 1, 0.25, "ENE"),
    ]


def test_restatements_trigger_and_clear_covenant_breaches(run_job):
    def make_statement(filing_id, day, month, ebitda, debt=140):
        amounts = {"ebitda": ebitda, "interest": 1, "debt": debt}
        figures = {name: amount and Decimal(amount) for name, amount in amounts.items()}
        dates = {"period_end": date(2025, month, 1), "filed_at": datetime(2026, 1, day)}
        return {
            "filing_id": filing_id,
            "cnpj": "1",
            "doc_type": "ITR",
            "figures": figures,
            **dates,
        }

    filings = [make_statement(month, month // 3, month, 10) for month in (3, 6, 9, 12)]
    filings += [
        make_statement(20, 5, 3, "9.99"),
        make_statement(21, 6, 3, 0),
        make_statement(22, 6, 3, 40),
    ]
    filings += [make_statement(23, 7, 12, 10, debt=1), make_statement(24, 8, 6, None)]
    alerts_df = run_job(credit.covenant_alerts, company_filings=filings)
    assert to_sorted_tuples(
        alerts_df.selectExpr("day(alert_at)", "status", "round(leverage, 3)")
    ) == [
        (4, "ok", 3.5),
        (5, "breach", 3.501),
        (6, "ok", 2),
        (8, "unknown", None),
    ]


@pytest.fixture(scope="module")
def chain_and_hub():
    """Co-ownership graph: companies 0-300 form a chain; 301-700 share a plant with company 100."""
    plant_owners = [(f"C{n}", n + offset) for n in range(300) for offset in (0, 1)]
    plant_owners += [("HUB", n) for n in (100, *range(301, 701))]
    return [
        make_stake(n, ceg, str(company * 389 % 701), 20)
        for n, (ceg, company) in enumerate(plant_owners)
    ]


def test_connected_components_span_long_chain_and_hub(run_job, chain_and_hub):
    stakes = [*chain_and_hub, make_stake(-1, "HUB", "999", 19)]
    owner_groups_df = run_job(networks.owner_groups, plant_owners=stakes)
    assert set(to_sorted_tuples(owner_groups_df, "group_id", "group_companies")) == {
        ("0", 701),
        ("999", 1),
    }
    wind_rows = [
        sample(stake["cnpj"], None, ceg=stake["ceg"]) for stake in chain_and_hub
    ]
    plant_groups_df = run_job(
        networks.plant_identity_groups, curtailment_wind=wind_rows
    )
    assert set(
        to_sorted_tuples(plant_groups_df, "group_id", "group_ids", "group_codes")
    ) == {("0", 701, 301)}


def test_distress_distance_traverses_long_chain_and_hub(run_job, chain_and_hub):
    default_filing = fact(1, "inadimplemento", cnpj="0")
    distances_df = run_job(
        networks.distress_distance,
        plant_owners=chain_and_hub,
        company_filings=[default_filing],
    )
    expected = {str(n * 389 % 701): n if n <= 300 else 101 for n in range(701)}
    assert dict(to_sorted_tuples(distances_df, "cnpj", "hops")) == expected
