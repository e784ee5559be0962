"""Credit risk jobs for power sector lenders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillwatt.functions.parsing import sample_time
from spillwatt.operators import companies, credit, finance, market
from spillwatt.operators.covenants import build_covenant_alerts
from spillwatt.plans.market.jobs import read_valued_plant_months
from spillwatt.plans.registers.jobs import (
    read_companies,
    read_stakes,
    resolve_registry_matches,
)
from spillwatt.plans.samples.jobs import read_samples
from spillwatt.sources.tables import Tables
from spillwatt.warehouse.layout import Warehouse

# The default reporting date: the close of the first quarter of 2026.
AS_OF = date(2026, 3, 31)


def read_borrowers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read the issuers with bonds outstanding on ``as_of`` from the input tables."""
    return finance.get_borrowers(Tables(spark, data_dir)["debenture_offers"], as_of)


def _build_company_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies.aggregate_company_monthly(
        *read_valued_plant_months(spark, data_dir), read_stakes(spark, data_dir)
    )


def company_monthly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return plant curtailment, generation and revenue aggregated by owner and month."""
    table = Warehouse(spark, warehouse).table("mart_company_monthly")
    return table.overwrite(_build_company_monthly(spark, data_dir))


def dim_debenture(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write and return each bond's current terms and status (planned, outstanding or matured)."""
    bonds = finance.build_bond_dimension(
        Tables(spark, data_dir)["debenture_offers"], as_of
    )
    return Warehouse(spark, warehouse).table("dim_debenture").overwrite(bonds)


def debt_schedule(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each issuer's outstanding bond principal by maturity year."""
    return finance.build_debt_schedule(
        Tables(spark, data_dir)["debenture_offers"], as_of
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage and interest coverage per company and quarter."""
    return finance.compute_financial_ratios(Tables(spark, data_dir)["company_filings"])


def material_fact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a company disclosed a waiver, debt acceleration or default."""
    return finance.flag_material_facts(Tables(spark, data_dir)["company_filings"])


def company_credit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write and return a snapshot of each company's operating metrics, debt, ratios and events."""
    tables = Tables(spark, data_dir)
    snapshot = credit.company_credit(
        read_companies(spark, data_dir),
        _build_company_monthly(spark, data_dir),
        tables["debenture_offers"],
        tables["company_filings"],
        as_of,
    )
    return Warehouse(spark, warehouse).table("mart_company_credit").overwrite(snapshot)


def borrower_curtailment_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each borrower's curtailment by plant and restriction reason."""
    totals = credit.aggregate_curtailment_by_reason(read_samples(spark, data_dir))
    return credit.summarize_borrower_curtailment(
        totals,
        resolve_registry_matches(totals, data_dir),
        read_stakes(spark, data_dir),
        read_borrowers(spark, data_dir, as_of),
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's typical, tail and maximum daily revenue loss from curtailment."""
    daily_totals = market.aggregate_revenue_totals(
        read_samples(spark, data_dir).withColumn("sample_time", sample_time()),
        Tables(spark, data_dir)["subsystem_series"],
        F.to_date("sample_time"),
    )
    matches = resolve_registry_matches(daily_totals, data_dir)
    return credit.compute_revenue_at_risk(
        daily_totals, matches, read_stakes(spark, data_dir)
    )


def covenant_headroom(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    covenants: credit.Covenants = credit.Covenants(),
) -> DataFrame:
    """Compute each borrower's EBITDA headroom before a breach, at current and higher curtailment.

    All filed statements are used by default. With ``as_of``, only those known on that date are.
    """
    filings = Tables(spark, data_dir)["company_filings"]
    report_date = as_of or AS_OF
    ratios = finance.compute_financial_ratios(
        finance.filter_filings_as_of(filings, as_of) if as_of else filings
    )
    baseline = credit.build_covenant_baseline(
        ratios, _build_company_monthly(spark, data_dir), report_date, covenants
    )
    return credit.compute_covenant_headroom(
        read_borrowers(spark, data_dir, report_date), baseline
    )


def covenant_alerts(
    spark: SparkSession, data_dir: str, covenants: credit.Covenants = credit.Covenants()
) -> DataFrame:
    """Replay statements in filing order and emit an alert for each covenant status change."""
    return build_covenant_alerts(Tables(spark, data_dir)["company_filings"], covenants)


def loan_exposure(
    spark: SparkSession, data_dir: str, loans: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Join the given ``loans`` to borrowers and plants and compute each loan's exposure."""
    return credit.compute_loan_exposure(
        loans,
        Tables(spark, data_dir)["debenture_offers"],
        *read_valued_plant_months(spark, data_dir),
        read_stakes(spark, data_dir),
        as_of,
    )


def loan_book_exposure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the curtailment exposure of each position in the lender's ``loan_book`` table."""
    return loan_exposure(spark, data_dir, Tables(spark, data_dir)["loan_book"], as_of)
