"""Companies' bonds, financial statements and disclosures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import safe_divide
from spillwatt.functions.parsing import parse_company_id
from spillwatt.functions.periods import month_label
from spillwatt.operators.companies import normalize_company_key
from spillwatt.operators.joins import get_latest_per_key

# Phrases in a material fact that signal a credit event.
CREDIT_EVENT_KEYWORDS = {
    "waiver": "waiver",
    "acceleration": "vencimento antecipado",
    "defaulted": "inadimpl",
}


def with_bond_id(offers: DataFrame) -> DataFrame:
    """Add a ``bond_id`` derived from the ISIN, falling back to the offer id if it is missing."""
    return offers.selectExpr(
        "*",
        "if(isin <> '', concat('isin ', isin), concat('offer ', offer_id)) AS bond_id",
    )


def build_bond_dimension(offers: DataFrame, as_of: date) -> DataFrame:
    """Build one row per bond with its latest terms, offer count and ``status`` on ``as_of``."""
    offer_count = F.expr("count(*) AS offers")
    bonds = get_latest_per_key(
        with_bond_id(offers), ["bond_id"], ["offer_id"], offer_count
    )
    # A null issue or maturity date does not prevent a bond from being outstanding.
    status_sql = f"""CASE WHEN issue_date > DATE'{as_of}' THEN 'planned'
                      WHEN maturity <= DATE'{as_of}' THEN 'matured' ELSE 'outstanding' END"""
    return bonds.drop("bond_id").withColumns(
        {"cnpj": parse_company_id(), "status": F.expr(status_sql)}
    )


def get_outstanding_bonds(offers: DataFrame, as_of: date) -> DataFrame:
    """Return the bonds that have a known issuer and are outstanding on ``as_of``."""
    return build_bond_dimension(offers, as_of).where(
        "cnpj IS NOT NULL AND status = 'outstanding'"
    )


def build_debt_schedule(offers: DataFrame, as_of: date) -> DataFrame:
    """Sum outstanding principal by issuer and maturity year, accumulating a null year last."""
    by_maturity_year = get_outstanding_bonds(offers, as_of).groupBy(
        "cnpj", F.year("maturity").alias("maturity_year")
    )
    totals = by_maturity_year.agg(
        F.expr("count(*) AS bonds"),
        F.expr("zeroifnull(sum(volume)) AS volume_due"),
        F.expr(
            "zeroifnull(sum(volume) FILTER (WHERE lei12431_flag)) AS favoured_volume"
        ),
        F.expr(
            "zeroifnull(sum(volume) FILTER (WHERE size(guarantees) > 0)) AS secured_volume"
        ),
    )
    running_total_sql = (
        "sum(volume_due) OVER (PARTITION BY cnpj ORDER BY maturity_year NULLS LAST)"
    )
    return totals.selectExpr(
        "*", f"CAST({running_total_sql} AS DECIMAL(28,2)) AS cumulative_due"
    )


def get_borrowers(offers: DataFrame, as_of: date) -> DataFrame:
    """Return ``bond_debt`` and ``next_maturity_year`` for each issuer with outstanding bonds."""
    by_issuer = get_outstanding_bonds(offers, as_of).groupBy("cnpj")
    return by_issuer.agg(
        F.expr("zeroifnull(sum(volume)) AS bond_debt"),
        F.expr("min(year(maturity)) AS next_maturity_year"),
    )


def filter_filings_as_of(filings: DataFrame, as_of: date) -> DataFrame:
    """Keep the filings submitted on or before ``as_of``."""
    return filings.where(f"to_date(filed_at) <= DATE'{as_of}'")


def pivot_statements(filings: DataFrame) -> DataFrame:
    """Return every filed version of each quarterly statement, with its figures as columns."""
    statements = normalize_company_key(
        filings.where("doc_type IN ('ITR', 'DFP') AND period_end IS NOT NULL")
    )
    return statements.selectExpr(
        "cnpj",
        "last_day(add_months(trunc(period_end, 'quarter'), 2)) AS quarter_end",
        "filed_at",
        "filing_id",
        "figures.*",
    )


def compute_financial_ratios(filings: DataFrame) -> DataFrame:
    """Compute leverage and interest coverage per company and quarter from the latest statements.

    A trailing-twelve-month (TTM) figure requires all four calendar quarters. Missing values are
    never filled from superseded versions.
    """
    statements = pivot_statements(filings)
    window = """OVER (PARTITION BY cnpj ORDER BY year(quarter_end) * 4 + quarter(quarter_end)
                    RANGE 3 PRECEDING)"""
    latest_df = get_latest_per_key(
        statements, ["cnpj", "quarter_end"], ["filed_at", "filing_id"]
    )
    ttm_df = latest_df.selectExpr(
        "cnpj",
        "quarter_end",
        "filing_id",
        "debt",
        *(
            f"if(count({metric}) {window} = 4, sum({metric}) {window}, NULL) AS {metric}_12m"
            for metric in ("revenue", "ebitda", "interest")
        ),
    )
    return with_ratios(ttm_df)


def with_ratios(ttm_df: DataFrame) -> DataFrame:
    """Add ``leverage`` and ``coverage``, computed from each quarter's debt and TTM figures."""
    ebitda = F.expr("double(ebitda_12m)")
    return ttm_df.withColumns(
        {
            "leverage": safe_divide(F.expr("double(debt)"), ebitda),
            "coverage": safe_divide(ebitda, F.expr("double(interest_12m)")),
        }
    )


def flag_material_facts(filings: DataFrame) -> DataFrame:
    """Count material facts per company and month, and flag the credit events they mention."""
    facts = normalize_company_key(filings.where("doc_type = 'IPE'"))
    subject = F.ifnull("subject", F.lit(""))
    event_flags = {
        event: subject.rlike("(?i)" + phrase.replace(" ", r"\s+"))
        for event, phrase in CREDIT_EVENT_KEYWORDS.items()
    }
    by_month = facts.withColumns(event_flags).groupBy(
        "cnpj", month_label("filed_at").alias("month")
    )
    return by_month.agg(
        F.expr("count(*) AS facts"),
        F.expr(f"count_if({' OR '.join(event_flags)}) AS flagged_facts"),
        *(F.bool_or(event).alias(event) for event in event_flags),
    )
