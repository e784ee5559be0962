"""Credit risk metrics that relate curtailment to each company's debt and earnings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import curtailment_rate
from spillwatt.functions.numeric import exact_sum, safe_divide, round_half_up
from spillwatt.functions.parsing import parse_company_id
from spillwatt.operators import finance
from spillwatt.operators.companies import COMPANY_MEASURES, allocate_by_ownership
from spillwatt.operators.joins import (
    get_latest_per_key,
    join_lookup,
    with_group_aggregates,
)
from spillwatt.operators.samples import (
    IDENTITY_COLUMNS,
    PLANT_KEYS,
    filter_identified,
    filter_restricted,
    with_energy,
)
from spillwatt.session import materialize
from spillwatt.sources.datasets import list_trailing_months


@dataclass(frozen=True)
class Covenants:
    """Covenant thresholds for a borrower's leverage and interest coverage."""

    max_leverage: Decimal = Decimal("3.5")
    min_coverage: Decimal = Decimal("1.2")


def in_trailing_year(as_of: date) -> Column:
    """Check whether ``month`` is in the twelve months ending with the month of ``as_of``."""
    return F.col("month").isin(list_trailing_months(f"{as_of:%Y-%m}", 12))


def sum_trailing_year(
    monthly_df: DataFrame, keys: Sequence[str], measures: Sequence[str], as_of: date
) -> DataFrame:
    """Sum ``measures`` per key over the twelve months to ``as_of``; null if none has data."""
    sums = [
        F.sum(F.when(in_trailing_year(as_of), F.col(name))).alias(name)
        for name in measures
    ]
    return monthly_df.groupBy(*keys).agg(*sums)


def company_credit(
    companies: DataFrame,
    company_months: DataFrame,
    offers: DataFrame,
    filings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build a credit snapshot per company at ``as_of``, ignoring later filings and restatements."""
    filings_as_of = finance.filter_filings_as_of(filings, as_of)
    ratios = finance.compute_financial_ratios(filings_as_of).select(
        "cnpj", "quarter_end", "leverage", "coverage"
    )
    events = sum_trailing_year(
        finance.flag_material_facts(filings_as_of), ["cnpj"], ["flagged_facts"], as_of
    )
    operating_totals = sum_trailing_year(
        company_months, ["cnpj"], COMPANY_MEASURES, as_of
    )
    return (
        companies.join(operating_totals, "cnpj", "left")
        .join(finance.get_borrowers(offers, as_of), "cnpj", "left")
        .join(get_latest_per_key(ratios, ["cnpj"], ["quarter_end"]), "cnpj", "left")
        .join(events, "cnpj", "left")
        .withColumn("curtailment_rate_12m", curtailment_rate())
        .selectExpr(
            "cnpj",
            "razao_social",
            "curtailed_mwh AS curtailed_mwh_12m",
            "curtailment_rate_12m",
            "lost_revenue AS lost_revenue_12m",
            "zeroifnull(bond_debt) AS bond_debt",
            "next_maturity_year",
            "quarter_end",
            "leverage",
            "coverage",
            "zeroifnull(flagged_facts) AS flagged_facts_12m",
        )
    )


def aggregate_curtailment_by_reason(samples: DataFrame) -> DataFrame:
    """Materialize curtailed energy by plant and reason, keeping the entity resolution columns."""
    df = with_energy(filter_identified(samples))
    keys = [*PLANT_KEYS, *IDENTITY_COLUMNS, "cod_razaorestricao"]
    return materialize(
        df.groupBy(*keys).agg(exact_sum("curtailed_mwh").alias("curtailed_mwh"))
    )


def aggregate_plant_losses(plant_days: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum daily curtailed energy and lost revenue by registered plant, day and reason.

    Unrestricted samples have a null ``reason`` and undated ones a null ``day``.
    """
    keys = [
        "registry_ceg AS ceg",
        "sample_time AS day",
        "nullif(cod_razaorestricao, '') AS reason",
    ]
    return (
        plant_days.join(matches.dropna(subset=["registry_ceg"]), PLANT_KEYS)
        .groupBy(*map(F.expr, keys))
        .agg(
            exact_sum("curtailed_mwh").alias("curtailed_mwh"),
            F.expr("sum(lost_revenue) AS lost_revenue"),
        )
    )


def summarize_borrower_curtailment(
    reason_totals: DataFrame,
    matches: DataFrame,
    stakes: DataFrame,
    borrowers: DataFrame,
) -> DataFrame:
    """Summarize each borrower's curtailed energy by plant, with the plant's main reason.

    ``reason_totals`` is the output of :func:`aggregate_curtailment_by_reason`.
    """
    energy_sum = exact_sum("curtailed_mwh").alias("curtailed_mwh")
    reasons = (
        filter_restricted(reason_totals)
        .join(matches.dropna(subset=["registry_ceg"]), PLANT_KEYS)
        .groupBy(F.expr("registry_ceg AS ceg"), F.expr("cod_razaorestricao AS reason"))
        .agg(energy_sum)
    )
    main_reason = F.min_by(
        "reason", F.struct(-round_half_up("curtailed_mwh", 4), "reason")
    ).alias("main_reason")
    borrower_stakes = join_lookup(stakes, borrowers, ["cnpj"], "left_semi")
    holdings = join_lookup(
        borrower_stakes, reasons.groupBy("ceg").agg(energy_sum, main_reason), ["ceg"]
    ).withColumn("curtailed_mwh", F.expr("curtailed_mwh * double(ownership_pct) / 100"))
    borrower_total = F.expr("sum(curtailed_mwh) AS total")
    return with_group_aggregates(
        materialize(holdings), ["cnpj"], borrower_total
    ).select(
        "cnpj",
        "ceg",
        "ownership_pct",
        "curtailed_mwh",
        safe_divide("curtailed_mwh", "total").alias("borrower_share"),
        "main_reason",
    )


def compute_revenue_at_risk(
    plant_days: DataFrame, matches: DataFrame, stakes: DataFrame
) -> DataFrame:
    """Compute each company's total lost revenue and its mean, p95 and maximum daily loss."""
    dated_df = plant_days.withColumnRenamed("sample_time", "day").where(
        "day IS NOT NULL"
    )
    daily_losses = (
        allocate_by_ownership(dated_df, matches, stakes, ["day"], ["lost_revenue"])
        .groupBy("cnpj", "day")
        .agg(F.expr("sum(lost_revenue) AS loss"))
    )
    # Each window partition has one row per calendar day, however many plants the company owns.
    ranked = daily_losses.selectExpr(
        "*",
        """100 * row_number() OVER (PARTITION BY cnpj ORDER BY loss)
           >= 95 * count(*) OVER (PARTITION BY cnpj) AS in_tail""",
    )
    return ranked.groupBy("cnpj").agg(
        F.expr("count(*) AS days"),
        F.expr("sum(loss) AS total_loss"),
        F.expr("avg(loss) AS mean_daily_loss"),
        F.expr("min(loss) FILTER (WHERE in_tail) AS daily_loss_p95"),
        F.expr("max(loss) AS worst_daily_loss"),
    )


def build_covenant_baseline(
    ratios: DataFrame,
    company_months: DataFrame,
    as_of: date,
    covenants: Covenants = Covenants(),
) -> DataFrame:
    """Return each company's latest complete TTM EBITDA, required EBITDA and lost revenue."""
    complete_ttm = ratios.select(
        "cnpj", "quarter_end", "debt", "ebitda_12m", "interest_12m"
    ).dropna()
    losses = sum_trailing_year(company_months, ["cnpj"], ["lost_revenue"], as_of)
    # Use decimal arithmetic so that a borrower exactly at a threshold has exactly zero headroom.
    required_ebitda_sql = f"""greatest(double(CAST(debt AS DECIMAL(32,16)) / {covenants.max_leverage}BD),
                            double(interest_12m * {covenants.min_coverage}BD))"""
    return (
        get_latest_per_key(complete_ttm, ["cnpj"], ["quarter_end"])
        .join(losses, "cnpj", "left")
        .selectExpr(
            "cnpj",
            "quarter_end",
            "ebitda_12m",
            f"{required_ebitda_sql} AS required_ebitda",
            "zeroifnull(lost_revenue) AS lost_revenue_12m",
        )
    )


def compute_covenant_headroom(
    borrowers: DataFrame,
    baseline: DataFrame,
    extra_curtailment_pcts: Sequence[int] = (0, 50, 100),
) -> DataFrame:
    """Compute each borrower's EBITDA headroom under each percentage increase in curtailment."""
    return (
        baseline.join(borrowers, "cnpj", "left_semi")
        .withColumn(
            "extra_curtailment_pct", F.explode(F.lit(list(extra_curtailment_pcts)))
        )
        .selectExpr(
            "cnpj",
            "extra_curtailment_pct",
            "quarter_end",
            "required_ebitda",
            """double(ebitda_12m) - lost_revenue_12m * extra_curtailment_pct / 100
               AS stressed_ebitda""",
        )
        .selectExpr(
            "*",
            "stressed_ebitda - required_ebitda AS headroom",
            "stressed_ebitda < required_ebitda AS breach",
        )
    )


def compute_loan_exposure(
    loans: DataFrame,
    offers: DataFrame,
    plant_months: DataFrame,
    matches: DataFrame,
    stakes: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute the curtailment exposure of each position in a loan book.

    ``loans`` has ``position_id``, ``principal``, and a bond's ``isin`` (case and padding are
    ignored) or the borrower's ``cnpj``. For a matched bond the borrower is its issuer, and
    ``borrower_conflict`` flags positions that list a different one. Every position is returned,
    with its match status in ``mapping``. ``exposed_principal`` is the principal, floored at zero,
    times the share of potential revenue that the borrower's plants lost in the year to ``as_of``.
    """
    isin = F.expr("nullif(upper(trim(isin)), '')")
    bonds = finance.build_bond_dimension(
        offers.withColumn("isin", isin).dropna(subset=["isin"]), as_of
    )
    bonds = bonds.selectExpr("isin", "cnpj AS issuer", "status AS bond_status")
    loan_book = loans.select(
        "position_id",
        isin.alias("isin"),
        "principal",
        parse_company_id().alias("named"),
    )
    borrower_id = F.coalesce("issuer", "named")
    positions = join_lookup(loan_book, bonds, ["isin"], "left").withColumn(
        "cnpj", borrower_id
    )
    plant_ttm = sum_trailing_year(
        plant_months, PLANT_KEYS, COMPANY_MEASURES, as_of
    ).dropna()
    portfolios = (
        allocate_by_ownership(plant_ttm, matches, stakes, [], COMPANY_MEASURES)
        .groupBy("cnpj")
        .agg(
            F.expr("count(*) AS plants"),
            F.expr("min_by(ceg, struct(-round(lost_revenue, 2), ceg)) AS worst_ceg"),
            *(F.sum(name).alias(name) for name in COMPANY_MEASURES),
        )
        .withColumn("curtailment_rate_12m", curtailment_rate())
        .withColumn(
            "lost_revenue_share",
            safe_divide("lost_revenue", F.expr("revenue + lost_revenue")),
        )
    )
    return join_lookup(positions, portfolios, ["cnpj"], "left").selectExpr(
        "position_id",
        "cnpj",
        "principal",
        """CASE WHEN cnpj IS NULL THEN 'unknown_borrower' WHEN plants IS NULL THEN 'no_plants'
                ELSE 'mapped' END AS mapping""",
        "bond_status",
        "ifnull(issuer <> named, false) AS borrower_conflict",
        "zeroifnull(plants) AS plants",
        "worst_ceg",
        "curtailed_mwh AS curtailed_mwh_12m",
        "curtailment_rate_12m",
        "lost_revenue AS lost_revenue_12m",
        "lost_revenue_share",
        "double(if(principal < 0, 0, principal)) * lost_revenue_share AS exposed_principal",
    )
