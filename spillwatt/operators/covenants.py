"""Point-in-time history of each company's covenant status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.operators import finance
from spillwatt.operators.credit import Covenants
from spillwatt.operators.joins import get_latest_per_key, join_lookup
from spillwatt.session import materialize

_QUARTER_KEYS = ["cnpj", "quarter_end"]
_QUARTER_LAGS = range(4)


def _compute_ttm_history(versions: DataFrame) -> DataFrame:
    """Compute each quarter's TTM figures (``year``) whenever one of its four statements changes."""
    ttm_end_sql = "last_day(add_months(quarter_end, 3 * lag))"
    figures = F.struct("debt", "ebitda", "interest")
    changes = (
        versions.withColumn("lag", F.explode(F.lit(list(_QUARTER_LAGS))))
        .groupBy("cnpj", F.expr(f"{ttm_end_sql} AS quarter_end"), "filed_at")
        .agg(
            *(
                F.max(F.when(F.col("lag") == n, figures)).alias(f"q{n}")
                for n in _QUARTER_LAGS
            )
        )
    )
    window = Window.partitionBy(*_QUARTER_KEYS).orderBy("filed_at")
    forward_filled = changes.withColumns(
        {f"q{n}": F.last(f"q{n}", True).over(window) for n in _QUARTER_LAGS}
    )
    metrics = ("ebitda", "interest")
    ebitda, interest = (
        " + ".join(f"q{n}.{metric}" for n in _QUARTER_LAGS) for metric in metrics
    )
    return forward_filled.selectExpr(
        *_QUARTER_KEYS,
        "filed_at",
        f"struct(quarter_end, q0.debt, {ebitda} AS ebitda_12m, {interest} AS interest_12m) AS year",
    )


def build_covenant_alerts(
    filings: DataFrame, covenants: Covenants = Covenants()
) -> DataFrame:
    """Return each company's status transitions between ``unknown``, ``ok`` and ``breach``.

    The status comes from the latest quarter with complete trailing-twelve-month (TTM) figures as of
    each filing time. A restatement can therefore start or end a breach, but never alters an earlier
    alert. Filing times are joined to the company's quarters rather than to its other filings, so
    the join fan-out is bounded by the number of calendar quarters.
    """
    statements = finance.pivot_statements(filings).drop("revenue")
    versions = materialize(
        get_latest_per_key(statements, [*_QUARTER_KEYS, "filed_at"], ["filing_id"])
    )
    ttm_history = materialize(_compute_ttm_history(versions))
    is_complete = "year.debt + year.ebitda_12m + year.interest_12m IS NOT NULL"
    filing_times = versions.select("cnpj", "filed_at").distinct()
    window = Window.partitionBy(*_QUARTER_KEYS).orderBy("filed_at")
    latest_ttm = (
        join_lookup(
            filing_times,
            ttm_history.where(is_complete).select(*_QUARTER_KEYS).distinct(),
            ["cnpj"],
            "left",
        )
        .join(ttm_history, [*_QUARTER_KEYS, "filed_at"], "left")
        .withColumn("year", F.last("year", True).over(window))
        .groupBy("cnpj", "filed_at")
        .agg(F.expr(f"max(year) FILTER (WHERE {is_complete}) AS year"))
        .selectExpr("cnpj", "filed_at AS alert_at", "year.*")
    )
    status_sql = f"""CASE WHEN quarter_end IS NULL THEN 'unknown'
                      WHEN debt > {covenants.max_leverage}BD * ebitda_12m
                        OR ebitda_12m < {covenants.min_coverage}BD * interest_12m THEN 'breach'
                      ELSE 'ok' END"""
    previous_status_sql = (
        "lag(status, 1, 'unknown') OVER (PARTITION BY cnpj ORDER BY alert_at)"
    )
    return (
        finance.with_ratios(latest_ttm.withColumn("status", F.expr(status_sql)))
        .selectExpr(
            "cnpj",
            "alert_at",
            f"{previous_status_sql} AS previous_status",
            "status",
            "quarter_end",
            "leverage",
            "coverage",
        )
        .where("status <> previous_status")
    )
