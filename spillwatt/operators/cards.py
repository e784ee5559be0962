"""Nested credit summary cards for the dashboard drill-down, one per company."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.numeric import to_gwh, to_percent
from spillwatt.operators.credit import in_trailing_year
from spillwatt.operators.joins import join_lookup

_SUMMARY_COLUMNS = (
    "cnpj",
    "razao_social",
    "bond_debt",
    "leverage",
    "coverage",
    "flagged_facts_12m",
)


def _collect_sorted_list(
    df: DataFrame, name: str, sort_key: str, *fields: Column | str
) -> DataFrame:
    """Collect each company's rows into an array sorted by ``sort_key`` ascending, nulls last."""
    entry = F.struct(F.isnull(sort_key), F.struct(sort_key, *fields).alias("shown"))
    return df.groupBy("cnpj").agg(
        F.sort_array(F.collect_list(entry))["shown"].alias(name)
    )


def build_company_cards(
    credit: DataFrame,
    company_months: DataFrame,
    plant_months: DataFrame,
    stakes: DataFrame,
    plants: DataFrame,
    schedule: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build each company's card with its credit metrics, curtailment and debt maturities.

    Curtailment covers the trailing year, by month and by plant. The inputs are the credit, company
    and plant marts, the owner bridge, the plant dimension and the debt schedule. Arrays without
    entries are empty rather than null, and arrays are never truncated.
    """
    plant_curtailment = (
        plant_months.where(in_trailing_year(as_of))
        .groupBy(F.col("registry_ceg").alias("ceg"))
        .agg(F.sum("curtailed_mwh").alias("mwh"))
    )
    holdings = join_lookup(stakes, plant_curtailment, ["ceg"], "left").join(
        plants, "ceg", "left"
    )
    allocated_gwh = to_gwh(
        F.expr("zeroifnull(mwh) * double(ownership_pct) / 100")
    ).alias("curtailed_gwh")
    ownership_pct = F.col("ownership_pct").cast("double").alias("ownership_pct")
    array_dfs = [
        _collect_sorted_list(
            company_months.where(in_trailing_year(as_of)),
            "monthly",
            "month",
            to_gwh("curtailed_mwh").alias("curtailed_gwh"),
            to_percent("curtailment_rate").alias("rate_pct"),
        ),
        _collect_sorted_list(
            holdings, "plants", "ceg", "plant_name", ownership_pct, allocated_gwh
        ),
        _collect_sorted_list(
            schedule,
            "maturities",
            "maturity_year",
            F.expr("double(volume_due) volume_due"),
        ),
    ]
    cards = credit.select(*_SUMMARY_COLUMNS)
    for array_df in array_dfs:
        name = array_df.columns[-1]
        cards = cards.join(array_df, "cnpj", "left").withColumn(
            name, F.ifnull(name, F.array())
        )
    return cards
