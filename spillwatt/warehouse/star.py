"""Star schema: dimensions, facts and marts defined as lazy DataFrames over the input tables."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.operators import (
    companies,
    credit,
    facts,
    finance,
    market,
    mart,
    performance,
    plants,
)
from spillwatt.operators.joins import union_by_name
from spillwatt.operators.samples import (
    read_curtailment_samples,
    build_restriction_facts,
    strictly_timed,
)
from spillwatt.session import materialize, run_concurrently
from spillwatt.sources.tables import Tables
from spillwatt.warehouse.layout import MART_TABLE, Warehouse

# Tables in a full build, each mapped to the column summed to reconcile it with its source.
CONTROL_COLUMNS = {
    "dim_plant": "capacity_mw",
    "dim_company": None,
    "bridge_plant_owner": "ownership_pct",
    "fact_curtailment_hh": "curtailed_mwh",
    "fact_generation_h": "val_geracao",
    "fact_availability_h": "val_dispoperacional",
    **dict.fromkeys(facts.SERIES_TABLES.values(), "reading"),
    "fact_financials": "debt",
    "fact_material_facts": "flagged_facts",
    MART_TABLE: "lost_revenue",
    "mart_company_monthly": "lost_revenue",
    "mart_company_credit": "bond_debt",
}
# Marts read by the saved lender analyses, in addition to the owner bridge table.
LENDER_MARTS = ("mart_plant_losses", "mart_debt_schedule", "mart_covenant_basis")


def publish(
    warehouse: Warehouse, table_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite tables concurrently, register each as a temp view, and return the stored data."""
    writes = [
        partial(warehouse.table(name).overwrite, df) for name, df in table_dfs.items()
    ]
    published_dfs = dict(zip(table_dfs, run_concurrently(warehouse.spark, writes)))
    for name, df in published_dfs.items():
        df.createOrReplaceTempView(name)
    return published_dfs


def compute_control_totals(published_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``row_count`` and ``control_total`` for each published table in a build."""
    return union_by_name(
        published_dfs[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr(f"double(sum({column or 'NULL'})) AS control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


class StarSchema:
    """Builds the table DataFrames as of a given date. All marts share one scan of the samples."""

    def __init__(
        self,
        tables: Tables,
        as_of: date,
        covenants: credit.Covenants = credit.Covenants(),
    ):
        self._tables = tables
        self._as_of = as_of
        self._covenants = covenants
        self._plants = plants.get_current_plants(tables["plant_registry"])
        self._stakes = companies.get_current_stakes(tables["plant_owners"])
        self._days = market.aggregate_revenue_totals(
            strictly_timed(read_curtailment_samples(tables)),
            tables["subsystem_series"],
            F.to_date("sample_time"),
            "cod_razaorestricao",
            "id_subsistema",
            "nom_subsistema",
            "nom_estado",
        )
        matches_df = plants.match_to_registry(self._days, self._plants).drop(
            "uf", "plain", "method"
        )
        monthly_df = market.aggregate_plant_monthly_revenue(
            self._days, *mart.attribute_agg_exprs()
        )
        self._matches, self._months = run_concurrently(
            tables.spark, [partial(materialize, df) for df in (matches_df, monthly_df)]
        )

    def plans(self, table_names: Iterable[str]) -> dict[str, DataFrame]:
        """Return a DataFrame for each requested table. Only those tables' inputs need to exist."""
        tables, as_of = self._tables, self._as_of
        owners_df, offers_df, filings_df = (
            tables[name]
            for name in ("plant_owners", "debenture_offers", "company_filings")
        )
        companies_df = companies.build_company_dimension(owners_df, filings_df)
        company_monthly_df = companies.aggregate_company_monthly(
            self._months, self._matches, self._stakes
        )
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_plant": lambda: self._plants,
            "dim_company": lambda: companies_df,
            "bridge_plant_owner": lambda: companies.build_owner_bridge(owners_df),
            "fact_curtailment_hh": lambda: build_restriction_facts(
                read_curtailment_samples(tables)
            ),
            "fact_generation_h": lambda: facts.build_hourly_facts(
                tables["generation_hourly"]
            ),
            "fact_availability_h": lambda: facts.build_hourly_facts(
                tables["availability_hourly"]
            ),
            "fact_financials": lambda: finance.compute_financial_ratios(filings_df),
            "fact_material_facts": lambda: finance.flag_material_facts(filings_df),
            MART_TABLE: self._wide_mart,
            "mart_plant_revenue": lambda: self._months.join(
                self._matches, ["id_ons", "source"]
            ),
            "mart_plant_losses": lambda: credit.aggregate_plant_losses(
                self._days, self._matches
            ),
            "mart_company_monthly": lambda: company_monthly_df,
            "mart_debt_schedule": lambda: finance.build_debt_schedule(offers_df, as_of),
            "mart_company_credit": partial(
                credit.company_credit,
                companies_df,
                company_monthly_df,
                offers_df,
                filings_df,
                as_of,
            ),
            "mart_covenant_basis": lambda: credit.build_covenant_baseline(
                finance.compute_financial_ratios(filings_df),
                company_monthly_df,
                as_of,
                self._covenants,
            ),
        }
        series_dfs = facts.build_series_facts(tables["subsystem_series"])
        return {
            name: series_dfs[name] if name in series_dfs else builders[name]()
            for name in table_names
        }

    def _wide_mart(self) -> DataFrame:
        metered_days_df = performance.metered_days(self._tables["generation_hourly"])
        availability_df = self._tables["availability_hourly"]
        mart_df = performance.build_extended_mart(
            self._months, self._matches, self._plants, metered_days_df, availability_df
        )
        sorted_df = mart_df.orderBy(F.desc("curtailed_mwh"), *mart.KEYS)
        return sorted_df.select(
            *mart.COLUMNS, "registry_ceg", *performance.EXTENDED_MEASURES
        )
