"""Jobs that publish all or part of the star schema and query the published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators import cards, facts
from spillwatt.operators.credit import Covenants
from spillwatt.operators.joins import union_by_name
from spillwatt.plans.credit.jobs import AS_OF
from spillwatt.sources.tables import Tables
from spillwatt.warehouse import star, views
from spillwatt.warehouse.layout import Warehouse

# Must match the parameter order of cards.build_company_cards.
_CARD_TABLES = (
    "mart_company_credit",
    "mart_company_monthly",
    "mart_plant_revenue",
    "bridge_plant_owner",
    "dim_plant",
    "mart_debt_schedule",
)


def series_facts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the cleaned price, load, hydrology and interchange series and return their union."""
    plans = facts.build_series_facts(Tables(spark, data_dir)["subsystem_series"])
    published_tables = star.publish(Warehouse(spark, warehouse), plans)
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in published_tables.items()
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish all dimensions, facts and marts, and return their row counts and control totals."""
    plans = star.StarSchema(Tables(spark, data_dir), as_of).plans(star.CONTROL_COLUMNS)
    return star.compute_control_totals(star.publish(Warehouse(spark, warehouse), plans))


def borrower_watchlist(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    covenants: Covenants = Covenants(),
) -> DataFrame:
    """Publish the lender marts and join the results of three saved analyses by borrower."""
    schema = star.StarSchema(Tables(spark, data_dir), AS_OF, covenants)
    plans = schema.plans([*star.LENDER_MARTS, "bridge_plant_owner"])
    published_tables = star.publish(Warehouse(spark, warehouse), plans)
    return views.run_isolated_sql(
        spark, published_tables, views.load_saved_analyses()["borrower_watchlist"]
    )


def company_cards_json(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export and return a JSON credit summary card per company from the published marts."""
    store = Warehouse(spark, warehouse)
    schema = star.StarSchema(Tables(spark, data_dir), as_of)
    published_tables = star.publish(store, schema.plans(_CARD_TABLES))
    return store.export(
        "company_cards", cards.build_company_cards(*published_tables.values(), as_of)
    )
