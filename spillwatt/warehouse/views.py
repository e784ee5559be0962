"""Ad-hoc and saved SQL queries over the warehouse."""

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from spillwatt.operators.samples import StagingSource
from spillwatt.sources.datasets import REGISTERED_DATASETS
from spillwatt.sources.frames import create_small_dataframe, select_string_columns
from spillwatt.warehouse.layout import Warehouse

_ANALYSES_DIR = resources.files("spillwatt") / "analyses"
_USES_PATTERN = re.compile(r"\A-- uses: (.+)")


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register each published mart, fact and dimension as a temp view and return the view names."""
    names = warehouse.table_names()
    for name in names:
        warehouse.table(name).read().createOrReplaceTempView(name)
    return names


def register_staging(spark: SparkSession, staging: StagingSource) -> None:
    """Register each dataset as a ``staged_<table>`` temp view. Unstaged datasets get empty views."""
    for dataset in REGISTERED_DATASETS:
        if (df := staging.staged(dataset)) is None:
            empty_df = create_small_dataframe(spark, [], "file_period string")
            df = select_string_columns(
                empty_df, [*dataset.required_columns, "file_period"]
            )
        df.createOrReplaceTempView(f"staged_{dataset.table}")


def _prepend_ctes(sql: str, ctes: Mapping[str, str]) -> str:
    cte_sql = ", ".join(f"{name} AS (\n{query}\n)" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)"


def load_saved_analyses() -> dict[str, str]:
    """Load the bundled analyses as self-contained Spark SQL queries, keyed by name.

    A file can declare dependencies on its first line with ``-- uses: a, b``. These are prepended
    as CTEs.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in _ANALYSES_DIR.iterdir()
        if file.name.endswith(".sql")
    }
    return queries | {
        name: _prepend_ctes(
            query, {dep: queries[dep] for dep in uses_match[1].split(", ")}
        )
        for name, query in queries.items()
        if (uses_match := _USES_PATTERN.match(query))
    }


def run_isolated_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Run SQL against the given DataFrames, ignoring same-named views registered by other jobs."""
    return spark.sql(
        _prepend_ctes(sql, {name: f"TABLE {{{name}}}" for name in tables}), **tables
    )
