"""The company dimension, the owner bridge and company-level rollups of plant measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import curtailment_rate
from spillwatt.functions.parsing import parse_company_id, parse_plant_code
from spillwatt.operators.joins import (
    get_latest_per_key,
    join_lookup,
    union_by_name,
    with_group_aggregates,
)
from spillwatt.operators.samples import PLANT_KEYS

COMPANY_MEASURES = ("curtailed_mwh", "gen_observed_mwh", "revenue", "lost_revenue")


def normalize_company_key(df: DataFrame) -> DataFrame:
    """Strip non-digits from ``cnpj`` and drop rows where no digits remain."""
    return df.withColumn("cnpj", parse_company_id()).where("cnpj IS NOT NULL")


def get_current_stakes(declarations: DataFrame) -> DataFrame:
    """Return the latest declared ``ownership_pct`` per company and plant, if it is positive."""
    valid_df = normalize_company_key(declarations.where(parse_plant_code().isNotNull()))
    latest_stakes = get_latest_per_key(
        valid_df.select("ceg", "cnpj", "stake_id", "ownership_pct"),
        ["ceg", "cnpj"],
        ["stake_id"],
    )
    return latest_stakes.where("ownership_pct > 0").drop("stake_id")


def build_owner_bridge(declarations: DataFrame) -> DataFrame:
    """Return current stakes with each plant's owner count and whether they sum to 100 percent."""
    stakes = with_group_aggregates(
        get_current_stakes(declarations),
        ["ceg"],
        F.expr("count(*) AS owners"),
        F.expr("sum(ownership_pct) AS plant_total_pct"),
    )
    return stakes.selectExpr(
        "*", "plant_total_pct BETWEEN 99.99 AND 100.01 AS complete"
    )


def build_company_dimension(declarations: DataFrame, filings: DataFrame) -> DataFrame:
    """Build one row per plant owner or filer, with the latest non-null value of each attribute.

    Filings take precedence over ownership records, whose null ``filed_at`` sorts first.
    """
    filers = filings.selectExpr(
        "cnpj",
        "filed_at",
        "filing_id AS id",
        "razao_social",
        "cvm_code",
        "sector",
        "true AS filed",
    )
    owners = declarations.selectExpr(
        "cnpj", "stake_id AS id", "razao_social", "false AS filed"
    )
    latest_value_sql = (
        "max_by({0}, struct(filed_at, id)) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    )
    company_records = normalize_company_key(union_by_name([filers, owners]))
    return company_records.groupBy("cnpj").agg(
        *(
            F.expr(latest_value_sql.format(name))
            for name in ("razao_social", "cvm_code", "sector")
        ),
        F.expr("bool_or(NOT filed) AS in_owners"),
        F.expr("bool_or(filed) AS in_filings"),
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], key: Column, valid_keys: DataFrame
) -> DataFrame:
    """Count each table's rows per ``key`` value missing from the single-column ``valid_keys``.

    Null keys never match and are reported as one group.
    """
    key_dfs = [
        df.select(F.lit(name).alias("table_name"), key.alias("orphan"))
        for name, df in tables.items()
    ]
    counts = union_by_name(key_dfs).groupBy("table_name", "orphan").count()
    orphans = counts.join(valid_keys.toDF("orphan"), "orphan", "left_anti")
    return orphans.selectExpr("table_name", "orphan", "count AS row_count")


def allocate_by_ownership(
    plant_facts: DataFrame,
    matches: DataFrame,
    stakes: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Allocate plant ``measures`` to owners, with one row per ``cnpj``, ``ceg`` and ``group_keys``.

    Stakes are not rescaled, and unmatched or ownerless plants are excluded. Plant ids are
    aggregated per registry code before joining to the owners, which avoids a many-to-many join.
    """
    codes = matches.where("registry_ceg IS NOT NULL").selectExpr(
        *PLANT_KEYS, "registry_ceg AS ceg"
    )
    plant_facts = plant_facts.select(*PLANT_KEYS, *group_keys, *measures)
    by_code = plant_facts.join(codes, PLANT_KEYS).groupBy("ceg", *group_keys)
    totals = by_code.agg(*(F.sum(name).alias(name) for name in measures))
    allocations = {
        name: F.expr(f"{name} * double(ownership_pct) / 100") for name in measures
    }
    return join_lookup(stakes, totals, ["ceg"]).withColumns(allocations)


def aggregate_company_monthly(
    plant_months: DataFrame, matches: DataFrame, stakes: DataFrame
) -> DataFrame:
    """Sum curtailment, output and revenue per company and month, weighted by current ownership."""
    allocations = allocate_by_ownership(
        plant_months, matches, stakes, ["month"], COMPANY_MEASURES
    )
    # Only undated rows have null revenue. Filtering on month would be pushed down to the samples.
    dated_allocations = allocations.where("revenue IS NOT NULL")
    totals = dated_allocations.groupBy("cnpj", "month").agg(
        F.expr("count(*) AS plants"),
        *(F.sum(name).alias(name) for name in COMPANY_MEASURES),
    )
    return totals.withColumn("curtailment_rate", curtailment_rate())
