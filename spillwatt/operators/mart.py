"""The plant-month mart: curtailed energy, generation and curtailment rate.

Samples are pre-aggregated to unrounded totals before any shuffle or join. These partial aggregates
can be merged, and are rounded only once, when the final mart rows are built.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import curtailment_rate, generation_mw
from spillwatt.functions.numeric import exact_sum, round_half_up
from spillwatt.operators.joins import join_null_safe, union_by_name
from spillwatt.operators.samples import (
    StagingSource,
    read_curtailment_sources,
    filter_identified,
    aggregate_by_month,
    strictly_timed,
    with_energy,
)
from spillwatt.sources.datasets import GENERATION

KEYS = ["id_ons", "source", "month"]
MEASURES = ["curtailed_mwh", "gen_observed_mwh", "generation_mwh", "curtailment_rate"]

# Maps each mart attribute column to its source column in the samples.
ATTRIBUTE_COLUMNS = {
    "ceg": "ceg",
    "plant_name": "nom_usina",
    "subsystem": "id_subsistema",
    "subsystem_name": "nom_subsistema",
    "uf": "id_estado",
    "uf_name": "nom_estado",
}

COLUMNS = [
    "id_ons",
    "ceg",
    "plant_name",
    "source",
    "subsystem",
    "subsystem_name",
    "uf",
    "uf_name",
    "month",
    *MEASURES,
]


def energy_agg_exprs() -> list[Column]:
    """Return expressions that sum curtailed and observed energy, keeping the column names."""
    return [
        exact_sum(name).alias(name) for name in ("curtailed_mwh", "gen_observed_mwh")
    ]


def _aggregate_monthly_energy(
    samples: DataFrame,
    attributes: Collection[str],
    extra_keys: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    df = with_energy(strictly_timed(samples))
    df = df.withColumnsRenamed({ATTRIBUTE_COLUMNS[name]: name for name in attributes})
    # Aggregating string columns forces a sort aggregate. Grouping by the attributes instead lets
    # the samples use a hash aggregate, so only its small output is sorted later.
    return aggregate_by_month(
        df,
        ["id_ons", "source", *extra_keys, *attributes],
        *energy_agg_exprs(),
        *extra_aggs,
    )


def attribute_agg_exprs(
    column_mapping: Mapping[str, str] = ATTRIBUTE_COLUMNS,
) -> list[Column]:
    """Return aggregate expressions that pick one value per attribute from its source column.

    Conflicts resolve to the minimum value, which makes the result deterministic. The plant code
    uses the maximum, so that a real code takes precedence over the ``-`` placeholder.
    """
    return [
        (F.max if name == "ceg" else F.min)(source_col).alias(name)
        for name, source_col in column_mapping.items()
    ]


def _merge_partial_aggregates(
    partial_totals: DataFrame, attributes: Collection[str]
) -> DataFrame:
    """Merge partial totals into one row per plant, source and month."""
    attribute_aggs = attribute_agg_exprs({name: name for name in attributes})
    return partial_totals.groupBy(*KEYS).agg(*attribute_aggs, *energy_agg_exprs())


def aggregate_curtailment(
    samples: DataFrame, attributes: Collection[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return unrounded energy totals per plant, source and month, with the given attributes."""
    partial_totals = _aggregate_monthly_energy(filter_identified(samples), attributes)
    return (
        _merge_partial_aggregates(partial_totals, attributes)
        if attributes
        else partial_totals
    )


def aggregate_generation(
    generation: DataFrame, extra_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Sum metered generation per plant ID, month and ``extra_keys``, unrounded and unfiltered."""
    total = exact_sum(generation_mw() * GENERATION.sample_hours).alias("generation_mwh")
    return aggregate_by_month(
        strictly_timed(generation), ["id_ons", *extra_keys], total, *extra_aggs
    )


def build_generation_monthly(generation: DataFrame) -> DataFrame:
    """Return metered generation per plant ID and month, rounded for publication."""
    return aggregate_generation(generation).withColumn(
        "generation_mwh", round_half_up("generation_mwh", 3)
    )


def attach_generation(
    totals: DataFrame, generation_totals: DataFrame | None
) -> DataFrame:
    """Add ``generation_mwh`` from generation totals; null if unmatched or the dataset is missing.

    The generation dataset is not split by source, so both rows of a hybrid site show the site's
    total output. Never sum this column across sources.
    """
    if generation_totals is None:
        return totals.withColumn("generation_mwh", F.lit(None).cast("double"))
    joined = join_null_safe(totals, generation_totals, ["id_ons", "month"], "left")
    monthly_mwh = F.expr("if(month IS NULL, NULL, generation_mwh)")
    return joined.withColumn("generation_mwh", round_half_up(monthly_mwh, 3))


def finalize_measures(totals: DataFrame) -> DataFrame:
    """Compute the curtailment rate from unrounded energy totals, then round all three measures."""
    return totals.withColumns(
        {
            "curtailment_rate": round_half_up(curtailment_rate(), 4),
            "curtailed_mwh": round_half_up("curtailed_mwh", 3),
            "gen_observed_mwh": round_half_up("gen_observed_mwh", 3),
        }
    )


def build_plant_monthly(samples: DataFrame, *attributes: str) -> DataFrame:
    """Build the mart without metered generation, reading only the requested attributes."""
    return finalize_measures(aggregate_curtailment(samples, attributes))


def _assemble_mart(totals: DataFrame, generation_totals: DataFrame | None) -> DataFrame:
    """Build full mart rows from curtailment and generation totals."""
    return attach_generation(finalize_measures(totals), generation_totals).selectExpr(
        *COLUMNS
    )


def build_mart(staging: StagingSource) -> DataFrame:
    """Build the full mart from all staged data."""
    # A union breaks whole-stage codegen and copies every row, so aggregate these wide rows first.
    partial_totals = [
        _aggregate_monthly_energy(filter_identified(df), ATTRIBUTE_COLUMNS)
        for df in read_curtailment_sources(staging)
    ]
    totals = _merge_partial_aggregates(union_by_name(partial_totals), ATTRIBUTE_COLUMNS)
    generation = staging.staged(GENERATION)
    return _assemble_mart(
        totals, None if generation is None else aggregate_generation(generation)
    )


def aggregate_period_totals(
    sources: Sequence[DataFrame], generation: DataFrame
) -> DataFrame:
    """Compute the totals per ``file_period`` that the mart and its report need, in one scan.

    Curtailment totals keep their restriction reason and include samples without a plant ID.
    Generation totals are the rows with a null ``source``.
    """
    # Samples without a plant ID only count towards the per-reason totals, which need no timestamp.
    raw_timestamp = F.expr("if(id_ons <> '', din_instante, NULL)")
    extra_keys = ["file_period", "cod_razaorestricao"]
    sample_count = F.expr("count(*) AS samples")
    partial_totals = [
        _aggregate_monthly_energy(
            df.withColumn("din_instante", raw_timestamp),
            ATTRIBUTE_COLUMNS,
            extra_keys,
            sample_count,
        )
        for df in sources
    ]
    return union_by_name(
        [
            *partial_totals,
            aggregate_generation(
                filter_identified(generation), ["file_period"], sample_count
            ),
        ]
    )


def build_from_period_totals(totals: DataFrame) -> DataFrame:
    """Build the full mart from :func:`aggregate_period_totals` output without reading samples."""
    grouped_generation = totals.where("source IS NULL").groupBy("id_ons", "month")
    return _assemble_mart(
        _merge_partial_aggregates(
            filter_identified(totals).where("source IS NOT NULL"), ATTRIBUTE_COLUMNS
        ),
        grouped_generation.agg(exact_sum("generation_mwh").alias("generation_mwh")),
    )


def classify_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return ``current``'s keys, code and measures, labeled inserted, updated or unchanged."""
    values_sql = f"struct(ceg, {', '.join(MEASURES)})"
    previous_values = previous.selectExpr(*KEYS, f"{values_sql} AS earlier")
    return join_null_safe(current, previous_values, KEYS, "left").selectExpr(
        *KEYS,
        "ceg",
        *MEASURES,
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier <=> {values_sql} THEN 'unchanged'
                 ELSE 'updated' END AS change""",
    )
