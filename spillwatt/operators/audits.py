"""Data quality audits for the mart: late, missing, duplicate and revised data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillwatt.functions.energy import OPERATOR_COLUMNS, curtailed_mwh
from spillwatt.functions.numeric import exact_sum, safe_divide, round_half_up
from spillwatt.functions.parsing import is_non_empty, number, sample_time
from spillwatt.functions.periods import from_epoch_seconds
from spillwatt.operators.joins import union_by_name
from spillwatt.operators.mart import finalize_measures, energy_agg_exprs
from spillwatt.operators.samples import (
    PLANT_KEYS,
    filter_identified,
    aggregate_hourly_series,
    aggregate_by_month,
    filter_restricted,
    strictly_timed,
    timed,
    with_energy,
)

READING_COLUMNS = tuple(vars(OPERATOR_COLUMNS).values())

# Blocks of a plant complex share an id but report under their own names, so the key has both.
_SAMPLE_KEY = [*PLANT_KEYS, "nom_usina", "sample_time"]


def union_samples(curtailment: DataFrame, generation: DataFrame) -> DataFrame:
    """Union curtailment and generation samples on their common columns, tagged by source."""
    common_columns = ["file_period", "id_ons", "din_instante", "val_geracao"]
    metered = generation.withColumn("source", F.lit("generation"))
    return union_by_name(
        df.select("source", *common_columns) for df in (curtailment, metered)
    )


def samples_by_period_and_month(samples: DataFrame) -> DataFrame:
    """Count samples by source, file period and event month."""
    sample_count = F.expr("count(*) AS samples")
    counts = aggregate_by_month(
        strictly_timed(samples), ["source", "file_period"], sample_count
    )
    return counts.selectExpr("*", "month <=> file_period AS in_period")


def count_defects(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, missing ids, invalid timestamps and invalid or negative outputs per key."""
    return (
        samples.withColumns({"named": is_non_empty("id_ons"), "at": sample_time()})
        .withColumn("mw", number("val_geracao"))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(NOT named) AS missing_ids"),
            F.expr("count_if(at IS NULL) AS bad_times"),
            F.expr("count_if(mw IS NULL) AS bad_numbers"),
            F.expr("count_if(mw < 0) AS negative_values"),
        )
    )


def period_checks(
    samples: DataFrame, min_rows_pct: int = 90, max_bad_pct: int = 1
) -> DataFrame:
    """Run row count and defect rate checks on each staged period.

    A period must have at least ``min_rows_pct`` percent of its source's mean row count, and at most
    ``max_bad_pct`` percent each of missing ids, invalid timestamps and invalid numbers.
    """
    counts = count_defects(samples, ["source", "file_period"])
    return counts.selectExpr(
        "*",
        f"""100 * row_count * count(*) OVER (PARTITION BY source)
            >= {min_rows_pct} * sum(row_count) OVER (PARTITION BY source) AS floor_ok""",
        f"100 * greatest(missing_ids, bad_times, bad_numbers) <= {max_bad_pct} * row_count AS nulls_ok",
    )


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Find duplicate samples, with their number of distinct variants and the overcounted energy.

    Nearly all samples are unique, so partial aggregation before the shuffle would save nothing.
    Rows are shuffled once, by plant and day, which compresses well at any partition count. Only the
    duplicates are then aggregated, without another shuffle.
    """
    keys = ["sample_time", *PLANT_KEYS, "nom_usina", "day"]
    duplicates = (
        timed(filter_identified(samples))
        .select(*_SAMPLE_KEY, "sample_hours", *READING_COLUMNS)
        .withColumn("day", F.to_date("sample_time"))
        .repartition("id_ons", "nom_usina", "day")
        .withColumn("copies", F.count("*").over(Window.partitionBy(*keys)))
        .where("copies > 1")
    )
    variants = duplicates.groupBy(*keys, "sample_hours", *READING_COLUMNS).count()
    excess_mwh = exact_sum(F.expr("curtailed_mwh * count")) - F.max("curtailed_mwh")
    return (
        with_energy(variants)
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS copies"),
            F.expr("count(*) AS variants"),
            round_half_up(excess_mwh, 4).alias("excess_mwh"),
        )
        .select(*_SAMPLE_KEY, "copies", "variants", "excess_mwh")
    )


def deduplicated_monthly_energy(samples: DataFrame) -> DataFrame:
    """Compute plant-month energy from deduplicated samples, and how much the mart overstates it.

    The record from the latest file period is kept. Ties go to the lowest curtailed energy.
    """
    latest_sql = "max(struct(file_period, -curtailed_mwh, gen_observed_mwh, curtailed_mwh)) AS last"
    deduplicated = (
        with_energy(timed(filter_identified(samples)))
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.expr(latest_sql),
            F.expr("count(*) copies"),
            exact_sum("curtailed_mwh").alias("mwh"),
        )
        .select(
            *_SAMPLE_KEY, "copies", "mwh", "last.curtailed_mwh", "last.gen_observed_mwh"
        )
    )
    return finalize_measures(
        aggregate_by_month(
            deduplicated,
            ["id_ons", "source"],
            F.expr("sum(copies - 1) AS superseded_samples"),
            round_half_up(exact_sum(F.expr("mwh - curtailed_mwh")), 3).alias(
                "overstated_mwh"
            ),
            *energy_agg_exprs(),
        )
    )


def sample_gaps(samples: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Find gaps longer than ``step_minutes`` between a plant's consecutive samples.

    Samples are first aggregated to one row per plant and day with an array of distinct timestamps.
    The window then processes one row per calendar day, regardless of how many rows an id has.
    """
    hour_bitmask = F.expr("bit_or(hour_bit) AS hours")
    times_sql = """transform(filter(sequence(0, 23), hour -> getbit(hours, hour) = 1),
                         hour -> series + hour * 3600)"""
    daily_times = (
        aggregate_hourly_series(
            timed(filter_identified(samples)), PLANT_KEYS, hour_bitmask
        )
        .groupBy(*PLANT_KEYS, F.to_date("sample_time").alias("day"))
        .agg(F.expr(f"sort_array(flatten(collect_list({times_sql}))) AS times"))
    )
    previous_time_sql = (
        "lag(element_at(times, -1)) OVER (PARTITION BY source, id_ons ORDER BY day)"
    )
    return (
        daily_times.selectExpr(*PLANT_KEYS, "times", f"{previous_time_sql} AS carried")
        .selectExpr("*", "posexplode(times) AS (n, later)")
        .selectExpr("*", "if(n = 0, carried, get(times, n - 1)) AS earlier")
        .selectExpr(
            "*", f"(later - earlier - 1) div {step_minutes * 60} AS missing_samples"
        )
        .where("missing_samples > 0")
        .select(
            *PLANT_KEYS,
            from_epoch_seconds("earlier").alias("last_seen"),
            from_epoch_seconds("later").alias("next_seen"),
            "missing_samples",
        )
    )


def reconcile_generation(
    mart: DataFrame, metered: DataFrame, tolerance_pct: int = 5
) -> DataFrame:
    """Compare each plant-month's output in the curtailment files with its metered generation."""
    combined = union_by_name(
        [mart.select("id_ons", "month", "gen_observed_mwh"), filter_identified(metered)]
    )
    totals = combined.groupBy("id_ons", "month").agg(
        round_half_up(exact_sum("gen_observed_mwh"), 3).alias("observed_mwh"),
        F.expr("max(generation_mwh) AS generation_mwh"),
        # Filtering directly on month would be pushed down and parse every timestamp again.
        F.expr("count(month) > 0 AS dated"),
    )
    gap = round_half_up(F.expr("generation_mwh - observed_mwh"), 3)
    # Compare in whole kWh to avoid floating-point error.
    status_sql = f"""CASE WHEN generation_mwh IS NULL THEN 'curtailment_only'
                      WHEN observed_mwh IS NULL THEN 'generation_only'
                      WHEN 100 * abs(rint(gap_mwh * 1000))
                           <= {tolerance_pct} * abs(rint(observed_mwh * 1000)) THEN 'agree'
                      ELSE 'differ' END AS status"""
    return (
        totals.where("dated")
        .drop("dated")
        .withColumn("gap_mwh", gap)
        .selectExpr("*", status_sql)
    )


def summarize_unattributed_curtailment(samples: DataFrame) -> DataFrame:
    """Summarize curtailed energy that the mart omits due to missing ids, by source and month."""
    restricted = with_energy(strictly_timed(filter_restricted(samples))).withColumn(
        "named", is_non_empty("id_ons")
    )
    totals = aggregate_by_month(
        restricted,
        ["source"],
        F.expr("count(*) AS restricted_samples"),
        F.expr("count_if(NOT named) AS unattributed_samples"),
        F.expr("sum(if(named, curtailed_mwh, 0)) AS attributed_mwh"),
        F.expr("sum(if(named, 0, curtailed_mwh)) AS unattributed_mwh"),
    )
    share = safe_divide("unattributed_mwh", F.expr("attributed_mwh + unattributed_mwh"))
    return totals.withColumn("unattributed_share", share)


def compute_revision_impact(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Find plants whose curtailed energy changed between consecutive versions of a file.

    ``versions`` lists the files with their ``sample_hours``; ``records`` holds their parsed rows.
    """
    energy_totals = (
        records.join(versions.select("file_id", "sample_hours"), "file_id")
        .groupBy("file_id", "id_ons")
        .agg(
            round_half_up(exact_sum(curtailed_mwh(F.col("sample_hours"))), 3).alias(
                "mwh"
            )
        )
    )
    previous_id_sql = "lag(file_id) OVER (PARTITION BY dataset, file_period ORDER BY published_at, file_id)"
    revision_keys = ["dataset", "file_period", "file_id", "previous_file_id"]
    # Explode each revision into its two file ids, so that the records are aggregated only once.
    revision_files = (
        versions.withColumn("previous_file_id", F.expr(previous_id_sql))
        .where("previous_file_id IS NOT NULL")
        .selectExpr(*revision_keys, "explode(array(file_id, previous_file_id)) AS side")
    )
    return (
        filter_identified(energy_totals)
        .withColumnRenamed("file_id", "side")
        .join(revision_files, "side")
        .groupBy(*revision_keys, "id_ons")
        .agg(
            F.expr("max(mwh) FILTER (WHERE side = previous_file_id) AS old_mwh"),
            F.expr("max(mwh) FILTER (WHERE side = file_id) AS new_mwh"),
        )
        .where("NOT old_mwh <=> new_mwh")
        .withColumn(
            "delta_mwh",
            round_half_up(F.expr("zeroifnull(new_mwh) - zeroifnull(old_mwh)"), 3),
        )
    )


def profile_columns(values: DataFrame) -> DataFrame:
    """Profile each column's completeness and cardinality from long-format staged values."""
    keys = ["dataset", "column_name"]
    period_counts = values.groupBy(*keys, "file_period").agg(
        F.expr("count(*) AS size"), F.expr("count(value) AS filled")
    )
    completeness = period_counts.groupBy(*keys).agg(
        F.expr("sum(size) AS row_count"),
        F.expr("sum(filled) AS filled_rows"),
        F.expr("count_if(filled > 0) AS filled_periods"),
    )
    cardinality = values.groupBy(*keys).agg(
        F.expr("count(DISTINCT value) AS distinct_values")
    )
    return completeness.join(cardinality, keys).select(
        *keys, "row_count", "filled_rows", "distinct_values", "filled_periods"
    )
