"""Dashboard metrics. Energy is displayed in GWh; rankings use the unrounded MWh."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.functions.energy import curtailment_rate
from spillwatt.functions.labels import fill_unknown, reason_label, state_label
from spillwatt.functions.numeric import exact_sum, to_gwh, to_percent, round_half_up
from spillwatt.operators.joins import union_by_name
from spillwatt.operators.samples import filter_restricted

TOP_STATES = 10


def _gwh_by_source_exprs() -> list[Column]:
    return [
        to_gwh(
            F.zeroifnull(
                exact_sum(F.expr(f"if(source = '{source}', curtailed_mwh, 0)"))
            )
        ).alias(source)
        for source in ("wind", "solar")
    ]


def _rank_by_energy(totals: DataFrame, tiebreaker: str) -> DataFrame:
    """Rank a small aggregated DataFrame by descending ``mwh``, then drop that column."""
    rank_expr = f"row_number() OVER (ORDER BY mwh DESC, {tiebreaker}) AS position"
    return totals.selectExpr(rank_expr, "* EXCEPT (mwh)")


def _pivot_by_source(df: DataFrame, group_key: Column) -> DataFrame:
    return df.groupBy(group_key).agg(
        *_gwh_by_source_exprs(), exact_sum("curtailed_mwh").alias("mwh")
    )


def _aggregate_by_subsystem(mart: DataFrame) -> DataFrame:
    return _pivot_by_source(mart, fill_unknown("subsystem_name").alias("name"))


def _aggregate_by_reason(losses: DataFrame) -> DataFrame:
    return _pivot_by_source(
        filter_restricted(losses), F.col("cod_razaorestricao").alias("code")
    )


def _aggregate_top_states(mart: DataFrame, top_n: int) -> DataFrame:
    mwh = exact_sum("curtailed_mwh")
    by_state = mart.groupBy(
        fill_unknown("uf").alias("uf"), fill_unknown("uf_name").alias("name")
    )
    totals = by_state.agg(to_gwh(mwh).alias("total"), mwh.alias("mwh"))
    return totals.orderBy(F.desc("mwh"), "uf", "name").limit(top_n)


def kpi_totals(mart: DataFrame) -> DataFrame:
    """Return one row with the curtailed energy, curtailment rate and months covered.

    The rate is a ratio of sums, not a mean of rates. The total is rounded after summing, so it may
    differ from the sum of the displayed wind and solar values.
    """
    curtailed_mwh = F.zeroifnull(exact_sum("curtailed_mwh"))
    return mart.agg(
        *_gwh_by_source_exprs(),
        to_gwh(curtailed_mwh).alias("total"),
        to_percent(
            curtailment_rate(curtailed_mwh, exact_sum("gen_observed_mwh"))
        ).alias("rate_pct"),
        F.expr("min(month) AS first_month"),
        F.expr("max(month) AS last_month"),
        F.expr("count(DISTINCT month) AS months"),
    )


def monthly_trend(mart: DataFrame) -> DataFrame:
    """Sum curtailed wind and solar energy for each month in the mart, including the null month."""
    return mart.groupBy("month").agg(*_gwh_by_source_exprs())


def subsystem_breakdown(mart: DataFrame) -> DataFrame:
    """Group by subsystem (grid region) name and rank by curtailed energy."""
    return _rank_by_energy(_aggregate_by_subsystem(mart), "name")


def reason_breakdown(losses: DataFrame) -> DataFrame:
    """Rank restriction reasons by curtailed energy; ``total`` sums the two rounded values.

    The mart has no reason column, so ``losses`` holds samples with their energy, or aggregates of
    them. It includes samples without a plant ID, so its totals can exceed the mart's.
    """
    return _rank_by_energy(_aggregate_by_reason(losses), "code").select(
        "position",
        "code",
        reason_label("code").alias("label"),
        "wind",
        "solar",
        round_half_up(F.expr("wind + solar"), 1).alias("total"),
    )


def top_states(mart: DataFrame, top_n: int = TOP_STATES) -> DataFrame:
    """Return the ``top_n`` states by curtailed energy across all months."""
    ranked = _rank_by_energy(_aggregate_top_states(mart, top_n), "uf, name")
    label = state_label("name", "uf").alias("label")
    return ranked.select("position", "uf", "name", label, "total")


def filter_latest_month(mart: DataFrame) -> DataFrame:
    """Filter to the latest month across the whole mart, rather than per plant."""
    return mart.where(F.col("month") == mart.agg(F.max("month")).scalar())


def convert_to_display_units(mart: DataFrame) -> DataFrame:
    """Convert the mart's energy values to GWh and its rate to a percentage."""
    return mart.select(
        "id_ons",
        "source",
        "month",
        to_gwh("curtailed_mwh").alias("curtailed_gwh"),
        to_gwh("gen_observed_mwh").alias("observed_gwh"),
        to_percent("curtailment_rate").alias("curtailment_pct"),
    )


def count_restrictions_by_label(samples: DataFrame) -> DataFrame:
    """Count restricted samples by their region, state and reason display labels."""
    by_code = filter_restricted(samples).groupBy(
        "nom_subsistema", "nom_estado", "id_estado", "cod_razaorestricao"
    )
    by_label = by_code.count().groupBy(
        fill_unknown("nom_subsistema").alias("region"),
        state_label("nom_estado", "id_estado").alias("state"),
        reason_label("cod_razaorestricao").alias("reason"),
    )
    return by_label.agg(F.expr("sum(count) AS restricted_samples"))


def document(mart: DataFrame, losses: DataFrame, generated_at: datetime) -> DataFrame:
    """Build the full report as a single nested row.

    The section rows (one per month, region, reason or top state) are unioned and collected in a
    single aggregation, so Spark computes all sections in parallel.
    """
    sections = [
        kpi_totals(mart).selectExpr(
            "struct(first_month AS start, last_month AS end) AS range",
            "struct(wind, solar, total, rate_pct) AS kpi",
        ),
        _pack_section_rows(
            monthly_trend(mart), "monthly", "month IS NULL, month", "month, wind, solar"
        ),
        _pack_section_rows(
            _aggregate_by_subsystem(mart),
            "subsystem",
            "-mwh, name",
            "name, wind, solar",
        ),
        _pack_section_rows(
            _aggregate_by_reason(losses), "reasons", "-mwh, code", "code, wind, solar"
        ),
        _pack_section_rows(
            _aggregate_top_states(mart, TOP_STATES),
            "states",
            "-mwh, uf, name",
            "uf, name, total",
        ),
    ]
    return union_by_name(sections).selectExpr(
        f"'{generated_at:%Y-%m-%d %H:%M}' AS generated",
        "max(range) AS range",
        "'GWh' AS unit",
        "max(kpi) AS kpi",
        *(
            f"sort_array(collect_list({name})).line AS {name}"
            for name in ("monthly", "subsystem", "reasons", "states")
        ),
    )


def _pack_section_rows(
    section: DataFrame, name: str, sort_keys: str, fields: str
) -> DataFrame:
    return section.selectExpr(
        f"struct({sort_keys}, struct({fields}) AS line) AS {name}"
    )
