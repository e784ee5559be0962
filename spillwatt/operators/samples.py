"""Parse staged string columns into samples with timestamps and energy values."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillwatt.errors import MissingDataError
from spillwatt.functions import energy
from spillwatt.functions.parsing import (
    is_non_empty,
    sample_time,
    parse_sample_time_strict,
)
from spillwatt.functions.periods import (
    to_epoch_seconds,
    from_epoch_seconds,
    month_label,
    month_start,
)
from spillwatt.operators.joins import union_by_name
from spillwatt.sources.datasets import (
    CURTAILMENT_COLUMNS,
    CURTAILMENT_DATASETS,
    Dataset,
)
from spillwatt.sources.frames import select_string_columns

SAMPLE_COLUMNS = (
    *CURTAILMENT_COLUMNS,
    "cod_origemrestricao",
    "dsc_restricao",
    "file_period",
)
PLANT_KEYS = ["source", "id_ons"]
# Lookup keys for the plant registry: name, code and state.
IDENTITY_COLUMNS = ("nom_usina", "ceg", "id_estado")


class StagingSource(Protocol):
    """A provider of staged datasets, such as the input tables or a warehouse."""

    def staged(self, dataset: Dataset) -> DataFrame | None:
        """Return all staged periods of the dataset, or ``None`` if there are none."""


def read_curtailment_sources(
    staging: StagingSource, datasets: Sequence[Dataset] = CURTAILMENT_DATASETS
) -> list[DataFrame]:
    """Read the staged curtailment datasets with a common schema; at least one must exist.

    Each row is tagged with its dataset's ``source`` and ``sample_hours``.
    """
    staged = {dataset: staging.staged(dataset) for dataset in datasets}
    dfs = [
        _with_dataset_metadata(df, dataset)
        for dataset, df in staged.items()
        if df is not None
    ]
    if not dfs:
        raise MissingDataError("no curtailment dataset is staged")
    return dfs


def read_curtailment_samples(staging: StagingSource) -> DataFrame:
    """Union the results of :func:`read_curtailment_sources` into one DataFrame."""
    return union_by_name(read_curtailment_sources(staging))


def _with_dataset_metadata(df: DataFrame, dataset: Dataset) -> DataFrame:
    metadata = {
        "source": F.lit(dataset.source),
        "sample_hours": F.lit(dataset.sample_hours),
    }
    return select_string_columns(df, SAMPLE_COLUMNS).withColumns(metadata)


def filter_identified(samples: DataFrame) -> DataFrame:
    """Keep rows with a non-empty plant ID. IDs are not trimmed."""
    return samples.where("id_ons <> ''")


def filter_restricted(samples: DataFrame) -> DataFrame:
    """Keep rows with a non-empty restriction reason, including unrecognised codes."""
    return samples.where("cod_razaorestricao <> ''")


def timed(samples: DataFrame) -> DataFrame:
    """Add ``sample_time``, dropping rows with a missing or unparseable timestamp."""
    # Exploding a one-element array blocks filter pushdown, which would parse each timestamp twice.
    parsed = samples.withColumn("sample_time", F.explode(F.array(sample_time())))
    return parsed.where("sample_time IS NOT NULL")


def strictly_timed(samples: DataFrame) -> DataFrame:
    """Add ``sample_time``, keeping null timestamps and failing on unparseable ones."""
    return samples.withColumn("sample_time", parse_sample_time_strict())


def with_energy(samples: DataFrame) -> DataFrame:
    """Add each curtailment sample's ``curtailed_mwh`` and ``gen_observed_mwh``."""
    hours = F.col("sample_hours")
    return samples.withColumns(
        {
            "curtailed_mwh": energy.curtailed_mwh(hours),
            "gen_observed_mwh": energy.generation_mw() * hours,
        }
    )


def aggregate_by_month(
    samples: DataFrame, keys: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` and the ``month`` of ``sample_time``, formatted once per group."""
    grouped = samples.groupBy(*keys, month_start("sample_time").alias("month"))
    return grouped.agg(*agg_exprs).withColumn("month", month_label("month"))


def aggregate_hourly_series(
    samples: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` over a day's timestamps that differ only in their hour (up to 24).

    ``agg_exprs`` can reference ``hour_bit``, which sets a different bit for each hour. Its bitwise
    OR is an exact bitmap of the timestamps present, and shuffles one row per day instead of one per
    hour. The output columns ``series`` and ``sample_time`` hold the group's time at hour 0, as
    wall-clock epoch seconds and as a timestamp respectively.
    """
    with_hour_bits = (
        samples.withColumn("seconds", to_epoch_seconds("sample_time"))
        .selectExpr("*", "int(pmod(seconds, 86400) div 3600) AS hour")
        .selectExpr(
            "*", "seconds - hour * 3600 AS series", "shiftleft(1, hour) AS hour_bit"
        )
    )
    aggregated = with_hour_bits.groupBy(*keys, "series").agg(*agg_exprs)
    return aggregated.withColumn("sample_time", from_epoch_seconds("series"))


def measures(samples: DataFrame) -> DataFrame:
    """Return each sample's actual generation, baseline power and baseline origin."""
    return samples.select(
        "source",
        "id_ons",
        "din_instante",
        energy.generation_mw().alias("generation_mw"),
        energy.baseline_mw().alias("baseline_mw"),
        energy.baseline_origin().alias("baseline_from"),
    )


def build_restriction_facts(
    samples: DataFrame,
    sample_hours: float | None = None,
    columns: energy.MeasureColumns = energy.OPERATOR_COLUMNS,
) -> DataFrame:
    """Return one row per restricted sample with its curtailed energy.

    ``sample_hours`` overrides the sampling interval of each row's dataset.
    """
    hours = F.col("sample_hours") if sample_hours is None else sample_hours
    return samples.where(is_non_empty(columns.reason)).select(
        "source",
        "id_ons",
        "din_instante",
        F.col(columns.reason).alias("reason"),
        F.col("cod_origemrestricao").alias("origin"),
        energy.curtailed_mwh(hours, columns).alias("curtailed_mwh"),
    )
